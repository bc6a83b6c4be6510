"""Check that results are unchanged when tables are too large to broadcast and skewed join keys are salted."""

import pytest

from sparrowmill.llm.decontamination import drop_contaminated
from sparrowmill.llm.embedding_duplicates import (
    IndexSettings,
    cluster_duplicate_embeddings,
)
from sparrowmill.llm.mixing import MixSettings, mix_sources
from sparrowmill.llm.near_duplicates import drop_near_duplicates
from sparrowmill.llm.personal_data import find_personal_data
from sparrowmill.llm.sharding import assign_shards
from sparrowmill.llm.tables import SCHEMAS
from sparrowmill.llm.url_filter import classify_urls, mine_rules
from sparrowmill.sources.tables import create_literal_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_random_text,
    make_document_rows,
    add_colliding_columns,
)
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_huge")

TEXT = make_random_text(150, 0)
ROWS = make_document_rows(
    [TEXT] * 4 + [apply_random_edits(TEXT, 1, seed) for seed in range(4)]
)
NULL_ID_ROW = (None, "repeated without an id", None, None, None)


@pytest.fixture
def docs(spark):
    return add_colliding_columns(
        documents(spark, [*ROWS, *[NULL_ID_ROW] * 4])
    ).selectExpr("*", "map(1, 2) AS _key")


def select_input_columns(docs):
    return docs.select(docs.columns[:5])


def test_near_duplicates(docs):
    assert_rows_equal(
        select_input_columns(drop_near_duplicates(docs)), [ROWS[0], NULL_ID_ROW]
    )


def test_decontamination(spark, docs):
    benchmark = create_literal_df(spark, [(1, TEXT)], SCHEMAS["benchmark"])
    assert_rows_equal(
        select_input_columns(drop_contaminated(docs, benchmark)), [NULL_ID_ROW] * 4
    )


def test_mixing(docs):
    assert_rows_equal(
        select_input_columns(mix_sources(docs, MixSettings((1,), volume=2))),
        [*ROWS, NULL_ID_ROW] * 2,
    )


def test_sharding(docs):
    assert assign_shards(docs, 120).select("shard").distinct().count() == len(ROWS) + 2


def test_personal_data(spark):
    # The phone numbers are synthetic.
    texts = [f"ring +44 20 7946 000{digit}" for digit in range(9)] + [
        "ring 0161 496 0000"
    ] * 3
    assert_rows_equal(
        find_personal_data(documents(spark, make_document_rows(texts))).select(
            "spans.kind"
        ),
        [(["phone"],)] * 12,
    )


def test_embeddings(spark):
    vectors = create_literal_df(
        spark,
        [(vec_id, [9.0, vec_id // 4 / 10], 0) for vec_id in range(20)],
        SCHEMAS["embeddings"],
    )
    clusters = cluster_duplicate_embeddings(
        vectors, settings=IndexSettings(block_rows=2)
    )
    assert_rows_equal(clusters, [(vec_id, 19, 0, vec_id == 0) for vec_id in range(20)])


def test_urls(spark):
    # The URLs are synthetic.
    rows = [
        (f"https://{host}.example/{page}", host == "scam")
        for host in ("scam", "news")
        for page in range(12)
    ]
    pages = create_literal_df(spark, rows, "url string, blocked boolean")
    assert_rows_equal(
        classify_urls(pages, [], mine_rules(pages)).selectExpr(
            "url", "verdict = 'block'"
        ),
        rows,
    )
