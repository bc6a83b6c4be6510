from collections import Counter

import corpus_pipeline
from sparrowmill.sources.scratch import checkpoint_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_dicts,
    documents,
    apply_random_edits,
    make_random_text,
    make_document_rows,
    add_colliding_columns,
)
from tests.support import read_table_rows


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    clean_texts = [make_random_text(120, number) for number in range(30)]
    benchmark_text = read_table_rows(medium_dir, "benchmark")[0][1]
    # The insults are synthetic. The toxic text comes first in its near-duplicate cluster, so the second text must be retained.
    toxic_text = f"{clean_texts[0]} stupid worthless idiot moron"
    contaminated_text = f"{make_random_text(80, 'leak')} {benchmark_text}"
    rows = [
        *make_document_rows(
            [
                toxic_text,
                contaminated_text,
                *clean_texts,
                clean_texts[1],
                apply_random_edits(clean_texts[2], 1, 0),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs, id_counts = add_colliding_columns(documents(spark, rows)), [
        Counter(row[0] for row in rows)
    ]
    columns = docs.columns
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_parquet(stage(spark, docs, medium_dir), name)
        id_counts.append(Counter(row["doc_id"] for row in collect_dicts(docs)))
    assert [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [[0], [32, 33, 9008], [1]]
    zero_word_source_ids = Counter([9001, 9003, None])
    assert id_counts[3] - zero_word_source_ids < id_counts[4] <= id_counts[
        3
    ] + id_counts[3] and not {9001, 9003} & set(id_counts[4])
    assert id_counts[5] == id_counts[4] and {
        row["shard"] for row in collect_dicts(docs)
    } == {"h"}


def test_every_stage_handles_empty_input(spark, small_dir):
    assert [
        stage(spark, documents(spark, []), small_dir).count()
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ] == [0] * 5


def test_run_returns_unmodified_documents_in_shards(spark, small_dir):
    input_rows = set(read_table_rows(small_dir, "documents"))
    output_counts = Counter(
        tuple(row.values())[:5]
        for row in collect_dicts(corpus_pipeline.run(spark, small_dir))
    )
    assert set(output_counts) < input_rows and max(output_counts.values()) == 2
    assert (
        len({text for _, text, *_ in output_counts})
        == len(output_counts)
        > len(input_rows) / 2
    )
