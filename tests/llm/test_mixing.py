import itertools
from collections import Counter, defaultdict

import pytest

from sparrowmill.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_dicts,
    documents,
    make_random_text,
    add_colliding_columns,
    words_of,
)

SOURCES = ["hot", "hot", "hot", "Z", "a", None, "é", "\uffee", "😀"]
ROWS = [
    (number, make_random_text(number * 7 % 90, number), "en", SOURCES[number % 9], 0)
    for number in range(900)
]


def reference_capped_allocation(sizes, weights, volume, max_repeats):
    capped = {source: 0 for source in sizes if not weights[source]}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (volume * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        caps = {source: max_repeats * sizes[source] for source in uncapped}
        over_cap = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap
    return capped


@pytest.mark.parametrize(
    "recipe",
    [
        MixSettings((3, 1, 2), 1.5),
        MixSettings({"hot": 1, None: 0.5, "absent": 9}, 0.3, seed=5),
        MixSettings((1,), 9, 3),
    ],
)
def test_targets_match_reference_allocation_and_are_met_within_one_document(
    spark, recipe
):
    rows = [*ROWS, (1000, None, "en", "wordless", 0)]
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, _, source, _ in rows:
        sizes[source] += len(words_of(text))
    if isinstance(recipe.weights, dict):
        weights = Counter(recipe.weights)
    else:
        weights = dict(
            zip([*sorted(filter(None, sizes)), None], itertools.cycle(recipe.weights))
        )
    for row in collect_dicts(plan_mix(documents(spark, rows), recipe)):
        plan_by_source[row["source"]].append(row)
    assert sum(map(len, plan_by_source.values())) == len(rows)
    for source, target in reference_capped_allocation(
        sizes, weights, recipe.volume, recipe.max_repeats
    ).items():
        source_rows = plan_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row["copies"] - target / (sizes[source] or 1)) < 1
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_mix_emits_planned_copies_of_edge_case_rows_regardless_of_partitioning(spark):
    docs = add_colliding_columns(documents(spark, [*ROWS, *EDGE_CASE_ROWS]))
    settings = MixSettings((3, 1, 2), 1.2)
    planned_copies = Counter()
    for row in collect_dicts(plan_mix(docs, settings)):
        planned_copies[row["doc_id"]] += row["copies"]
    mixed_df = mix_sources(docs.repartition(5), settings)
    assert mixed_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_dicts(mixed_df)) == planned_copies
    assert planned_copies[9008] == 2 and {0, 1, 2} <= set(planned_copies.values())


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), MixSettings((1, 2))).count() == 0
