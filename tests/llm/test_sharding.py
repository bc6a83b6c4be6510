from collections import Counter, defaultdict
from pathlib import Path

from sparrowmill.llm import sharding
from sparrowmill.llm.sharding import ROW_OVERHEAD_BYTES, assign_shards, write_shards
from sparrowmill.llm.tables import document_digest
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_dicts,
    documents,
    make_random_text,
    make_document_rows,
    add_colliding_columns,
)
from tests.support import assert_rows_equal, get_executed_plan

ROWS = make_document_rows(
    make_random_text(number % 70, number) for number in range(400)
)


def reference_shard_assignments(sizes_by_hash, max_bytes, prefix=""):
    """Return the shard for each hash, given a mapping of hash bit strings to sizes in bytes."""
    if sum(sizes_by_hash.values()) <= max_bytes or len(sizes_by_hash) == 1:
        return dict.fromkeys(sizes_by_hash, f"h{prefix}")
    children = [
        (
            prefix + bit,
            {
                key: size
                for key, size in sizes_by_hash.items()
                if key[len(prefix)] == bit
            },
        )
        for bit in "01"
    ]
    return {
        key: shard
        for child_prefix, bucket in children
        for key, shard in reference_shard_assignments(
            bucket, max_bytes, child_prefix
        ).items()
    }


def test_splits_only_oversized_buckets_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SPARE_BITS", 1)
    docs = documents(spark, [*ROWS, (999, "x" * 9000, "en", "web", 0)])
    actual = collect_dicts(
        assign_shards(docs, 2000).withColumn("digest", document_digest())
    )
    rows_by_hash = {f"{row['digest'] % (1 << 64):064b}": row for row in actual}
    sizes_by_hash = {
        bits: len(row["text"].encode()) + ROW_OVERHEAD_BYTES
        for bits, row in rows_by_hash.items()
    }
    assert len(actual) == 401
    assert {
        bits: row["shard"] for bits, row in rows_by_hash.items()
    } == reference_shard_assignments(sizes_by_hash, 2000)


def test_preserves_edge_case_rows_and_splits_hot_key_into_overflow_shards(spark):
    rows = [
        *ROWS[:60],
        *EDGE_CASE_ROWS,
        *[(None, "again " * 20, None, None, None)] * 100,
    ]
    docs = add_colliding_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, 3000)
    sizes_by_shard = defaultdict(list)
    assert sharded_df.columns == [*docs.columns, "n_bytes"]
    actual = collect_dicts(sharded_df)
    assert Counter(tuple(row.values())[:5] for row in actual) == Counter(rows)
    assert {row["hash"] for row in actual} == {"mine"}
    for row in actual:
        sizes_by_shard[row["shard"]].append(row["n_bytes"])
    assert all(
        sum(sizes) <= 3000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert sum("-" in name for name in sizes_by_shard) == 6


def test_shard_files_round_trip_and_texts_are_shuffled_once(spark, out_dir):
    docs = documents(spark, ROWS)
    assert_rows_equal(write_shards(docs, out_dir, 20_000).select(docs.columns), ROWS)
    assert [
        len(list(shard.glob("*.parquet"))) for shard in Path(out_dir).glob("shard=*")
    ] == [1] * 8
    text_branch_plan = get_executed_plan(assign_shards(docs, 20_000)).partition(
        "LocalTableScan"
    )[0]
    assert text_branch_plan.count("Exchange") == 1


def test_handles_empty_input(spark, out_dir):
    assert write_shards(documents(spark, []), out_dir).count() == 0
