"""Split a corpus into size-bounded shards by extendible hashing, using only DataFrame operations.

A bucket holds the rows that share a hash prefix, and only oversized buckets are split on the next bit. Shards are
therefore random samples of the corpus, and as it grows only the shards that overflow are renamed.
A bucket id is a leading 1 bit followed by the prefix bits, so its parent's id is ``id >> 1``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    zeroifnull,
)

from sparrowmill.llm.tables import document_digest
from sparrowmill.operators.joins import lookup_join
from sparrowmill.operators.ordering import with_row_number
from sparrowmill.session import get_task_count
from sparrowmill.sources.scratch import checkpoint

HASH_BITS = 62
SPARE_BITS = 3
MAX_SLOT_BITS = 30
ROW_OVERHEAD_BYTES = 32
SHARD_BYTES = 32 << 20


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` and ``n_bytes`` to documents (doc_id, text) and co-locate each shard's rows in one partition.

    A row's size is its text's UTF-8 byte length (0 if null) plus ``ROW_OVERHEAD_BYTES``. A shard is named ``h<bits>``
    after its hash prefix and holds at most ``max_bytes``, unless it is a single oversized row. Rows with the same id
    and text, including nulls, share a hash and cannot be split by prefix; if they exceed the limit, they go to
    overflow shards named ``h<bits>-<page>``. Empty input produces no shards. The texts are shuffled only once, for
    both the shard lookup and the output partitioning.
    """
    row_bytes = zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    full_hash = shiftrightunsigned(document_digest(), 64 - HASH_BITS) + (1 << HASH_BITS)
    rows = docs.withColumns({"shard": lit(""), "n_bytes": row_bytes}).select(
        struct("*").alias("document"),
        full_hash.alias("hash"),
        col("n_bytes").alias("bytes"),
    )
    buckets = _find_leaf_buckets(checkpoint(rows.drop("document")), max_bytes)
    overflow_buckets = buckets.where((col("bytes") > max_bytes) & (col("rows") > 1))
    if overflow_buckets.count() == 0:
        return _join_bucket_directory(rows, buckets)
    marked = lookup_join(
        rows,
        overflow_buckets.select(col("lowest").alias("hash"), "bucket"),
        ["hash"],
        "left",
    )
    non_overflow = _join_bucket_directory(
        marked.where(isnull("bucket")).drop("bucket"), buckets
    )
    return non_overflow.union(
        _assign_pages(marked.where(isnotnull("bucket")), max_bytes)
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to ``<path>/shard=<name>`` and return the written rows.

    Fails if ``path`` already exists.
    """
    sharded = assign_shards(docs, max_bytes)
    sharded.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _bucket_at(depth: int, hash_col: str = "hash") -> Column:
    return shiftright(hash_col, HASH_BITS - depth)


def _find_leaf_buckets(row_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return (bucket, depth, bytes, rows, lowest hash) for the leaf buckets, which either fit or cannot be split.

    Each pass scans the rows of oversized buckets and resolves as many more bits as the largest is expected to need.
    """
    leaf_dfs, top = [], 0
    largest_bytes, largest_row_count = row_sizes.agg(F.sum("bytes"), count("*")).first()
    while True:
        num_splits = min(math.ceil((largest_bytes or 0) / max_bytes), largest_row_count)
        bottom = min(top + num_splits.bit_length() + SPARE_BITS, HASH_BITS)
        buckets = checkpoint(_split_buckets(row_sizes, top, bottom, max_bytes))
        leaf_dfs.append(buckets.where(~col("must_split")))
        oversized = buckets.where("must_split")
        largest_bytes, largest_row_count = oversized.agg(
            F.max("bytes"), F.max("rows")
        ).first()
        if largest_bytes is None:
            return reduce(DataFrame.union, leaf_dfs)
        bucketed = row_sizes.withColumn("bucket", _bucket_at(bottom))
        row_sizes = checkpoint(
            lookup_join(bucketed, oversized.select("bucket"), ["bucket"]).drop("bucket")
        )
        top = bottom + 1


def _split_buckets(
    row_sizes: DataFrame, top: int, bottom: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets from depth ``top`` to ``bottom``, plus those at ``bottom`` flagged ``must_split``."""
    deepest_buckets = row_sizes.groupBy(_bucket_at(bottom).alias("cell")).agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("rows"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    buckets = (
        deepest_buckets.withColumn("depth", explode(sequence(lit(top), lit(bottom))))
        .groupBy(expr(f"shiftright(cell, {bottom} - depth)").alias("bucket"), "depth")
        .agg(
            *[F.sum(name).alias(name) for name in ("bytes", "rows")],
            F.min("lowest"),
            F.max("highest"),
        )
        .toDF("bucket", "depth", "bytes", "rows", "lowest", "highest")
    )
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_splits = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) != F.max("highest").over(sibling_window)
    )
    flagged = buckets.withColumns(
        {
            "is_reached": parent_splits | (col("depth") == top),
            "must_split": (col("bytes") > max_bytes)
            & (col("lowest") != col("highest")),
        }
    )
    return flagged.where(
        col("is_reached") & (~col("must_split") | (col("depth") == bottom))
    )


def _join_bucket_directory(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Look up each row's shard in a directory that groups buckets into slots by prefix at the minimum bucket depth.

    Hashes are uniform and one prefix of that length fits in a shard, so each slot holds at most a few shards.
    """
    slot_bits = min(buckets.agg(F.min("depth")).first()[0] or 0, MAX_SLOT_BITS)
    num_partitions = min(1 << slot_bits, get_task_count(rows.sparkSession))
    slots = buckets.groupBy(_bucket_at(slot_bits, "lowest").cast("int").alias("slot"))
    directory = slots.agg(
        collect_list(struct("bucket", "depth")).alias("below")
    ).repartitionById(num_partitions, "slot")
    partitioned = rows.withColumn(
        "slot", _bucket_at(slot_bits).cast("int")
    ).repartitionById(num_partitions, "slot")
    bucket = expr(
        f"filter(below, entry -> shiftright(hash, {HASH_BITS} - entry.depth) = entry.bucket)[0].bucket"
    )
    return _with_shard_name(
        partitioned.join(directory.hint("shuffle_hash"), "slot"), _bucket_name(bucket)
    )


def _assign_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Number each bucket's duplicate rows and fill overflow pages sequentially. Handles buckets of any size."""
    with_row_ids = checkpoint(rows.withColumn("serial", monotonically_increasing_id()))
    page = expr(f"(place - 1) div greatest({max_bytes} div bytes, 1)")
    numbered = with_row_number(with_row_ids, ["serial"], "place", by=["bucket"])
    return _with_shard_name(
        numbered, concat_ws("-", _bucket_name(col("bucket")), page)
    ).repartition("shard")


def _bucket_name(bucket: Column) -> Column:
    return concat(lit("h"), substring(F.bin(bucket), 2, HASH_BITS))


def _with_shard_name(rows: DataFrame, shard: Column) -> DataFrame:
    return rows.select(
        col("document").withField("shard", shard).alias("document")
    ).select("document.*")
