"""Equi-joins that handle data skew, where a few hot keys account for most of the rows."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from sparrowmill.session import run_concurrently, get_task_count
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import create_literal_df

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 2000
# A key outside the 5000 most frequent has under 0.02% of the rows, so it needs no skew handling.
MAX_HOT_KEYS = 5000
# Temporary columns, with a random suffix to avoid collisions with the caller's columns.
HOT_KEY, SLICES, SALT = (
    f"_{name}_{uuid.uuid4().hex}" for name in ("key", "slices", "salt")
)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to check whether its estimated size is within the broadcast threshold."""
    return (
        df.select(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with one row per join key.

    The table is broadcast if its measured size allows, and joined with ``skew_lookup_join`` otherwise.
    Either side may be read more than once, so pass materialised data.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(key), how)
    return skew_lookup_join(rows, lookup_df, key, how)


def skew_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware ``lookup_join`` against a table of any size.

    Only the lookup rows for hot keys are broadcast. Input rows with those keys, the majority in text data,
    are joined without a shuffle, and the rest are shuffled without skew. If even the hot subset of the
    table is too large to broadcast, the hot keys are salted.
    """
    key, hot = list(key), _find_hot_keys(rows, key)
    if hot is None:
        return rows.join(lookup_df, key, how)
    hot_lookup_df = checkpoint(
        lookup_df.join(broadcast(hot), _is_hot(key), "left_semi")
    )
    if not fits_broadcast(hot_lookup_df):
        salted_df, replicated_df = _add_salt(rows, lookup_df, hot, SALT)
        return salted_df.join(replicated_df, [*key, SALT], how).drop(SALT)
    hot_rows, cold_rows = (
        rows.join(broadcast(hot), _is_hot(key), join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return hot_rows.join(broadcast(hot_lookup_df), key, how).unionByName(
        cold_rows.join(lookup_df, key, how)
    )


def ranked_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], frequency_col: str
) -> DataFrame:
    """Perform an inner ``lookup_join`` where ``frequency_col`` gives each key's lookup frequency, on any scale.

    The most frequently used lookup rows are broadcast, up to the size threshold. If the whole table does not fit,
    only the few input rows that reference its long tail are shuffled, and the rest keep their partitioning.
    """
    key = list(key)
    bucket = floor(4 * log2(greatest(col(frequency_col), lit(sys.float_info.min))))
    bucket_sizes = sorted(
        lookup_df.groupBy(bucket).agg(F.sum(_estimate_row_bytes(lookup_df))).collect(),
        reverse=True,
    )
    totals = accumulate(size for _, size in bucket_sizes)
    overflow_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(bucket_sizes, totals)
        if total > BROADCAST_BYTES
    ]
    if not overflow_buckets:
        return rows.join(broadcast(lookup_df), key)
    head_df = lookup_df.where(bucket > overflow_buckets[0])
    tail_df = lookup_df.where(bucket <= overflow_buckets[0])
    unmatched_df = checkpoint(
        rows.join(broadcast(head_df.select(key)), key, "left_anti")
    )
    return rows.join(broadcast(head_df), key).unionByName(
        skew_lookup_join(unmatched_df, tail_df.hint("merge"), key)
    )


def salted_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join two tables that have no duplicate rows, salting keys that are hot on either or both sides.

    Each side of a hot key is split into salt buckets, and every pair of buckets is joined independently.
    Both sides are read twice, so pass materialised data. Neither is broadcast: Spark would estimate its size
    from the compressed source files, which can be a hundredth of its size in driver memory.
    """
    spark = left.sparkSession
    hot_left, hot_right = run_concurrently(
        spark, lambda: _find_hot_keys(left, key), lambda: _find_hot_keys(right, key)
    )
    left_salted, right_replicated = _add_salt(left, right, hot_left, "_left")
    right_salted, left_replicated = _add_salt(
        right_replicated, left_salted, hot_right, "_right"
    )
    join_cols = [
        *key,
        *[
            salt_col
            for salt_col, hot in (("_left", hot_left), ("_right", hot_right))
            if hot is not None
        ],
    ]
    # Small buckets can produce many matches, so their partitions must not be coalesced by input size.
    left, right = (
        side.repartition(get_task_count(spark), *join_cols)
        for side in (left_replicated, right_salted)
    )
    return left.join(right.hint("merge"), join_cols).drop("_left", "_right")


def _estimate_row_bytes(df: DataFrame) -> Column:
    return expr(
        " + ".join(
            [
                "16",
                *[
                    _size_estimate_sql(f"`{field.name}`", field.dataType)
                    for field in df.schema
                ],
            ]
        )
    )


def _size_estimate_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(16 + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _size_estimate_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ],
            ]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_estimate_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        item_size_sql = _size_estimate_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (bytes, item) -> bytes + {item_size_sql}), 8)"
    return "8"


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the most frequent keys with the number of salt buckets each needs, or None if no key is hot."""
    spark = df.sparkSession
    counts_df = df.groupBy(*key).count().where(col("count") > ROWS_PER_SALT)
    top_keys = counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS)
    if not top_keys:
        return None
    max_salts = 4 * get_task_count(spark)
    rows = [
        (row[:-1], min(math.ceil(row[-1] / ROWS_PER_SALT), max_salts))
        for row in top_keys
    ]
    return create_literal_df(
        spark, rows, f"{HOT_KEY} {df.select(*key).schema.simpleString()}, {SLICES} int"
    )


def _is_hot(key: Sequence[str]) -> Column:
    """Build the hot-key join condition. Struct fields are compared null-safely, so a null key can be hot too."""
    return struct(*key) == col(HOT_KEY)


def _add_salt(
    skewed_df: DataFrame, other_df: DataFrame, hot: DataFrame | None, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``skewed_df``, and replicate each row of ``other_df`` for every salt of its key.

    The salt is a hash of the row's values, so it is deterministic across task retries.
    """
    if hot is None:
        return skewed_df.withColumn(salt_col, lit(0)), other_df.withColumn(
            salt_col, lit(0)
        )
    is_hot = _is_hot(hot.schema[HOT_KEY].dataType.names)
    num_salts = coalesce(SLICES, lit(1))
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, data_type in skewed_df.dtypes
        if "map<" not in data_type
    ]
    row_salt = pmod(xxhash64(*hashable_cols), num_salts).cast("int")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return tuple(
        side.join(broadcast(hot), is_hot, "left")
        .withColumn(salt_col, value)
        .drop(HOT_KEY, SLICES)
        for side, value in ((skewed_df, row_salt), (other_df, all_salts))
    )
