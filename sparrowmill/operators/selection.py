"""Exact order statistics without sorting or shuffling the rows.

Spark's ``percentile`` collects every distinct value of a group in one task. Here, the first scan builds a
histogram to locate the bucket containing each requested rank, and a second scan subdivides only those buckets.
If any ranks remain unresolved, further passes read only the values checkpointed by the second scan. Only bucket
counts are collected to the driver, and the number of buckets doesn't grow with the row count.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, ln

from sparrowmill.operators.grouping import Group, lookup_group_constants
from sparrowmill.sources.scratch import checkpoint

# The value range is unknown on the first scan, so it uses log-scale buckets.
RELATIVE_WIDTH = 0.02
PARTS_PER_BUCKET = 10_000

Number = int | float


class Bucket(NamedTuple):
    """A range of ``size`` consecutively ranked values in a group, beginning at rank ``start``."""

    start: int
    size: int
    lowest: Number
    highest: Number

    def value_at(self, rank: int) -> Number | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.start or self.lowest == self.highest:
            return self.lowest
        return self.highest if rank == self.start + self.size - 1 else None


class Distribution:
    """Distribution of a materialised table's ``value`` column for a few groups, excluding nulls and NaNs.

    Each group is keyed by the tuple of its ``by`` values, and ``sizes`` maps each group to its value count.
    """

    def __init__(self, df: DataFrame, by: Sequence[str] = ()):
        self._by = list(by)
        self._values = df.dropna(subset="value").select(
            *by, "value", lit(1).alias("count")
        )
        log_bucket = floor(ln(F.abs(col("value").cast("double"))) / RELATIVE_WIDTH)
        bucket_stats = _count(self._values, self._by, [col("value") > 0, log_bucket])
        self._buckets = {
            group: _build_ranked_buckets(stats, 0)
            for group, stats in bucket_stats.items()
        }
        self.sizes = {
            group: sum(bucket.size for bucket in buckets)
            for group, buckets in self._buckets.items()
        }

    def values_at(
        self, ranks: Mapping[Group, Sequence[int]]
    ) -> dict[Group, list[Number]]:
        """Return each group's values at the given ranks (0-based, in ascending order)."""
        rank_buckets = {
            (group, rank): _find_bucket_for_rank(rank, self._buckets[group])
            for group in ranks
            for rank in ranks[group]
        }
        df = self._values
        while True:
            unresolved = {
                key: bucket
                for key, bucket in rank_buckets.items()
                if bucket.value_at(key[1]) is None
            }
            if not unresolved:
                return {
                    group: [
                        rank_buckets[group, rank].value_at(rank)
                        for rank in ranks[group]
                    ]
                    for group in ranks
                }
            df, sub_buckets = self._divide(
                df, list({(group, bucket) for (group, _), bucket in unresolved.items()})
            )
            for (group, rank), bucket in unresolved.items():
                rank_buckets[group, rank] = _find_bucket_for_rank(
                    rank, sub_buckets[group, bucket]
                )

    def _divide(
        self, df: DataFrame, buckets: list[tuple[Group, Bucket]]
    ) -> tuple[DataFrame, dict[tuple[Group, Bucket], list[Bucket]]]:
        """Return the rows within ``buckets`` and each bucket's sub-buckets.

        If all buckets are small, each distinct value gets its own sub-bucket.
        """
        ranges_by_group = defaultdict(list)
        for idx, (group, bucket) in enumerate(buckets):
            ranges_by_group[group].append(
                {"_bucket": idx, "_low": bucket.lowest, "_high": bucket.highest}
            )
        value_type = dict(df.dtypes)["value"]
        ranges_type = (
            f"array<struct<_bucket: int, _low: {value_type}, _high: {value_type}>>"
        )
        value = col("value")
        low = col("_low")
        high = col("_high")
        ranges = inline(
            lookup_group_constants(df, self._by, ranges_by_group, ranges_type)
        )
        matched_df = df.select("*", ranges).where(value.between(low, high))
        sub_bucket_key = value
        if any(bucket.size > PARTS_PER_BUCKET for _, bucket in buckets):
            matched_df = checkpoint(
                matched_df.groupBy(matched_df.drop("count").columns).agg(
                    F.sum("count").alias("count")
                )
            )
            sub_bucket_key = floor((value - low) / (high - low) * PARTS_PER_BUCKET)
        stats = _count(matched_df, ["_bucket"], [sub_bucket_key])
        sub_buckets = {
            parent: _build_ranked_buckets(stats[idx,], parent[1].start)
            for idx, parent in enumerate(buckets)
        }
        return matched_df.select(df.columns), sub_buckets


def _count(
    df: DataFrame, by: Sequence[str], bucket_keys: Sequence[Column]
) -> dict[Group, list[tuple]]:
    """Collect the (min, max, count) of each bucket, keyed by group."""
    stats_df = df.groupBy(*by, *bucket_keys).agg(
        F.min("value"), F.max("value"), F.sum("count")
    )
    stats_by_group = defaultdict(list)
    for row in zip(*[column.to_pylist() for column in stats_df.toArrow().columns]):
        stats_by_group[row[: len(by)]].append(row[-3:])
    return stats_by_group


def _build_ranked_buckets(bucket_stats: Iterable[tuple], start: int) -> list[Bucket]:
    buckets = []
    for lowest, highest, size in sorted(bucket_stats):
        buckets.append(Bucket(start, size, lowest, highest))
        start += size
    return buckets


def _find_bucket_for_rank(rank: int, buckets: list[Bucket]) -> Bucket:
    bucket = buckets[
        bisect_right(buckets, rank, key=lambda candidate: candidate.start) - 1
    ]
    if not bucket.start <= rank < bucket.start + bucket.size:
        raise IndexError(f"there is no value of rank {rank}")
    return bucket
