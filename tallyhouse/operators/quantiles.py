"""Compute exact quantiles by iterative bucketing, without sorting or collecting the values.

The first pass counts values in narrow logarithmic buckets to find the bucket containing each target rank.
Each subsequent pass splits only those buckets, until the rank falls on a bucket's minimum or maximum. Only
bucket aggregates are shuffled. Monetary amounts and share counts take two or three passes regardless of table
size, and no double column takes more than six.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, log2, signum

from tallyhouse.execution import create_small_dataframe

BUCKETS_PER_DOUBLING = 128
BUCKETS_PER_SPLIT = 2048


class RankRange(NamedTuple):
    """A range of ``size`` consecutive values in a column's sort order. Ranks are zero-based."""

    column_no: int
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the range's endpoints determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def magnitude_bucket(value: Column) -> Column:
    """Assign a value to a logarithmic bucket about 0.5% wide. The range of doubles bounds the number of buckets."""
    shifted_log2 = log2(F.abs(value)) + 1100
    return (signum(value) * shifted_log2 * BUCKETS_PER_DOUBLING).cast("int")


def bucket_aggregates() -> list[Column]:
    """Return aggregate expressions for a bucket's count (``size``), minimum (``low``) and maximum (``high``)."""
    return [
        count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _spans(buckets: Iterable[Row], column_no: int, first_rank: int) -> list[RankRange]:
    ranges = []
    for low, high, size in sorted(
        (bucket["low"], bucket["high"], bucket["size"]) for bucket in buckets
    ):
        ranges.append(RankRange(column_no, first_rank, size, low, high))
        first_rank += size
    return ranges


def _split_ranges(values_df: DataFrame, ranges: set[RankRange]) -> list[RankRange]:
    """Split ``ranges`` (at most two per requested quantile) into finer buckets and count the values in each."""
    schema = "column_no int, first_rank bigint, size bigint, start double, end double"
    ranges_df = broadcast(
        create_small_dataframe(values_df.sparkSession, ranges, schema)
    )
    value = col("value")
    start = col("start")
    end = col("end")
    buckets_df = (
        values_df.join(ranges_df, "column_no")
        .filter(value.between(start, end))
        .groupBy(
            "column_no",
            "first_rank",
            floor((value - start) / (end - start) * BUCKETS_PER_SPLIT),
        )
        .agg(*bucket_aggregates())
    )
    buckets_by_parent = defaultdict(list)
    for bucket in buckets_df.collect():
        buckets_by_parent[bucket["column_no"], bucket["first_rank"]].append(bucket)
    return [
        rank_range
        for parent, buckets in buckets_by_parent.items()
        for rank_range in _spans(buckets, *parent)
    ]


def _find_values_at_ranks(
    values_df: DataFrame, ranges: list[RankRange], ranks: set[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    values_by_rank = {}
    while True:
        ranges.sort()
        ranges_to_split = set()
        for column_no, rank in ranks - values_by_rank.keys():
            rank_range = ranges[bisect_right(ranges, (column_no, rank, math.inf)) - 1]
            value = rank_range.value_at(rank)
            if value is None:
                ranges_to_split.add(rank_range)
            else:
                values_by_rank[column_no, rank] = value
        if not ranges_to_split:
            return values_by_rank
        ranges = _split_ranges(values_df, ranges_to_split)


def exact_quantiles(
    values_df: DataFrame,
    buckets_by_column: dict[int, list[Row]],
    probabilities: Sequence[float],
) -> dict[int, tuple[float, ...]]:
    """Return each column's quantiles, linearly interpolated at the positions ``probability * (n - 1)``.

    ``values_df`` holds finite values in long format. ``buckets_by_column`` holds each column's
    ``bucket_aggregates`` for every ``magnitude_bucket``. The caller runs that first pass so it can compute
    other statistics in the same scan.
    """
    positions = {
        column_no: [
            probability * (sum(bucket["size"] for bucket in buckets) - 1)
            for probability in probabilities
        ]
        for column_no, buckets in buckets_by_column.items()
    }
    ranks = {
        (column_no, rank)
        for column_no in positions
        for position in positions[column_no]
        for rank in (math.floor(position), math.ceil(position))
    }
    ranges = [
        rank_range
        for column_no, buckets in buckets_by_column.items()
        for rank_range in _spans(buckets, column_no, 0)
    ]
    values_by_rank = _find_values_at_ranks(values_df, ranges, ranks)

    def interpolate(column_no: int, position: float) -> float:
        lower = values_by_rank[column_no, math.floor(position)]
        upper = values_by_rank[column_no, math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    return {
        column_no: tuple(
            interpolate(column_no, position) for position in positions[column_no]
        )
        for column_no in positions
    }
