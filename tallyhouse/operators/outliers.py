"""Detect and cap outliers using per-column bounds."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tallyhouse.execution import cached
from tallyhouse.functions.columns import column
from tallyhouse.functions.numbers import clamp, is_finite, to_finite_double
from tallyhouse.operators.cells import unpivot_finite_values, look_up_by_column
from tallyhouse.operators.statistics import OUTLIER_STDDEVS, Bounds, Summary


def sigma_bounds(summaries: Mapping[str, Summary], sample: bool) -> dict[str, Bounds]:
    """Return three-sigma bounds for each column with enough values to compute them."""
    return {
        name: bounds
        for name, summary in summaries.items()
        if (bounds := summary.sigma_bounds(sample))
    }


def get_iqr_bounds(summaries: Mapping[str, Summary]) -> dict[str, Bounds]:
    """Return interquartile range (IQR) outlier bounds for each non-empty column."""
    return {
        name: bounds
        for name, summary in summaries.items()
        if (bounds := summary.fences())
    }


def outlier_conditions(bounds: Mapping[str, Bounds]) -> dict[str, Column]:
    """Build a condition per column that matches finite values strictly outside its bounds."""
    return {
        name: is_finite(column(name)) & ~column(name).between(*limits)
        for name, limits in bounds.items()
    }


def cap_columns(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Cast each column to double and clamp it to its bounds. Null and non-finite values yield null."""
    return df.withColumns(
        {
            name: clamp(to_finite_double(df, name), *limits)
            for name, limits in bounds.items()
        }
    )


@dataclass(frozen=True)
class CapStep:
    """One three-sigma capping iteration for a column: its input statistics, bounds and number of capped values."""

    mean: float
    stddev: float
    lower: float
    upper: float
    capped_count: int


def combine_cap_bounds(steps: Sequence[CapStep]) -> Bounds:
    """Return the bounds equivalent to applying all ``steps`` in order."""
    lower = max((step.lower for step in steps), default=-math.inf)
    return lower, min((step.upper for step in steps), default=math.inf)


def _aggregate_capped_values(
    counts_df: DataFrame, bounds: list[Bounds], centers: list[float]
) -> dict[int, Row]:
    """Aggregate each column's capped values, centering the sums near the mean for numerical stability."""
    lower, upper = (look_up_by_column(limits) for limits in zip(*bounds))
    value, weight = col("value"), col("copies")
    capped = least(greatest(value, lower), upper)
    offset = capped - look_up_by_column(centers)
    stats_df = counts_df.groupBy("column_no").agg(
        F.sum(weight).alias("size"),
        F.sum(weight * offset).alias("offsets"),
        F.sum(weight * offset * offset).alias("squares"),
        F.min(capped).alias("low"),
        F.max(capped).alias("high"),
        F.sum(when(value < lower, weight).otherwise(0)).alias("raised"),
        F.sum(when(value > upper, weight).otherwise(0)).alias("lowered"),
    )
    return {row.column_no: row for row in stats_df.collect()}


def _compute_mean_and_stddev(stats: Row, center: float) -> tuple[float, float]:
    if stats.low == stats.high:
        return stats.low, 0.0
    mean_offset = stats.offsets / stats["size"]
    return center + mean_offset, math.sqrt(
        max(0.0, stats.squares - mean_offset * stats.offsets) / (stats["size"] - 1)
    )


def cap_until_converged(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.01, max_steps: int = 20
) -> dict[str, list[CapStep]]:
    """Compute capping steps per column until no value changes by more than ``tolerance`` standard deviations.

    Capping reduces the variance, which can expose new outliers. Successive caps are equivalent to one cap at
    the tightest bounds, so no step depends on the previous step's output rows: the table is scanned once into
    value counts, and each step aggregates those. A column gets at most ``max_steps`` steps, and none if it has
    fewer than two values.
    """
    steps = [[] for _ in columns]
    bounds = [combine_cap_bounds([])] * len(columns)
    centers = [0.0] * len(columns)
    counts_df = (
        unpivot_finite_values(df, columns)
        .groupBy("column_no", "value")
        .agg(count("*").alias("copies"))
    )
    with cached(counts_df) as cached_df:
        for i, stats in _aggregate_capped_values(cached_df, bounds, centers).items():
            centers[i] = stats.offsets / stats["size"]
        pending = {
            i: row
            for i, row in _aggregate_capped_values(cached_df, bounds, centers).items()
            if row["size"] > 1
        }
        while pending:
            step_params = {}
            for i, before in pending.items():
                centers[i], stddev = _compute_mean_and_stddev(before, centers[i])
                lower, upper = (
                    centers[i] - OUTLIER_STDDEVS * stddev,
                    centers[i] + OUTLIER_STDDEVS * stddev,
                )
                bounds[i] = max(bounds[i][0], lower), min(bounds[i][1], upper)
                step_params[i] = stddev, lower, upper
            after = _aggregate_capped_values(cached_df, bounds, centers)
            for i, (stddev, lower, upper) in step_params.items():
                before = pending.pop(i)
                capped_count = after[i].raised * (before.low < lower) + after[
                    i
                ].lowered * (before.high > upper)
                steps[i].append(CapStep(centers[i], stddev, lower, upper, capped_count))
                max_change = max(lower - before.low, before.high - upper)
                if max_change > tolerance * stddev and len(steps[i]) < max_steps:
                    pending[i] = after[i]
    return dict(zip(columns, steps))
