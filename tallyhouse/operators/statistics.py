"""Summary statistics for numeric columns: count, min, max, moments and quartiles."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    var_pop,
    when,
)

from tallyhouse.execution import run_concurrently, create_small_dataframe
from tallyhouse.functions.columns import numeric_columns
from tallyhouse.functions.numbers import to_finite_double, percentage
from tallyhouse.operators.cells import unpivot_finite_values
from tallyhouse.operators.quantiles import (
    exact_quantiles,
    bucket_aggregates,
    magnitude_bucket,
)

QUARTILES = (0.25, 0.5, 0.75)
OUTLIER_STDDEVS = 3
IQR_MULTIPLIER = 1.5
# KLL quantile sketch size that gives a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384

Bounds = tuple[float, float]


@dataclass(frozen=True)
class Summary:
    """Summary statistics for a column's finite values. ``stddev`` is the population standard deviation."""

    count: int = 0
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    stddev: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    @classmethod
    def of_parts(cls, partials: Iterable[Row]) -> "Summary":
        """Merge partial ``moments`` aggregates computed over disjoint subsets of a column."""
        partials = sorted(
            (partial for partial in partials if partial["size"]),
            key=lambda partial: partial["low"],
        )
        if not partials:
            return cls()
        count = sum(partial["size"] for partial in partials)
        minimum = partials[0]["low"]
        maximum = max(partial["high"] for partial in partials)
        if minimum == maximum:
            # Floating-point error in the sums could otherwise make every value of a constant column an outlier.
            return cls(count, minimum, maximum, minimum, 0.0)
        mean = sum(partial["size"] * partial["mean"] for partial in partials) / count
        deltas = (partial["mean"] - mean for partial in partials)
        sum_of_squares = sum(
            partial["size"] * (partial["variance"] + delta * delta)
            for partial, delta in zip(partials, deltas)
        )
        return cls(count, minimum, maximum, mean, math.sqrt(sum_of_squares / count))

    def with_quartiles(self, q1: float, median: float, q3: float) -> "Summary":
        return replace(self, q1=q1, median=median, q3=q3)

    @property
    def sample_stddev(self) -> float | None:
        return (
            self.stddev * math.sqrt(self.count / (self.count - 1))
            if self.count > 1
            else None
        )

    def sigma_bounds(self, sample: bool) -> Bounds | None:
        """Return the mean +/- three sample or population standard deviations, or None if undefined."""
        stddev = self.sample_stddev if sample else self.stddev
        if stddev is None:
            return None
        return (
            self.mean - OUTLIER_STDDEVS * stddev,
            self.mean + OUTLIER_STDDEVS * stddev,
        )

    def fences(self) -> Bounds | None:
        """Return Tukey's fences (Q1 - 1.5 * IQR, Q3 + 1.5 * IQR), or None if the quartiles are not set."""
        if self.q1 is None:
            return None
        margin = IQR_MULTIPLIER * (self.q3 - self.q1)
        return self.q1 - margin, self.q3 + margin


def moments() -> list[Column]:
    """Return aggregate expressions over the unpivoted ``value`` column, as expected by ``Summary.of_parts``."""
    return [
        *bucket_aggregates(),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    ]


def column_moments(df: DataFrame, column_name: str) -> Column:
    """Return a struct of the ``moments`` aggregates over one column's finite values, for wide-format data."""
    value = to_finite_double(df, column_name)
    agg_funcs = {
        "size": F.count,
        "low": F.min,
        "high": F.max,
        "mean": avg,
        "variance": var_pop,
    }
    return struct(
        *(agg_func(value).alias(name) for name, agg_func in agg_funcs.items())
    )


def approx_quartiles(value: Column) -> Column:
    """Return an aggregate expression that estimates a double column's quartiles with a bounded-size KLL sketch."""
    sketch = kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
    return when(
        F.count(value) > 0, kll_sketch_get_quantile_double(sketch, lit(list(QUARTILES)))
    )


def summarize(
    df: DataFrame, columns: Sequence[str], quartiles: bool = False
) -> dict[str, Summary]:
    """Summarize numeric columns in one pass. Exact ``quartiles`` usually require one more pass."""
    if not columns:
        return {}
    unpivoted_df = unpivot_finite_values(df, columns)
    group_keys = (
        ["column_no", magnitude_bucket(col("value"))] if quartiles else ["column_no"]
    )
    partials_by_column = defaultdict(list)
    for partial in unpivoted_df.groupBy(*group_keys).agg(*moments()).collect():
        partials_by_column[partial["column_no"]].append(partial)
    summaries = [
        Summary.of_parts(partials_by_column.get(column_no, ()))
        for column_no in range(len(columns))
    ]
    if quartiles:
        for column_no, values in exact_quantiles(
            unpivoted_df, partials_by_column, QUARTILES
        ).items():
            summaries[column_no] = summaries[column_no].with_quartiles(*values)
    return dict(zip(columns, summaries))


def complete_summaries(
    df: DataFrame,
    columns: Sequence[str],
    precomputed: Mapping[str, Summary] | None = None,
) -> dict[str, Summary]:
    """Like ``summarize``, but scan only the columns that have no ``precomputed`` summary."""
    summaries = dict(precomputed or {})
    summaries |= summarize(df, [name for name in columns if name not in summaries])
    return {name: summaries[name] for name in columns}


def summarize_approx(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Like ``summarize``, but with approximate quartiles, so it always takes a single pass."""
    quartiles_agg = approx_quartiles(col("value")).alias("quartiles")
    stats_rows = (
        unpivot_finite_values(df, columns)
        .groupBy("column_no")
        .agg(*moments(), quartiles_agg)
        .collect()
    )
    summaries = {
        columns[row.column_no]: Summary.of_parts([row]).with_quartiles(*row.quartiles)
        for row in stats_rows
    }
    return {name: summaries.get(name, Summary()) for name in columns}


def describe(df: DataFrame) -> DataFrame:
    """Return the count, missing rate, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    spark = df.sparkSession
    row_count, summaries = run_concurrently(
        spark, df.count, lambda: summarize(df, numeric_columns(df), quartiles=True)
    )
    stats_rows = [
        (
            name,
            s.count,
            row_count - s.count,
            percentage(row_count - s.count, row_count, 2),
            s.mean,
            s.sample_stddev,
        )
        + (s.minimum, s.q1, s.median, s.q3, s.maximum)
        for name, s in summaries.items()
    ]
    schema = """
        column_name string, value_count bigint, missing_count bigint, missing_pct double, mean double,
        stddev double, min_value double, q1 double, median double, q3 double, max_value double"""
    return create_small_dataframe(spark, stats_rows, schema)
