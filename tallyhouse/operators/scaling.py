"""Scale numeric columns using precomputed summary statistics."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.columns import column
from tallyhouse.functions.numbers import to_finite_double, round_half_up, classify_size
from tallyhouse.operators.statistics import Summary

DECIMAL_PLACES = 4
# Exclusive upper bounds of the LOW and MEDIUM categories, as multiples of the mean.
LOW_BELOW, MEDIUM_BELOW = 0.5, 1.5


def z_score(value: Column, summary: Summary) -> Column:
    """Return the unrounded z-score using the population standard deviation, or null if that is zero or undefined."""
    return (
        (value - summary.mean) / summary.stddev
        if summary.stddev
        else lit(None).cast("double")
    )


def min_max_scale(
    value: Column, minimum: float | None, maximum: float | None
) -> Column:
    """Scale so that ``minimum`` maps to 0 and ``maximum`` to 1, without rounding. Return null if they are equal."""
    return (
        lit(None).cast("double")
        if minimum == maximum
        else (value - minimum) / (maximum - minimum)
    )


def round_scaled_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Round scaled columns. Scaling and rounding in one projection would generate code too large to compile."""
    return df.withColumns(
        {name: round_half_up(column(name), DECIMAL_PLACES) for name in columns}
    )


def categorize_by_mean(value: Column, summary: Summary) -> Column:
    if summary.mean is None:
        return lit(None).cast("string")
    return classify_size(value, LOW_BELOW * summary.mean, MEDIUM_BELOW * summary.mean)


def with_scaled_columns(df: DataFrame, summaries: Mapping[str, Summary]) -> DataFrame:
    """Add ``X_zscore``, ``X_minmax`` and ``X_category`` for each summarized column X; null where X is missing."""
    new_columns = {}
    for name, summary in summaries.items():
        value = to_finite_double(df, name)
        new_columns[f"{name}_zscore"] = z_score(value, summary)
        new_columns[f"{name}_minmax"] = min_max_scale(
            value, summary.minimum, summary.maximum
        )
        new_columns[f"{name}_category"] = categorize_by_mean(value, summary)
    return round_scaled_columns(
        df.withColumns(new_columns),
        [name for name in new_columns if not name.endswith("_category")],
    )
