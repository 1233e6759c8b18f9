"""Unpivot tables to long format (one row per cell) so a single grouped aggregation can cover many columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode

from tallyhouse.functions.columns import column
from tallyhouse.functions.numbers import is_finite


def cells(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_no`` (the index in ``columns``) and ``value``, retaining the ``keep`` columns."""
    values = array(*(column(name).cast(value_type) for name in columns))
    return df.select(*keep, posexplode(values).alias("column_no", "value"))


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns as doubles, keeping only finite values."""
    return cells(df, columns, "double").filter(is_finite(col("value")))


def look_up_by_column(values: Sequence[str | float | None]) -> Column:
    """Return the element of ``values`` at each row's ``column_no`` index."""
    return get(lit(list(values)), col("column_no"))
