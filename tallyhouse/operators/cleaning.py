"""Cast columns and impute missing values without dropping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.functions.columns import column, filter_names_by_keywords
from tallyhouse.functions.numbers import to_finite_double, or_zero, truncate
from tallyhouse.functions.text import tidy_label
from tallyhouse.operators.statistics import Summary

# Column name substrings that identify counts, which hold integers.
COUNT_KEYWORDS = ("volume", "count", "quantity")


def cast_to_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast numeric or string columns to double. Unparseable and non-finite values become null."""
    return df.withColumns({name: to_finite_double(df, name) for name in columns})


def cast_to_numbers_or_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast numeric or string columns to double, or to bigint for counts. Missing and invalid values become 0."""
    cast_exprs = {name: to_finite_double(df, name) for name in columns}
    cast_exprs |= {
        name: truncate(cast_exprs[name])
        for name in filter_names_by_keywords(cast_exprs, COUNT_KEYWORDS)
    }
    return df.withColumns({name: or_zero(expr) for name, expr in cast_exprs.items()})


def clean_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim string columns and replace null or blank values with UNKNOWN."""
    return df.withColumns(
        {name: tidy_label(column(name).cast("string")) for name in columns}
    )


def fill_with_medians(df: DataFrame, summaries: Mapping[str, Summary]) -> DataFrame:
    """Cast summarized columns to double and impute missing values with the median, falling back to the mean, then 0."""
    fill_values = {
        name: next(
            value for value in (summary.median, summary.mean, 0.0) if value is not None
        )
        for name, summary in summaries.items()
    }
    return df.withColumns(
        {
            name: coalesce(to_finite_double(df, name), lit(fill))
            for name, fill in fill_values.items()
        }
    )
