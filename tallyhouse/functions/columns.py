"""Helpers for selecting columns by name or type, including names with special characters."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType

# Metadata column with a row's position in its source file. Used for ordering and never treated as data.
LINE_NO = "line_no"


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or spaces."""
    return col(quoted(name))


def data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != LINE_NO]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in data_columns(df)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in data_columns(df)
        if isinstance(df.schema[name].dataType, StringType)
    ]


def filter_names_by_keywords(
    names: Iterable[str], keywords: tuple[str, ...]
) -> list[str]:
    """Return the names that contain any keyword, ignoring case. ``keywords`` must be lowercase."""
    return [
        name for name in names if any(keyword in name.lower() for keyword in keywords)
    ]
