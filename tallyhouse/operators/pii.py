"""Detect and mask columns that contain personally identifiable information (PII)."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.columns import column, filter_names_by_keywords, text_columns
from tallyhouse.functions.text import half_mask, is_free_text
from tallyhouse.operators.counting import tally

# Column name substrings that indicate PII. They match anywhere in a name, so "id" also matches "side":
# over-masking is safer than missing PII.
PII_KEYWORDS = (
    "id",
    "name",
    "email",
    "phone",
    "address",
    "ssn",
    "account",
    "trader",
    "customer",
    "user",
)
WIDE_PII_KEYWORDS = (*PII_KEYWORDS, "patient", "person")


def is_pii_name(name: str, keywords: tuple[str, ...] = PII_KEYWORDS) -> bool:
    return bool(filter_names_by_keywords([name], keywords))


def free_text_conditions(rows: DataFrame) -> dict[str, Column]:
    """Build a condition per string column that matches free text, which may contain PII."""
    return {name: is_free_text(column(name)) for name in text_columns(rows)}


def scan_for_pii(rows: DataFrame) -> list[tuple[str, bool, int]]:
    """Return each column's name, whether the name matches a PII keyword, and its count of free-text values."""
    counts = tally(rows, free_text_conditions(rows)).counts
    return [
        (name, is_pii_name(name, WIDE_PII_KEYWORDS), counts.get(name, 0))
        for name in rows.columns
    ]


def mask_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Partially mask the given columns, converting them to strings. Columns not in ``rows`` are ignored."""
    return rows.withColumns(
        {name: half_mask(column(name)) for name in columns if name in rows.columns}
    )
