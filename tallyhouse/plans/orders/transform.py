"""Clean and enrich orders using their profile statistics."""

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import column
from tallyhouse.operators.cleaning import fill_with_medians, clean_text_columns
from tallyhouse.operators.outliers import cap_columns, get_iqr_bounds
from tallyhouse.operators.profiling import Profile
from tallyhouse.operators.scaling import with_scaled_columns
from tallyhouse.operators.sequences import LineRange, with_line_rank
from tallyhouse.operators.statistics import Summary

ROW_ID = "row_id"


def _get_non_pii_summaries(orders: DataFrame, profile: Profile) -> dict[str, Summary]:
    """Return numeric column summaries, excluding PII columns, which are identifiers and become strings once masked."""
    return {
        name: summary
        for name, summary in profile.summaries.items()
        if name in orders.columns and name not in profile.pii_columns
    }


def clean_orders(orders: DataFrame, profile: Profile) -> DataFrame:
    """Normalize text, impute missing numeric values with the median, and cap outliers at the IQR bounds."""
    summaries = _get_non_pii_summaries(orders, profile)
    text_columns = [
        c.name
        for c in profile.columns
        if c.value_type == "string" and c.name in orders.columns
    ]
    return cap_columns(
        fill_with_medians(clean_text_columns(orders, text_columns), summaries),
        get_iqr_bounds(summaries),
    )


def enrich_orders(
    orders: DataFrame, profile: Profile, lines: LineRange | None = None
) -> DataFrame:
    """Add a z-score, min-max scaled value and size bucket for each measure, and a ``row_id`` ordered by line number.

    Pass the orders' line number range as ``lines`` to avoid an extra scan.
    """
    # Row numbering may shuffle, so do it before adding the derived columns.
    enriched_df = with_scaled_columns(
        with_line_rank(orders, ROW_ID, lines), _get_non_pii_summaries(orders, profile)
    )
    return enriched_df.select(
        *(column(name) for name in enriched_df.columns if name != ROW_ID), ROW_ID
    )
