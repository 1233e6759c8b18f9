"""Equal-width histograms of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, try_divide

from tallyhouse.execution import create_small_dataframe
from tallyhouse.operators.cells import unpivot_finite_values, look_up_by_column
from tallyhouse.operators.statistics import Bounds, Summary, summarize


def _get_bounds(summary: Summary) -> Bounds:
    if summary.minimum == summary.maximum:
        midpoint = summary.minimum or 0.0
        return midpoint - 0.5, midpoint + 0.5
    return summary.minimum, summary.maximum


def compute_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Return ``column_name``, ``bin``, ``lower_edge``, ``upper_edge`` and ``row_count``, including empty bins.

    The bins span the range of a column's finite values, and the last bin includes the maximum. A constant
    column uses its value plus or minus 0.5 as the range. A column with no finite values has no bins.
    """
    summaries = list(summarize(df, columns).values())
    low, high = (
        look_up_by_column(bounds) for bounds in zip(*map(_get_bounds, summaries))
    )
    bin_expr = least(
        floor(try_divide(bins * (col("value") - low), high - low)), lit(bins - 1)
    )
    binned_df = unpivot_finite_values(df, columns).select(
        "column_no", bin_expr.cast("int").alias("bin"), lit(1).alias("hits")
    )
    empty_bins = [
        (i, bin_no, 0)
        for i, summary in enumerate(summaries)
        if summary.count
        for bin_no in range(bins)
    ]
    counts_df = (
        binned_df.unionByName(
            create_small_dataframe(
                df.sparkSession, empty_bins, "column_no int, bin int, hits int"
            )
        )
        .groupBy("column_no", "bin")
        .agg(F.sum("hits").alias("row_count"))
    )
    return counts_df.select(
        look_up_by_column(columns).alias("column_name"),
        "bin",
        (low + col("bin") * (high - low) / bins).alias("lower_edge"),
        (low + (col("bin") + 1) * (high - low) / bins).alias("upper_edge"),
        "row_count",
    )
