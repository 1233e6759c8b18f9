"""Assign line numbers in file order without shuffling all rows into a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from tallyhouse.functions.columns import LINE_NO, column
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.sources.storage import checkpoint_dataframe

BLOCK_COLUMNS = ("_file", "_offset")
READ_ORDER_COLUMN = "_read_order"


def file_position_columns() -> list[Column]:
    """Return columns for each row's file path, block offset and read order.

    The read order is only valid within a single scan, so write or cache it before use.
    """
    block = (
        col(f"_metadata.{field}").alias(name)
        for field, name in zip(("file_path", "file_block_start"), BLOCK_COLUMNS)
    )
    return [*block, monotonically_increasing_id().alias(READ_ORDER_COLUMN)]


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Fill in missing ``line_no`` values and drop the columns added by ``file_position_columns``.

    Existing line numbers are preserved. Other rows get their position across all files, ordered by file path and
    offset by the maximum existing line number.
    """
    output_columns = [
        column(name)
        for name in df.columns
        if name not in (*BLOCK_COLUMNS, READ_ORDER_COLUMN)
    ]
    blocks_df = df.groupBy(*BLOCK_COLUMNS).agg(
        count("*").alias("_lines"),
        F.max(READ_ORDER_COLUMN).alias("_last_read"),
        count(LINE_NO).alias("_numbered"),
        F.max(LINE_NO).alias("_highest"),
    )
    blocks_df = checkpoint_dataframe(blocks_df)
    missing_count, max_line_no = blocks_df.agg(
        F.sum("_lines") - F.sum("_numbered"), F.max("_highest")
    ).first()
    if not missing_count:
        return df.select(*output_columns)
    block_ends_df = with_running_totals(
        blocks_df, {"_last_line": col("_lines")}, [], BLOCK_COLUMNS
    )
    position = col("_last_line") - (col("_last_read") - col(READ_ORDER_COLUMN))
    joined_df = Lookup.measured(block_ends_df).attach(
        df, BLOCK_COLUMNS, spread_by=READ_ORDER_COLUMN
    )
    return joined_df.withColumn(
        LINE_NO, coalesce(LINE_NO, (max_line_no or 0) + position)
    ).select(*output_columns)
