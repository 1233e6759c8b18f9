"""Helpers for inspecting small DataFrames and query plans."""

import io
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.execution import create_small_dataframe


def apply(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    data_type: str,
    values: Iterable,
) -> list:
    """Evaluate a column expression on each input value and return the results."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"cell {data_type}"
    )
    return df.select(column_fn(col("cell"))).toArrow().column(0).to_pylist()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def dataframes_equal(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether column names, types and rows (including duplicates) match, ignoring row order. NaN equals NaN."""
    left_rows, right_rows = (
        Counter(map(repr, df.toArrow().to_pylist())) for df in (left_df, right_df)
    )
    return left_df.dtypes == right_df.dtypes and left_rows == right_rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the final stage's largest partition, as a measure of skew."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
