"""Register data directories as warehouse tables and verify that they are readable."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyhouse.functions.numbers import to_finite_double, or_zero
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.profiling import preview_table
from tallyhouse.sources.catalog import identifier, register_table
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.storage import Report

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


def register_and_verify(
    spark: SparkSession,
    path: str,
    schema: str,
    name: str | None = None,
    file_format: str | None = None,
    replace: bool = False,
    summary_path: str | None = None,
) -> Report:
    """Register a directory in place as an external table, then count its rows and fetch a five-row sample.

    For an orders table, pass ``summary_path`` to write a status summary and get the row count from the same scan.
    """
    table = register_table(spark, path, schema, name, file_format, replace)
    df = spark.table(identifier(table))
    row_count = _write_status_summary(df, summary_path) if summary_path else None
    report = {"table": table, **preview_table(df, SAMPLE_ROWS, row_count)}
    log.info("%s holds %d rows", table, report["rowCount"])
    return report


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Return the order count and average price by status, with consistent results across file formats."""
    status = empty_to_null(col("order_status").cast("string"))
    return orders.groupBy(status.alias("order_status")).agg(
        count("*").alias("order_count"),
        F.round(avg(to_finite_double(orders, "order_price")), 2).alias("avg_price"),
    )


def _write_status_summary(orders: DataFrame, path: str) -> int:
    """Write the status summary and return the total order count. Each order belongs to exactly one status group."""
    totals = {"orders": or_zero(F.sum("order_count"))}
    return write_dataset(order_status_summary(orders), path, totals=totals)["orders"]
