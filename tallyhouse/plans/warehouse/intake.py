"""Ingest raw deliveries into the data lake as typed catalog tables, reconciled against the source files."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    try_divide,
    unix_date,
)
from pyspark.sql.types import DateType, NumericType, StructField

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.columns import column
from tallyhouse.functions.numbers import or_zero
from tallyhouse.plans.banking import statements
from tallyhouse.sources.catalog import create_schema, identifier, register_table
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.deliveries import REJECTED_LINES, ControlTotalError, Delivery
from tallyhouse.sources.storage import Report, read_document

log = logging.getLogger(__name__)


class RawFiles(NamedTuple):
    """Source files for the ``table`` feed. Set ``multi_line`` if quoted CSV fields may contain line breaks."""

    path: str
    file_format: str
    table: str
    multi_line: bool = False


def _load_delivery(
    spark: SparkSession, files: RawFiles, lake_folder: str, schema: str
) -> Report:
    delivery = Delivery.of_feed(
        spark, files.table, files.path, files.multi_line, files.file_format
    )
    output_path = f"{lake_folder}/tables/{files.table}.parquet"
    source_deposits = (
        statements.compute_delivery_totals(delivery)["deposit_paise"]
        if "deposit_amt" in delivery.sources
        else None
    )
    report = delivery.land(
        output_path, f"{lake_folder}/rejected/{files.table}.parquet", numbered=False
    )
    if report["rows"] + report[REJECTED_LINES] != (
        source_count := delivery.count_delivered()
    ):
        raise ControlTotalError(
            f"{files.path} holds {source_count} records, but loading it gave {report}"
        )
    if (
        source_deposits is not None
        and source_deposits
        != statements.control_totals(read_dataset(spark, output_path))["deposit_paise"]
    ):
        raise ControlTotalError(
            f"The deposits of {output_path} are not the {source_deposits} paise that {files.path} holds"
        )
    report["table"] = register_table(
        spark, output_path, schema, files.table, replace=True
    )
    log.info("Loaded: %s", report)
    return report


def build_lake(
    spark: SparkSession, deliveries: Sequence[RawFiles], lake_folder: str, schema: str
) -> dict[str, Report]:
    """Load each delivery into a table in ``schema``, overwriting existing data, and return the reports by table.

    Values and duplicates are preserved, and malformed records are quarantined with their raw text. A load fails
    unless its loaded and rejected counts sum to the source count and its deposit total matches the source total.
    """
    tables = [files.table for files in deliveries]
    if len(set(tables)) < len(tables):
        raise ValueError("A table takes one delivery; put its files into one folder")
    create_schema(spark, schema, f"{lake_folder}/schema")
    load_tasks = (
        partial(_load_delivery, spark, files, lake_folder, schema)
        for files in deliveries
    )
    return dict(zip(tables, run_concurrently(spark, *load_tasks)))


def take_in(
    spark: SparkSession, list_path: str, lake_folder: str, schema: str
) -> DataFrame:
    """Build the lake from a JSON manifest of deliveries (path, file_format, table) and return its control totals."""
    deliveries = [RawFiles(**entry) for entry in read_document(spark, list_path)]
    return lake_control_totals(
        spark,
        lake_folder,
        schema,
        list(build_lake(spark, deliveries, lake_folder, schema)),
    )


def _control_value(field: StructField) -> Column:
    col = column(field.name)
    if isinstance(field.dataType, NumericType):
        return col
    return (
        unix_date(col)
        if isinstance(field.dataType, DateType)
        else length(col.cast("string"))
    )


def lake_control_totals(
    spark: SparkSession, lake_folder: str, schema: str, tables: Sequence[str]
) -> DataFrame:
    """Return each column's null count and control total (the sum of numeric values, epoch days or string lengths)."""

    def compute_table_totals(table_name: str) -> DataFrame:
        df = spark.table(identifier(f"{schema}.{table_name}"))
        column_stats = (
            struct(
                lit(field.name).alias("column_name"),
                count_if(column(field.name).isNull()).alias("null_count"),
                or_zero(F.sum(_control_value(field).cast("double"))).alias(
                    "control_total"
                ),
            )
            for field in df.schema
        )
        rejected_count = read_dataset(
            spark, f"{lake_folder}/rejected/{table_name}.parquet"
        ).count()
        return df.agg(
            count("*").alias("row_count"), inline(array(*column_stats))
        ).select(
            lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            lit(rejected_count).cast("bigint").alias("rejected_lines"),
            "null_count",
            try_divide(100.0 * F.col("null_count"), "row_count").alias("null_pct"),
            "control_total",
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, tables))
