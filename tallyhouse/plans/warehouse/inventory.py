"""Audit tables before sharing: column metadata, PII and missing values."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, TimestampNTZType

from tallyhouse.execution import run_concurrently, create_small_dataframe
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.counting import tally
from tallyhouse.operators.pii import is_pii_name, scan_for_pii
from tallyhouse.operators.profiling import is_missing
from tallyhouse.sources.catalog import identifier, list_columns, list_tables


def _type_name(data_type: DataType) -> str:
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def schema_inventory(spark: SparkSession, schema: str) -> DataFrame:
    """List every column in a catalog schema with its type, its table's row count and a name-based PII flag."""
    tables = list_tables(spark, schema)
    row_counts = run_concurrently(
        spark, *(spark.table(identifier(f"{schema}.{table}")).count for table in tables)
    )
    rows = [
        (
            table,
            field.name,
            position,
            _type_name(field.dataType),
            row_count,
            is_pii_name(field.name),
        )
        for table, row_count in zip(tables, row_counts)
        for position, field in enumerate(
            list_columns(spark, f"{schema}.{table}"), start=1
        )
    ]
    output_schema = "table_name string, column_name string, position int, data_type string, row_count bigint, is_pii boolean"
    return create_small_dataframe(spark, rows, output_schema)


def detect_pii_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Detect PII columns by name and a full scan of their values. Return only flags and counts, never the values."""
    scan_results = run_concurrently(
        spark, *(partial(scan_for_pii, df) for df in tables.values())
    )
    rows = [
        (
            table,
            name,
            has_pii_name,
            free_text_count,
            has_pii_name or free_text_count > 0,
        )
        for table, scan_result in zip(tables, scan_results)
        for name, has_pii_name, free_text_count in scan_result
    ]
    schema = "table_name string, column_name string, by_name boolean, long_text_count bigint, is_pii boolean"
    return create_small_dataframe(spark, rows, schema)


def _rank_columns_by_missing_count(rows: DataFrame) -> list[tuple[str, int, float]]:
    totals = tally(
        rows,
        {name: is_missing(rows, name, infinite_too=False) for name in rows.columns},
    )
    missing_stats = [
        (name, count, percentage(count, totals.rows, 2))
        for name, count in totals.counts.items()
        if count
    ]
    return sorted(missing_stats, key=lambda entry: (-entry[1], entry[0]))


def summarize_missing_values(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the columns with null, empty or NaN values, ranked within each table by descending missing count."""
    table_stats = run_concurrently(
        spark, *(partial(_rank_columns_by_missing_count, df) for df in tables.values())
    )
    rows = [
        (table, *entry, rank)
        for table, stats in zip(tables, table_stats)
        for rank, entry in enumerate(stats, start=1)
    ]
    schema = "table_name string, column_name string, missing_count bigint, missing_pct double, rank int"
    return create_small_dataframe(spark, rows, schema)
