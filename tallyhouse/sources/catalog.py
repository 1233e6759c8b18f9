"""Manage schemas and tables in the session catalog."""

import re
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from tallyhouse.functions.columns import quoted
from tallyhouse.sources.datasets import (
    FORMATS,
    infer_format,
    get_read_options,
    read_stored_schema,
)
from tallyhouse.sources.storage import qualify_path, list_names

# Delta tables require the Delta Lake connector on the cluster.
TABLE_FORMATS = (*FORMATS, "delta")


def identifier(name: str) -> str:
    """Quote a multipart identifier such as ``schema.table`` for safe use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def default_table_name(path: str) -> str:
    """Derive a table name from the path's basename, e.g. 'Trade-Orders.json' becomes 'trade_orders_json'."""
    return re.sub(r"[^a-z0-9_]", "_", PurePosixPath(path).name.lower())


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create ``schema`` if missing. Managed tables are stored in ``location``, by default the warehouse directory."""
    location_clause = _location_clause(spark, location) if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} {location_clause}")


def create_schema_for_table(
    spark: SparkSession, table: str, location: str | None = None
) -> None:
    """Create the schema of a qualified table name if it does not exist."""
    schema, _, _ = table.rpartition(".")
    if schema:
        create_schema(spark, schema, location)


def create_partitioned_table(
    spark: SparkSession, table: str, columns_ddl: str, partition_by: str, path: str
) -> None:
    """Create an external Parquet table at ``path`` if it does not exist, recovering any existing partitions."""
    create_schema_for_table(spark, table)
    if spark.catalog.tableExists(identifier(table)):
        return
    spark.sql(f"""
        CREATE TABLE {identifier(table)} ({columns_ddl}) USING parquet OPTIONS (compression 'snappy')
        PARTITIONED BY ({quoted(partition_by)}) {_location_clause(spark, path)}""")
    if list_names(spark, path):
        spark.catalog.recoverPartitions(identifier(table))


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table, keeping its files. Raise for a managed table, since dropping it would delete data."""
    if not spark.catalog.tableExists(identifier(table)):
        return
    if spark.catalog.getTable(identifier(table)).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table: dropping it would delete its data"
        )
    spark.sql(f"DROP TABLE {identifier(table)}")


def _create_external_table(
    spark: SparkSession, table: str, path: str, file_format: str
) -> None:
    is_partitioned = file_format in FORMATS and any(
        "=" in entry for entry in list_names(spark, path)
    )
    # A stored schema avoids a JSON inference pass, but the catalog only discovers partition columns by inference.
    schema = (
        read_stored_schema(spark, path)
        if file_format == "json" and not is_partitioned
        else None
    )
    options = get_read_options(spark, path, file_format) | (
        {"inferSchema": "true"} if file_format == "csv" else {}
    )
    spark.catalog.createTable(
        identifier(table), qualify_path(spark, path), file_format, schema, **options
    )
    if is_partitioned:
        spark.catalog.recoverPartitions(identifier(table))


def register_table(
    spark: SparkSession,
    path: str,
    schema: str,
    name: str | None = None,
    file_format: str | None = None,
    replace: bool = False,
) -> str:
    """Register the files at ``path`` in place as an external table, and return its qualified name.

    The name and format are inferred from the path unless specified. An existing table is left unchanged
    unless ``replace`` is set.
    """
    file_format = (file_format or infer_format(path)).lower()
    if file_format not in TABLE_FORMATS:
        raise ValueError(
            f"Unsupported table format {file_format!r}: expected one of {', '.join(TABLE_FORMATS)}"
        )
    table = f"{schema}.{name or default_table_name(path)}"
    create_schema(spark, schema)
    if replace:
        drop_table(spark, table)
    if not spark.catalog.tableExists(identifier(table)):
        _create_external_table(spark, table, path, file_format)
    return table


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted names of the tables and permanent views in ``schema``."""
    tables = spark.sql(f"SHOW TABLES IN {identifier(schema)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def list_columns(spark: SparkSession, table: str) -> list[StructField]:
    """Return a table's columns in schema order."""
    return spark.table(identifier(table)).schema.fields


def browse_catalog(spark: SparkSession) -> dict[str, Any]:
    """List the session's catalogs, and the tables and views in each schema of the current catalog."""
    return {
        "catalogs": [catalog.name for catalog in spark.catalog.listCatalogs()],
        "schemas": {
            schema.name: list_tables(spark, schema.name)
            for schema in spark.catalog.listDatabases()
        },
    }
