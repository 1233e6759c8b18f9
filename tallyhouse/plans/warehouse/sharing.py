"""Publish selected columns and rows as standalone tables.

A share is a copy rather than a view, so data excluded by a policy is absent from the files a recipient can access.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.columns import column, quoted
from tallyhouse.sources.catalog import create_schema_for_table, identifier, list_columns
from tallyhouse.sources.storage import Report

log = logging.getLogger(__name__)

# Table option that identifies a share. Tables without it are never overwritten.
SHARE_TABLE_PROPERTY = "tallyhouse.share"


@dataclass(frozen=True)
class SharePolicy:
    """Column- and row-level access policy for a share.

    ``columns`` is an allow list; leave it empty to allow all columns. ``hidden`` is a deny list that takes
    precedence; its names are case-insensitive and need not exist. ``row_filter`` is a SQL predicate that may
    reference unpublished columns.
    """

    columns: Sequence[str] = ()
    hidden: Sequence[str] = ()
    row_filter: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        denied = {name.lower() for name in self.hidden}
        allowed = [
            name for name in self.columns or df.columns if name.lower() not in denied
        ]
        if not allowed:
            raise ValueError("The policy leaves no column to publish")
        return (df.filter(self.row_filter) if self.row_filter else df).select(
            *map(column, allowed)
        )


def get_columns_by_position(
    spark: SparkSession, table: str, selection: str
) -> list[str]:
    """Resolve a 1-based selection such as '1,4,5', or 'all', to column names, ignoring out-of-range positions."""
    names = [field.name for field in list_columns(spark, table)]
    if selection.strip().lower() == "all":
        return names
    positions = dict.fromkeys(int(token) for token in selection.split(","))
    selected = [
        names[position - 1] for position in positions if 1 <= position <= len(names)
    ]
    if not selected:
        raise ValueError(
            f"The choice {selection!r} names none of the {len(names)} columns of {table}"
        )
    return selected


def within_last_days(date_column: str, days: int, run_date: date) -> str:
    """Build a predicate for dates on or after ``run_date`` minus ``days``. Reruns for a date select the same rows."""
    return (
        f"{quoted(date_column)} >= DATE '{run_date.isoformat()}' - INTERVAL {days} DAYS"
    )


def _is_share(spark: SparkSession, table: str) -> bool:
    return (
        f"'{SHARE_TABLE_PROPERTY}'"
        in spark.sql(f"SHOW CREATE TABLE {identifier(table)}").first()[0]
    )


def publish(df: DataFrame, target: str, policy: SharePolicy) -> DataFrame:
    """Apply ``policy`` to ``df``, save it as ``target``, replacing any existing share, and return the new table.

    The data is written to a staging table first, so a failed write leaves the existing share intact.
    """
    spark = df.sparkSession
    create_schema_for_table(spark, target)
    if spark.catalog.tableExists(identifier(target)) and not _is_share(spark, target):
        raise ValueError(
            f"{target} exists and is not a published share, so it is not replaced"
        )
    staging_table = identifier(f"{target}_{uuid.uuid4().hex[:12]}")
    policy.apply(df).write.option(SHARE_TABLE_PROPERTY, "true").saveAsTable(
        staging_table, "parquet"
    )
    spark.sql(f"DROP TABLE IF EXISTS {identifier(target)}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {identifier(target)}")
    return spark.table(identifier(target))


def describe_share(published_df: DataFrame, date_column: str | None = None) -> Report:
    """Log and return the share's row count and, if ``date_column`` is given, its date range."""
    aggregates = [count("*").alias("rowCount")]
    if date_column:
        aggregates += [
            F.min(column(date_column)).alias("firstDate"),
            F.max(column(date_column)).alias("lastDate"),
        ]
    report = published_df.agg(*aggregates).first().asDict()
    log.info("Published: %s", report)
    return report


def share_table(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Sequence[str] = (),
    column_numbers: str | None = None,
    hidden: Sequence[str] = (),
    row_filter: str | None = None,
    date_column: str | None = None,
) -> Report:
    """Publish a copy of a catalog table, optionally restricting its columns and rows."""
    if columns and column_numbers:
        raise ValueError("Choose the columns by name or by number, not both")
    if column_numbers:
        columns = get_columns_by_position(spark, source, column_numbers)
    published_df = publish(
        spark.table(identifier(source)),
        target,
        SharePolicy(columns, hidden, row_filter),
    )
    return {
        "table": target,
        "columns": published_df.columns,
        **describe_share(published_df, date_column),
    }
