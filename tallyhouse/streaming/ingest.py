"""Incremental ingestion from a landing folder into a warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.catalog import create_schema_for_table, identifier
from tallyhouse.sources.datasets import CORRUPT_RECORD_COLUMN, COLUMNAR_FORMATS
from tallyhouse.sources.deliveries import REJECTED_LINES, is_valid_record
from tallyhouse.sources.storage import Report
from tallyhouse.streaming.files import configure_stream_writer, read_file_stream


def ingest_new_files(
    spark: SparkSession,
    landing_folder: str,
    columns: str,
    table: str,
    checkpoint_folder: str,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> Report:
    """Ingest new files with exactly-once semantics, then stop. Safe to run on any schedule.

    ``columns`` is the input schema as DDL, e.g. 'id string, amount double'. The table and its catalog schema are
    created if missing, and the checkpoint tracks processed files. Malformed CSV or JSON records are written
    to a separate table with the suffix ``_rejected``.
    """

    def write_and_count(df: DataFrame, target: str, checkpoint: str) -> int:
        configure_stream_writer(df.writeStream, checkpoint, every=None).toTable(
            identifier(target), format="parquet"
        ).awaitTermination()
        spark.catalog.refreshTable(identifier(target))
        return spark.table(identifier(target)).count()

    create_schema_for_table(spark, table)
    if file_format in COLUMNAR_FORMATS:
        source_df = read_file_stream(spark, landing_folder, columns, file_format)
        return {
            "table": table,
            "rowCount": write_and_count(source_df, table, checkpoint_folder),
        }
    raw_df = read_file_stream(
        spark,
        landing_folder,
        f"{columns}, {CORRUPT_RECORD_COLUMN} string",
        file_format,
        multi_line=multi_line,
    )
    return {
        "table": table,
        "rowCount": write_and_count(
            raw_df.filter(is_valid_record()).drop(CORRUPT_RECORD_COLUMN),
            table,
            checkpoint_folder,
        ),
        REJECTED_LINES: write_and_count(
            raw_df.filter(~is_valid_record()),
            f"{table}_rejected",
            f"{checkpoint_folder}/rejected",
        ),
    }
