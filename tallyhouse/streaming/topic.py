"""Order ingestion from a partitioned topic into a warehouse table, with offset reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.execution import cached
from tallyhouse.functions.times import parse_time
from tallyhouse.sources.batches import BatchLog, CommitLog
from tallyhouse.sources.catalog import create_partitioned_table, identifier
from tallyhouse.sources.tables import ORDER_FIELDS
from tallyhouse.streaming.files import read_file_stream
from tallyhouse.streaming.messages import decode_messages
from tallyhouse.streaming.repeats import (
    MESSAGE_NO,
    TOPIC_PARTITION,
    MessageBatch,
    run_message_stream,
)

OFFSET = "offset"
ORDER_DATE = "order_date"
PARTITION_OFFSET_FIELDS = f"{TOPIC_PARTITION} int, {OFFSET} bigint"
RECORD_SCHEMA = f"{PARTITION_OFFSET_FIELDS}, payload string"


def get_rejected_records_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/rejected", RECORD_SCHEMA)


def _exclude_existing_orders(orders_df: DataFrame, table: str) -> DataFrame:
    """Drop orders already written by an interrupted attempt, scanning only the relevant date partitions."""
    spark = orders_df.sparkSession
    spark.catalog.recoverPartitions(table)
    dates = [day for (day,) in orders_df.select(ORDER_DATE).distinct().collect()]
    existing_df = spark.table(table).filter(
        col(ORDER_DATE).isin(dates) | col(ORDER_DATE).isNull()
    )
    return orders_df.join(existing_df, [TOPIC_PARTITION, OFFSET], "left_anti")


def load_order_topic(
    records_df: DataFrame, table: str, output_folder: str, every: str | None = None
) -> None:
    """Write a topic's orders exactly once to a table partitioned by order date, and quarantine invalid records.

    ``records_df`` is a stream of ``topic_partition``, ``offset`` and ``payload``, keyed by partition and offset. The
    table is stored under the output folder, and new date partitions become visible as they are written.
    """
    spark = records_df.sparkSession
    schema = f"{PARTITION_OFFSET_FIELDS}, {ORDER_FIELDS}, {ORDER_DATE} date"
    create_partitioned_table(
        spark, table, schema, ORDER_DATE, f"{output_folder}/orders"
    )
    target = identifier(table)
    rejected_log = get_rejected_records_log(spark, output_folder)
    started_log = CommitLog(spark, f"{output_folder}/begun")

    def write_batch(batch: MessageBatch) -> None:
        if rejected_log.receipt(batch.number):
            return
        deduped_df = batch.first_deliveries(batch.messages).withColumnRenamed(
            MESSAGE_NO, OFFSET
        )
        with cached(decode_messages(deduped_df)) as decoded_df:
            orders_df = decoded_df.filter("accepted").withColumn(
                ORDER_DATE, parse_time(col("order_timestamp")).cast("date")
            )
            if started_log.receipt(batch.number):
                orders_df = _exclude_existing_orders(orders_df, target)
            else:
                started_log.sign(batch.number)
            orders_df.select(*spark.table(target).columns).hint(
                "rebalance", ORDER_DATE
            ).write.insertInto(target)
            spark.catalog.refreshTable(target)
            rejected_log.append(
                batch.number,
                decoded_df.filter("NOT accepted").select(
                    TOPIC_PARTITION, OFFSET, "payload"
                ),
            )

    messages = records_df.select(
        TOPIC_PARTITION, col(OFFSET).alias(MESSAGE_NO), "payload"
    )
    run_message_stream(messages, output_folder, every, write_batch)


def load_topic_files(
    spark: SparkSession,
    input_path: str,
    table: str,
    output_folder: str,
    every: str | None = None,
) -> None:
    """Load a topic's orders into a warehouse table from Parquet files with topic_partition, offset and payload."""
    load_order_topic(
        read_file_stream(spark, input_path, RECORD_SCHEMA), table, output_folder, every
    )


def stored_offsets(spark: SparkSession, table: str) -> DataFrame:
    """Return the table's message count, distinct order count and offset range per topic partition and order date."""
    return (
        spark.table(identifier(table))
        .groupBy(TOPIC_PARTITION, ORDER_DATE)
        .agg(
            count("*").alias("message_count"),
            count_distinct("symbol", "order_id").alias("order_count"),
            F.min(OFFSET).alias("first_offset"),
            F.max(OFFSET).alias("last_offset"),
        )
    )
