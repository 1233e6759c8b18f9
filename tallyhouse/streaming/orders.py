"""Streaming jobs for the live order topic.

``messages`` is any stream with ``message_no``, ``received_at`` and ``payload``, plus ``topic_partition`` if
messages are numbered per partition. Every job deduplicates messages, however often or late they are redelivered,
and writes its micro-batches idempotently.
``every`` sets the trigger interval; if omitted, the job processes all available data and stops.
"""

import logging
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    left,
    length,
    lit,
    max_by,
    pmod,
    second,
    struct,
    timestamp_add,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.execution import cached
from tallyhouse.functions.numbers import holds, or_zero
from tallyhouse.functions.times import parse_time
from tallyhouse.models.price import PriceScorer
from tallyhouse.operators.pii import mask_columns
from tallyhouse.plans.orders import rules
from tallyhouse.sources.batches import BatchLog, KeyedTable
from tallyhouse.sources.tables import ORDER_FIELDS
from tallyhouse.streaming.messages import get_accepted_orders, decode_messages
from tallyhouse.streaming.repeats import (
    MESSAGE_NO,
    MessageBatch,
    run_message_stream,
    get_dedup_keys,
)

log = logging.getLogger(__name__)

MASKED_FIELDS = ("order_id", "side", "trader_id")
VIOLATION_COLUMNS = ("bad_value", "bad_code", "over_executed", "off_market")
STATE_FIELDS = (
    "order_status string, quantity int, executed_quantity int, execution_price double"
)
NEIGHBOURING_DIGITS, STATE_PARTS = 4, 4096
MINUTE_COUNT_COLUMNS = ("message_count", "filled_count", "total_volume")


def get_landed_orders_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{folder}/orders",
        f"message_no bigint, received_at timestamp_ntz, {ORDER_FIELDS}",
    )


def get_rejected_messages_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{folder}/rejected",
        "message_no bigint, received_at timestamp_ntz, payload string",
    )


def consume_orders(
    messages: DataFrame, output_folder: str, every: str | None = None
) -> None:
    """Ingest orders as typed rows and quarantine invalid messages with their raw payload."""
    orders_log = get_landed_orders_log(messages.sparkSession, output_folder)
    rejected_log = get_rejected_messages_log(messages.sparkSession, output_folder)

    def write_batch(batch: MessageBatch) -> None:
        is_rejected = ~col("accepted")
        decoded_df = decode_messages(batch.messages).withColumn(
            "payload", when(is_rejected, col("payload"))
        )
        with cached(decoded_df):
            batch.log(orders_log, decoded_df.filter("accepted"))
            batch.log(rejected_log, decoded_df.filter(is_rejected))

    run_message_stream(messages, output_folder, every, write_batch)


def mask_and_check_orders(orders_df: DataFrame) -> DataFrame:
    """Mask sensitive order fields and add ``slippage`` and a flag for each violation type."""
    mismatch_conditions = rules.execution_mismatch_conditions(orders_df)
    violations = (
        reduce(or_, rules.invalid_value_conditions(orders_df).values()),
        reduce(or_, rules.invalid_code_conditions().values()),
        mismatch_conditions[rules.OVER_EXECUTED],
        mismatch_conditions[rules.OFF_MARKET],
    )
    slippage = col("execution_price") - col("order_price")
    flags = dict(zip(VIOLATION_COLUMNS, map(holds, violations)))
    return mask_columns(orders_df, MASKED_FIELDS).withColumns(
        {"slippage": slippage, **flags}
    )


def get_checked_orders_log(spark: SparkSession, folder: str) -> BatchLog:
    schema = """
        message_no bigint, order_id string, symbol string, side string, trader_id string, slippage double,
        bad_value boolean, bad_code boolean, over_executed boolean, off_market boolean"""
    return BatchLog(spark, f"{folder}/checked", schema)


def check_live_orders(
    messages: DataFrame, output_folder: str, every: str | None = None
) -> None:
    """Mask, enrich and validate incoming orders, recording violation counts in each batch's commit metadata."""
    checked_log = get_checked_orders_log(messages.sparkSession, output_folder)

    def validate_batch(batch: MessageBatch) -> None:
        counts = {name: count_if(name) for name in VIOLATION_COLUMNS}
        commit_info = batch.log(
            checked_log,
            mask_and_check_orders(get_accepted_orders(batch.messages, any_number=True)),
            **counts,
        )
        log.info("Checked: %s", commit_info)

    run_message_stream(messages, output_folder, every, validate_batch)


def _run_upsert_stream(
    messages: DataFrame,
    folder: str,
    every: str | None,
    table: KeyedTable,
    to_updates: Callable[[DataFrame], DataFrame],
) -> None:
    """Convert each micro-batch's new messages to updates and upsert them into ``table``."""

    def upsert_batch(batch: MessageBatch) -> None:
        columns = [*get_dedup_keys(messages), *StructType.fromDDL(table.schema).names]
        updates_df = batch.first_deliveries(
            to_updates(get_accepted_orders(batch.messages)).select(*columns)
        )
        table.upsert(batch.number, table.merge(updates_df))

    run_message_stream(messages, folder, every, upsert_batch)


def _merge_states(states: DataFrame) -> DataFrame:
    latest = max_by(
        struct("order_status", "quantity", "executed_quantity", "execution_price"),
        "last_message_no",
    )
    merged_df = states.groupBy("symbol", "order_id").agg(
        F.max("last_message_no").alias("last_message_no"),
        F.sum("message_count").alias("message_count"),
        latest.alias("latest"),
    )
    return merged_df.select(
        "symbol", "order_id", "last_message_no", "message_count", "latest.*"
    )


def get_order_states_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"symbol string, order_id string, last_message_no bigint, message_count bigint, {STATE_FIELDS}"
    # Order IDs are sequential, so partitioning by ID prefix co-locates the orders that are still being updated.
    id_prefix = left("order_id", length("order_id") - NEIGHBOURING_DIGITS)
    return KeyedTable(
        spark,
        f"{folder}/states",
        schema,
        pmod(xxhash64(id_prefix), STATE_PARTS),
        _merge_states,
    )


def track_order_states(
    messages: DataFrame, output_folder: str, every: str | None = None
) -> None:
    """Maintain each order's current state from its highest-numbered message, regardless of arrival order."""

    def to_states(orders_df: DataFrame) -> DataFrame:
        return orders_df.withColumns(
            {"last_message_no": col(MESSAGE_NO), "message_count": lit(1).cast("bigint")}
        )

    _run_upsert_stream(
        messages,
        output_folder,
        every,
        get_order_states_table(messages.sparkSession, output_folder),
        to_states,
    )


def _sum_minute_counts(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy("symbol", "minute_start").agg(
        *(F.sum(name).alias(name) for name in MINUTE_COUNT_COLUMNS)
    )


def _get_minute_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "symbol string, minute_start timestamp_ntz, message_count bigint, filled_count bigint, total_volume bigint"
    epoch_day = unix_date(col("minute_start").cast("date"))
    return KeyedTable(spark, f"{folder}/minutes", schema, epoch_day, _sum_minute_counts)


def track_minute_stats(
    messages: DataFrame, output_folder: str, every: str | None = None
) -> None:
    """Aggregate message count, fills and volume per symbol and event-time minute. Late data is always included."""

    def to_minute_counts(orders_df: DataFrame) -> DataFrame:
        event_time = parse_time(col("order_timestamp"))
        counts = (
            lit(1),
            holds(col("order_status") == "FILLED"),
            or_zero(col("volume")),
        )
        return orders_df.filter(event_time.isNotNull()).select(
            *get_dedup_keys(orders_df),
            "symbol",
            timestamp_add("SECOND", -second(event_time), event_time).alias(
                "minute_start"
            ),
            *(
                count.cast("bigint").alias(name)
                for name, count in zip(MINUTE_COUNT_COLUMNS, counts)
            ),
        )

    _run_upsert_stream(
        messages,
        output_folder,
        every,
        _get_minute_counts_table(messages.sparkSession, output_folder),
        to_minute_counts,
    )


def read_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-minute aggregates and add the fill rate."""
    fill_rate = (col("filled_count") / col("message_count") * 100).alias(
        "fill_rate_pct"
    )
    counts_df = _get_minute_counts_table(spark, folder).read()
    return counts_df.select(
        "symbol",
        "minute_start",
        "message_count",
        "filled_count",
        fill_rate,
        "total_volume",
    )


def get_predictions_log(spark: SparkSession, folder: str) -> BatchLog:
    schema = "message_no bigint, order_id string, symbol string, predicted_price double"
    return BatchLog(spark, f"{folder}/predictions", schema)


def score_pending_orders(
    messages: DataFrame, model_folder: str, output_folder: str, every: str | None = None
) -> None:
    """Predict each pending order's execution price with a saved model, loaded once before the stream starts."""
    scorer = PriceScorer.load(messages.sparkSession, model_folder)
    predictions_log = get_predictions_log(messages.sparkSession, output_folder)

    def score_batch(batch: MessageBatch) -> None:
        pending_df = get_accepted_orders(batch.messages).filter(
            col("order_status") == "PENDING"
        )
        partition_columns = set(get_dedup_keys(messages)) - {MESSAGE_NO}
        batch.log(
            predictions_log,
            scorer.score(
                pending_df, MESSAGE_NO, *partition_columns, "order_id", "symbol"
            ),
        )

    run_message_stream(messages, output_folder, every, score_batch)
