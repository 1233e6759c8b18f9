"""Streaming queries over a data directory. Each streams a table's files to completion and returns the output."""

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.sources.storage import new_run_folder
from tallyhouse.sources.tables import SCHEMAS, load_table, table_path
from tallyhouse.streaming import monitoring, orders
from tallyhouse.streaming.files import read_file_stream

MESSAGES_TABLE = "order_messages"


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def order_stream_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed orders ingested from the live topic."""
    folder = new_run_folder(spark, "live-orders")
    orders.consume_orders(_read_table_stream(spark, data_dir, MESSAGES_TABLE), folder)
    return orders.get_landed_orders_log(spark, folder).read()


def order_stream_masked_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked live orders with slippage and violation flags."""
    folder = new_run_folder(spark, "live-checks")
    orders.check_live_orders(
        _read_table_stream(spark, data_dir, MESSAGES_TABLE), folder
    )
    return orders.get_checked_orders_log(spark, folder).read()


def order_stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each live order."""
    folder = new_run_folder(spark, "live-states")
    orders.track_order_states(
        _read_table_stream(spark, data_dir, MESSAGES_TABLE), folder
    )
    return orders.get_order_states_table(spark, folder).read()


def order_stream_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message count, fill rate and volume per symbol and minute."""
    folder = new_run_folder(spark, "live-minutes")
    orders.track_minute_stats(
        _read_table_stream(spark, data_dir, MESSAGES_TABLE), folder
    )
    return orders.read_minute_stats(spark, folder)


def audit_stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for high-risk audit findings."""
    folder = new_run_folder(spark, "audit-alerts")
    monitoring.raise_audit_alerts(
        _read_table_stream(spark, data_dir, "audit_findings"), folder
    )
    return monitoring.read_audit_alerts(spark, folder)


def bank_stream_aml_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-account aggregates of transactions above the anti-money-laundering threshold."""
    folder = new_run_folder(spark, "aml-watch")
    monitoring.watch_large_transactions(
        _read_table_stream(spark, data_dir, "bank_transactions"), folder
    )
    return monitoring.get_large_transactions_table(spark, folder).read()
