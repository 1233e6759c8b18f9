"""Streaming jobs that monitor audit findings and bank transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, pmod, xxhash64

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.dedupe import latest_per_key
from tallyhouse.plans.banking.statements import is_reportable
from tallyhouse.sources.batches import BATCH, KeyedTable
from tallyhouse.streaming.files import run_stream

NUM_ACCOUNT_PARTITIONS = 64
ALERT_COLUMN_TYPES = {
    "line_no": "bigint",
    "location_id": "bigint",
    "sector_score": "double",
    "money_value": "double",
    "inherent_risk": "double",
    "control_risk": "double",
    "detection_risk": "double",
    "audit_risk": "double",
}


def raise_audit_alerts(
    findings: DataFrame, output_folder: str, every: str | None = None
) -> None:
    """Write an alert for each high-risk finding to an append-only log."""
    alerts_df = findings.filter(col("risk") == 1).select(*ALERT_COLUMN_TYPES)
    run_stream(
        alerts_df.writeStream.format("parquet").option(
            "path", f"{output_folder}/alerts"
        ),
        output_folder,
        every,
    )


def read_audit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ALERT_COLUMN_TYPES.items()
    )
    return spark.read.schema(schema).parquet(f"{folder}/alerts")


def get_large_transactions_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = """
        account_no string, large_count bigint, large_total double, largest_amount double, first_date date,
        last_date date"""
    keep_latest = partial(latest_per_key, keys=["account_no"], order=BATCH)
    return KeyedTable(
        spark,
        f"{folder}/accounts",
        schema,
        pmod(xxhash64("account_no"), NUM_ACCOUNT_PARTITIONS),
        keep_latest,
    )


def watch_large_transactions(
    lines: DataFrame, output_folder: str, every: str | None = None
) -> None:
    """Maintain per-account aggregates of transactions above the anti-money-laundering threshold.

    No watermark is used because backdated transactions must always count. State is one row per flagged account.
    """
    target_table = get_large_transactions_table(lines.sparkSession, output_folder)
    amount = greatest(
        finite_or_null(col("withdrawal_amt")), finite_or_null(col("deposit_amt"))
    )
    account_stats_df = (
        lines.filter(is_reportable())
        .groupBy("account_no")
        .agg(
            count("*").alias("large_count"),
            F.sum(amount).alias("large_total"),
            F.max(amount).alias("largest_amount"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id < target_table.next_batch_no():
            # A replayed batch must still be evaluated to update the state store, even if its output is committed.
            updates_df.write.format("noop").mode("append").save()
        target_table.upsert(batch_id, updates_df)

    run_stream(
        account_stats_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_folder,
        every,
    )
