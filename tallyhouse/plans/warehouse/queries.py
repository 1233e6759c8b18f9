"""Warehouse queries over a data directory. The schemas they create store their files in the shared directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.market.job import write_transformed_bars
from tallyhouse.plans.market.quality import has_outliers
from tallyhouse.plans.market.repair import BarRepair
from tallyhouse.plans.warehouse import inventory, policies, sharing
from tallyhouse.plans.warehouse.sharing import SharePolicy
from tallyhouse.sources.catalog import create_schema, identifier, register_table
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.storage import new_run_folder
from tallyhouse.sources.tables import load_table, table_path

BANKING_SCHEMA = "tallyhouse_banking"
SHARE_SCHEMA = "tallyhouse_shares"
RECENT_DAYS = 30


def _register_banking_table(spark: SparkSession, data_dir: str, name: str) -> str:
    create_schema(spark, BANKING_SCHEMA, new_run_folder(spark, "banking-schema"))
    return register_table(
        spark, table_path(data_dir, name), BANKING_SCHEMA, name, replace=True
    )


def _publish(rows: DataFrame, name: str, policy: SharePolicy) -> DataFrame:
    create_schema(
        rows.sparkSession, SHARE_SCHEMA, new_run_folder(rows.sparkSession, "shares")
    )
    return sharing.publish(rows, f"{SHARE_SCHEMA}.{name}", policy)


def warehouse_catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the banking tables and list their columns with row counts and PII flags."""
    for name in ("accounts", "ledger_entries", "kyc_customers", "loan_applications"):
        _register_banking_table(spark, data_dir, name)
    return inventory.schema_inventory(spark, BANKING_SCHEMA)


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII columns in the banking tables by name and content."""
    table_names = ("kyc_customers", "accounts", "ledger_entries", "bank_transactions")
    return inventory.detect_pii_columns(
        spark, {name: load_table(spark, data_dir, name) for name in table_names}
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with missing values in the order, customer and loan tables by descending missing count."""
    table_names = ("trade_orders", "kyc_customers", "loan_applications")
    return inventory.summarize_missing_values(
        spark, {name: load_table(spark, data_dir, name) for name in table_names}
    )


def share_ml_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recent final bars for a modelling team. Returns and outlier caps are computed over the full history."""
    raw_bars = load_table(spark, data_dir, "market_bars")
    bars = read_dataset(
        spark, write_transformed_bars(raw_bars, new_run_folder(spark, "training-bars"))
    )
    repair_plan = BarRepair.plan(bars, cap_outliers=has_outliers(bars))
    # Bars with the same key share a year, so it is safe to filter by year before the repair shuffle.
    final_bars = replace(
        repair_plan,
        bars=repair_plan.bars.filter(policies.MODELLING_TEAM_POLICY.row_filter),
    ).final_bars()
    published_df = _publish(
        final_bars, "ml_training_data", policies.MODELLING_TEAM_POLICY
    )
    sharing.describe_share(published_df, "trading_date")
    return published_df


def share_partner_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish filled orders from the agreed exchanges for a partner, excluding trader and internal columns."""
    return _publish(
        load_table(spark, data_dir, "trade_orders"),
        "partner_orders",
        policies.TRADING_PARTNER_POLICY,
    )


def share_auditor_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bank transactions from 2024 onward for auditors, excluding account-identifying columns."""
    return _publish(
        load_table(spark, data_dir, "bank_transactions"),
        "audit_transactions",
        policies.AUDITOR_POLICY,
    )


def share_customers_without_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all customers, excluding the columns on the PII deny list."""
    return _publish(
        load_table(spark, data_dir, "kyc_customers"),
        "customers",
        policies.NO_PII_POLICY,
    )


def share_recent_accounts(
    spark: SparkSession,
    data_dir: str,
    choice: str = "1,4,5,7,9,13,20",
    run_date: date = date(2026, 2, 20),
) -> DataFrame:
    """Publish accounts with a transaction since 30 days before ``run_date``. ``choice`` selects columns by position."""
    accounts_table = _register_banking_table(spark, data_dir, "accounts")
    policy = SharePolicy(
        columns=sharing.get_columns_by_position(spark, accounts_table, choice),
        row_filter=sharing.within_last_days(
            "last_transaction_date", RECENT_DAYS, run_date
        ),
    )
    return _publish(spark.table(identifier(accounts_table)), "recent_accounts", policy)
