"""Accounts and their ledger entries.

Entries are deduplicated. Rows with the same ``entry_id`` are exact duplicates, so each job deduplicates on only
the columns it needs. Checks that must be exact sum integer paise rather than doubles.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, when

from tallyhouse.execution import ObservedMetrics, run_concurrently
from tallyhouse.functions.numbers import (
    exceeds,
    finite_or_null,
    finite_sum,
    is_finite,
    or_zero,
    to_paise,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.sources.datasets import write_to_paths, write_dataset
from tallyhouse.sources.storage import Report, write_document

log = logging.getLogger(__name__)

HIGH_VALUE_THRESHOLD = 100_000
EXPORT_FORMATS = ("parquet", "orc")
CONTROL_TOTALS_FILE = "control_totals.json"


def is_active() -> Column:
    return col("account_status") == "ACTIVE"


def is_high_value(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    return exceeds(col("debit_amount"), threshold) | exceeds(
        col("credit_amount"), threshold
    )


def deduplicate_entries(entries: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``entry_id`` and the given ``columns``, and drop duplicate rows."""
    return entries.select("entry_id", *columns).distinct()


def entry_aggregates() -> list[Column]:
    """Return aggregate expressions for the entry count, total debits and total credits."""
    return [
        count("*").alias("entry_count"),
        finite_sum(col("debit_amount")).alias("total_debits"),
        finite_sum(col("credit_amount")).alias("total_credits"),
    ]


def _paise(column_name: str) -> Column:
    return or_zero(to_paise(col(column_name)))


def high_value_entries(
    entries: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the entries whose debit or credit exceeds the threshold."""
    return entries.filter(is_high_value(threshold)).distinct()


def active_account_entries(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the entries of active accounts, enriched with the account columns."""
    active_accounts = accounts.filter(is_active()).withColumnRenamed(
        "branch_code", "account_branch_code"
    )
    joined = salted_join(
        entries.distinct(),
        active_accounts,
        ["account_id"],
        spread_by="entry_id",
        guide=entries,
    )
    return joined.select(*entries.columns, *active_accounts.drop("account_id").columns)


def account_summary(entries: DataFrame) -> DataFrame:
    """Return each account's total debits and credits and its last stored balance in posting order."""
    balance = col("balance")
    last_balance = max_by(balance, when(is_finite(balance), col("entry_id")))
    return (
        deduplicate_entries(
            entries, "account_id", "debit_amount", "credit_amount", "balance"
        )
        .filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(*entry_aggregates(), last_balance.alias("last_balance"))
    )


def balance_mismatches(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the entries whose stored balance differs from the opening balance plus cumulative net movements.

    The running balance is never reset to a stored balance, so a missing entry affects all later ones in its account.
    """
    movements = deduplicate_entries(
        entries.filter(col("account_id").isNotNull()),
        "account_id",
        (_paise("credit_amount") - _paise("debit_amount")).alias("movement"),
        to_paise(col("balance")).alias("stored_paise"),
    )
    # Opening balances have a null entry_id and sort first within each account, so a union avoids a join.
    opening_balances = accounts.select(
        "account_id", to_paise(col("current_balance")).alias("movement")
    ).dropna()
    balance_changes = movements.unionByName(opening_balances, allowMissingColumns=True)
    totals = {
        "expected_paise": col("movement"),
        "openings": col("entry_id").isNull().cast("int"),
    }
    return (
        with_running_totals(
            balance_changes, totals, ["account_id"], ["entry_id"], guide=entries
        )
        .withColumn("difference_paise", col("stored_paise") - col("expected_paise"))
        .filter((col("openings") > 0) & (col("difference_paise") != 0))
        .select(
            "entry_id",
            "account_id",
            "stored_paise",
            "expected_paise",
            "difference_paise",
        )
    )


def check_double_entry(entries: DataFrame, output_path: str) -> Report:
    """Write the postings whose debits and credits differ, and return the totals of the whole ledger."""
    legs = deduplicate_entries(
        entries,
        "reference_number",
        _paise("debit_amount").alias("debit"),
        _paise("credit_amount").alias("credit"),
    )
    postings = legs.groupBy("reference_number").agg(
        count("*").alias("entry_count"),
        F.sum("debit").alias("debit_paise"),
        F.sum("credit").alias("credit_paise"),
        (F.sum("debit") - F.sum("credit")).alias("difference_paise"),
    )
    amount_columns = ("debit_paise", "credit_paise", "difference_paise")
    observed = ObservedMetrics(
        postings, {name: or_zero(F.sum(name)) for name in amount_columns}
    )
    write_metrics = write_dataset(
        observed.rows.filter(col("difference_paise") != 0), output_path
    )
    report = {**observed.values(), "unbalanced_postings": write_metrics["rows"]}
    log.info("Double-entry check: %s", report)
    return report


def export_ledger(
    accounts: DataFrame, entries: DataFrame, output_folder: str
) -> Report:
    """Export accounts and deduplicated entries as Parquet and ORC, with control totals computed from the written rows."""
    spark = accounts.sparkSession
    balance = col("current_balance")

    def export_table(
        df: DataFrame, table_name: str, count_key: str, **totals: Column
    ) -> Report:
        write_metrics = write_to_paths(
            df,
            [
                f"{output_folder}/{table_name}.{file_format}"
                for file_format in EXPORT_FORMATS
            ],
            totals,
        )
        return {count_key: write_metrics.pop("rows"), **write_metrics}

    account_totals, ledger_totals = run_concurrently(
        spark,
        lambda: export_table(
            accounts,
            "accounts",
            "total",
            active=count_if(is_active()),
            total_balance=finite_sum(balance),
            avg_balance=avg(finite_or_null(balance)),
        ),
        lambda: export_table(
            entries.distinct(),
            "ledger_entries",
            "total_entries",
            total_debits=finite_sum(col("debit_amount")),
            total_credits=finite_sum(col("credit_amount")),
        ),
    )
    report = {"accounts": account_totals, "ledger": ledger_totals}
    write_document(spark, f"{output_folder}/{CONTROL_TOTALS_FILE}", report)
    return report
