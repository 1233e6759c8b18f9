"""Process statement lines from an external bank. Lines are ordered by ``line_no`` and are not deduplicated."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.columns import LINE_NO
from tallyhouse.functions.numbers import (
    exceeds,
    finite_sum,
    holds,
    is_finite,
    or_zero,
    to_paise,
)
from tallyhouse.functions.times import year_month
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sequences import with_lag
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.deliveries import (
    MISFIT_CELLS,
    REJECTED_LINES,
    ControlTotalError,
    Delivery,
    is_valid_record,
)
from tallyhouse.sources.storage import Report

log = logging.getLogger(__name__)

# Thresholds in rupees for large withdrawals, anti-money-laundering (AML) reporting and balance changes.
LARGE_WITHDRAWAL_THRESHOLD = 100_000
AML_THRESHOLD = 1_000_000
BALANCE_CHANGE_THRESHOLD = 100_000
VELOCITY_WINDOW_DAYS = 7


def account_summary(lines: DataFrame) -> DataFrame:
    """Return each account's total deposits, total withdrawals and latest balance, plus the grand total of deposits."""
    balance = col("balance_amt")
    total_deposits = finite_sum(col("deposit_amt"))
    account_totals = (
        lines.filter(col("account_no").isNotNull())
        .groupBy("account_no")
        .agg(
            count("*").alias("line_count"),
            total_deposits.alias("total_deposits"),
            finite_sum(col("withdrawal_amt")).alias("total_withdrawals"),
            max_by(balance, when(is_finite(balance), col(LINE_NO))).alias(
                "last_balance"
            ),
        )
    )
    return account_totals.withColumn("all_deposits", lines.agg(total_deposits).scalar())


def is_reportable() -> Column:
    """Return whether the withdrawal or deposit amount exceeds the AML threshold."""
    return exceeds(col("withdrawal_amt"), AML_THRESHOLD) | exceeds(
        col("deposit_amt"), AML_THRESHOLD
    )


def large_transactions(lines: DataFrame) -> DataFrame:
    """Return large withdrawals and transactions above the AML threshold."""
    is_large_withdrawal = exceeds(col("withdrawal_amt"), LARGE_WITHDRAWAL_THRESHOLD)
    return lines.filter(is_large_withdrawal | is_reportable()).select(
        LINE_NO,
        "account_no",
        "txn_date",
        "transaction_details",
        "withdrawal_amt",
        "deposit_amt",
        holds(is_large_withdrawal).alias("large_withdrawal"),
        holds(is_reportable()).alias("aml_reportable"),
    )


def daily_activity(lines: DataFrame) -> DataFrame:
    """Aggregate transaction counts and amounts per account and active day, with rolling seven-day totals."""
    daily_totals = (
        lines.filter(col("account_no").isNotNull() & col("txn_date").isNotNull())
        .groupBy("account_no", "txn_date")
        .agg(
            count("*").alias("count"),
            finite_sum(col("withdrawal_amt")).alias("withdrawn"),
            finite_sum(col("deposit_amt")).alias("deposited"),
        )
    )
    # With one row per account and day, window partition size is bounded by the date range.
    window = (
        Window.partitionBy("account_no")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(1 - VELOCITY_WINDOW_DAYS, 0)
    )
    return daily_totals.withColumns(
        {
            f"{name}_7d": F.sum(name).over(window)
            for name in ("count", "withdrawn", "deposited")
        }
    )


def transaction_velocity(lines: DataFrame) -> DataFrame:
    """Join each transaction to its account's rolling seven-day totals, which include the entire transaction date."""
    join_keys = ["account_no", "txn_date"]
    rolling_totals = daily_activity(lines).select(
        *join_keys, "count_7d", "withdrawn_7d", "deposited_7d"
    )
    return salted_join(
        lines.select(LINE_NO, *join_keys), rolling_totals, join_keys, spread_by=LINE_NO
    ).select(LINE_NO, *rolling_totals.columns)


def rapid_balance_changes(
    lines: DataFrame, threshold: float = BALANCE_CHANGE_THRESHOLD
) -> DataFrame:
    """Return lines whose balance differs from the account's previous balance by more than ``threshold``."""
    balances = lines.filter(
        col("account_no").isNotNull() & is_finite(col("balance_amt"))
    ).select(
        LINE_NO,
        "account_no",
        "txn_date",
        to_paise(col("balance_amt")).alias("balance_paise"),
    )
    return (
        with_lag(
            balances, "previous_paise", col("balance_paise"), ["account_no"], [LINE_NO]
        )
        .withColumn("change_paise", col("balance_paise") - col("previous_paise"))
        .filter(F.abs("change_paise") > round(threshold * 100))
        .select(
            LINE_NO,
            "account_no",
            "txn_date",
            "previous_paise",
            "balance_paise",
            "change_paise",
        )
    )


def monthly_cash_flow(lines: DataFrame) -> DataFrame:
    """Return monthly inflow, outflow and closing balance in paise, from each account's first to last active month.

    Backdated transactions count toward the month of their transaction date. The closing balance is the last balance
    in file order among the lines dated in or before that month.
    """
    balance = col("balance_amt")
    month = col("month_start")
    balance_line_no = when(is_finite(balance), col(LINE_NO))
    monthly_totals = (
        lines.filter(col("account_no").isNotNull() & col("txn_date").isNotNull())
        .groupBy("account_no", trunc("txn_date", "month").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            or_zero(F.sum(to_paise(col("deposit_amt")))).alias("inflow_paise"),
            or_zero(F.sum(to_paise(col("withdrawal_amt")))).alias("outflow_paise"),
            struct(
                F.max(balance_line_no),
                max_by(balance, balance_line_no).alias("balance"),
            ).alias("last"),
        )
    )
    # With one row per account and month, window partition size is bounded by the date range.
    window = Window.partitionBy("account_no").orderBy(month)
    months_to_next = coalesce(
        months_between(lead(month).over(window), month).cast("int"), lit(1)
    )
    month_spans = monthly_totals.withColumns(
        {"last": F.max("last").over(window), "months": months_to_next}
    )
    gap_filled = month_spans.withColumn(
        "later", explode(sequence(lit(0), col("months") - 1))
    )
    metrics = {
        name: col(name) for name in ("line_count", "inflow_paise", "outflow_paise")
    }
    metrics["net_paise"] = col("inflow_paise") - col("outflow_paise")
    return gap_filled.select(
        "account_no",
        add_months(month, "later").alias("month_start"),
        *(
            when(col("later") == 0, metric).otherwise(0).alias(name)
            for name, metric in metrics.items()
        ),
        to_paise(col("last.balance")).alias("closing_paise"),
    )


def compute_delivery_totals(delivery: Delivery) -> Report:
    """Return a delivery's parse error counts and ``control_totals`` from raw fields. Raise on non-numeric deposits."""
    deposit_rupees = when(
        is_valid_record(), delivery.raw("deposit_amt").try_cast("decimal(20,2)")
    )
    totals = delivery.inspect(
        rows=count("*"), deposit_paise=or_zero(F.sum(deposit_rupees)) * 100
    )
    if invalid_count := totals[MISFIT_CELLS].get("deposit_amt"):
        raise ControlTotalError(
            f"{delivery.path} holds {invalid_count} deposits that are no number"
        )
    return totals | {"deposit_paise": int(totals["deposit_paise"])}


def control_totals(lines: DataFrame) -> Report:
    total_deposits = or_zero(F.sum(to_paise(col("deposit_amt")).cast("decimal(28,0)")))
    row_count, deposit_paise = lines.agg(count("*"), total_deposits).first()
    return {"rows": row_count, "deposit_paise": int(deposit_paise)}


def convert_statements(
    spark: SparkSession, input_path: str, output_path: str
) -> Report:
    """Convert the bank's JSON Lines file to a table partitioned by month, and reconcile row count and deposit total.

    Dates may be ISO strings or epoch milliseconds. A malformed line or unparseable value fails the job before writing.
    """
    delivery = Delivery.of_feed(spark, "bank_transactions", input_path)
    source_totals = compute_delivery_totals(delivery)
    parse_errors = {
        name: source_totals.pop(name) for name in (REJECTED_LINES, MISFIT_CELLS)
    }
    if any(parse_errors.values()):
        raise ControlTotalError(
            f"{input_path} cannot be converted without loss: {parse_errors}"
        )
    write_dataset(
        delivery.rows().withColumn("txn_month", year_month(col("txn_date"))),
        output_path,
        ["txn_month"],
    )
    target_totals = control_totals(read_dataset(spark, output_path))
    if source_totals != target_totals:
        raise ControlTotalError(
            f"{input_path} holds {source_totals}, but {output_path} holds {target_totals}"
        )
    log.info("Converted statement lines: %s", target_totals)
    return target_totals
