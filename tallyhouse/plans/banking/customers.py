"""Customer profile screening, PII masking and export."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tallyhouse.functions.numbers import finite_sum, holds
from tallyhouse.operators.dedupe import empty_text_as_null
from tallyhouse.operators.pii import mask_columns
from tallyhouse.plans.banking import ledger
from tallyhouse.sources.datasets import read_dataset, write_to_paths, write_dataset
from tallyhouse.sources.storage import Report
from tallyhouse.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

HIGH_INCOME_THRESHOLD = 1_000_000
MIN_GOOD_CREDIT_SCORE = 650

# Personally identifiable columns. customer_id is left unmasked so that it can still be used as a join key.
PII_COLUMNS = (
    "account_number",
    "first_name",
    "last_name",
    "email",
    "phone",
    "national_id",
    "tax_id",
    "date_of_birth",
    "address",
    "pin_code",
)
EXPORT_FORMATS = ("parquet", "csv", "json")


def is_credit_risk() -> Column:
    return (col("credit_score") < MIN_GOOD_CREDIT_SCORE) | (
        col("credit_default") == "yes"
    )


def screen_customers(customers: DataFrame, output_path: str) -> Report:
    """Write customers flagged as verified, high-value or a credit risk, and return the count for each flag."""
    flag_conditions = {
        "is_verified": col("kyc_status") == "VERIFIED",
        "is_high_value": col("annual_income") > HIGH_INCOME_THRESHOLD,
        "is_risky": is_credit_risk(),
    }
    flags = (
        holds(condition).alias(name) for name, condition in flag_conditions.items()
    )
    customers_with_flags = customers.select(
        "customer_id", "first_name", "annual_income", "credit_score", *flags
    )
    flagged_customers = customers_with_flags.filter(greatest(*flag_conditions))
    counts = write_dataset(
        flagged_customers,
        output_path,
        totals={name: count_if(name) for name in flag_conditions},
    )
    log.info("Screened customers: %s", counts)
    return counts


def risky_customer_activity(
    customers: DataFrame, accounts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate overdraft limits and ledger activity across each credit-risk customer's active accounts.

    Entries are pre-aggregated by account and accounts by customer, so every join is one-to-one.
    """
    account_activity = (
        ledger.deduplicate_entries(
            entries, "account_id", "debit_amount", "credit_amount"
        )
        .groupBy("account_id")
        .agg(
            *ledger.entry_aggregates(),
            count_if(ledger.is_high_value()).alias("high_value_entries"),
        )
    )
    customer_activity = (
        accounts.filter(ledger.is_active())
        .join(account_activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_accounts"),
            finite_sum(col("overdraft_limit")).alias("total_overdraft_limit"),
            *(
                F.sum(name).alias(name)
                for name in account_activity.drop("account_id").columns
            ),
        )
    )
    return (
        customers.filter(is_credit_risk())
        .select("customer_id")
        .join(customer_activity, "customer_id", "left")
        .fillna(0)
    )


def write_masked_customers(customers: DataFrame, output_path: str) -> Report:
    """Write a copy of the profiles for analysts, with the PII columns partially masked."""
    return write_dataset(mask_columns(customers, PII_COLUMNS), output_path)


def _export_path(folder: str, file_format: str) -> str:
    return f"{folder}/customers.{file_format}"


def export_customers(customers: DataFrame, output_folder: str) -> Report:
    """Export the profiles as Parquet, CSV and JSON.

    Empty strings are converted to null in every format, since CSV cannot distinguish the two.
    """
    return write_to_paths(
        empty_text_as_null(customers),
        [_export_path(output_folder, file_format) for file_format in EXPORT_FORMATS],
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read back and union all exports, with a ``file_format`` column identifying the source of each row."""
    export_dfs = (
        read_dataset(
            spark, _export_path(folder, file_format), SCHEMAS["kyc_customers"]
        ).select(lit(file_format).alias("file_format"), "*")
        for file_format in EXPORT_FORMATS
    )
    return reduce(DataFrame.unionByName, export_dfs)
