"""Banking queries over a data directory. Jobs that write files use a new run folder and return their output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import create_small_dataframe
from tallyhouse.operators.statistics import describe
from tallyhouse.plans.banking import audits, customers, ledger, loans, statements
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.storage import new_run_folder
from tallyhouse.sources.tables import load_table

ACCOUNTS = "accounts"
ENTRIES = "ledger_entries"
STATEMENTS = "bank_transactions"
CUSTOMERS = "kyc_customers"
APPLICATIONS = "loan_applications"
FINDINGS = "audit_findings"


def ledger_active_account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries of active accounts, joined with their account details."""
    return ledger.active_account_entries(
        load_table(spark, data_dir, ENTRIES), load_table(spark, data_dir, ACCOUNTS)
    )


def ledger_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total debits, total credits and the latest stored balance for each account."""
    return ledger.account_summary(load_table(spark, data_dir, ENTRIES))


def ledger_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose stored balance differs from the recomputed running balance."""
    return ledger.balance_mismatches(
        load_table(spark, data_dir, ENTRIES), load_table(spark, data_dir, ACCOUNTS)
    )


def ledger_double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose debits and credits do not balance."""
    path = f"{new_run_folder(spark, 'double-entry')}/unbalanced.parquet"
    ledger.check_double_entry(load_table(spark, data_dir, ENTRIES), path)
    return read_dataset(spark, path)


def ledger_high_value_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries with an amount above 100,000."""
    return ledger.high_value_entries(load_table(spark, data_dir, ENTRIES))


def ledger_export_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts and the ledger, and return the control totals."""
    accounts = load_table(spark, data_dir, ACCOUNTS)
    entries = load_table(spark, data_dir, ENTRIES)
    totals = ledger.export_ledger(
        accounts, entries, new_run_folder(spark, "ledger-export")
    )
    row = [
        totals["accounts"][name]
        for name in ("total", "active", "total_balance", "avg_balance")
    ]
    row += [
        totals["ledger"][name]
        for name in ("total_entries", "total_debits", "total_credits")
    ]
    schema = """
        total_accounts bigint, active_accounts bigint, total_balance double, avg_balance double,
        total_entries bigint, total_debits double, total_credits double"""
    return create_small_dataframe(spark, [row], schema)


def bank_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total deposits, total withdrawals and the latest balance for each bank account."""
    return statements.account_summary(load_table(spark, data_dir, STATEMENTS))


def bank_large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large withdrawals and transactions above the anti-money-laundering (AML) threshold."""
    return statements.large_transactions(load_table(spark, data_dir, STATEMENTS))


def bank_transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's rolling seven-day activity."""
    return statements.transaction_velocity(load_table(spark, data_dir, STATEMENTS))


def bank_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflow, outflow and closing balance per account and month, including inactive months."""
    return statements.monthly_cash_flow(load_table(spark, data_dir, STATEMENTS))


def bank_rapid_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines where the balance changes by more than 100,000."""
    return statements.rapid_balance_changes(load_table(spark, data_dir, STATEMENTS))


def kyc_customer_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who are verified, high-value or a credit risk."""
    path = f"{new_run_folder(spark, 'customer-screening')}/screened.parquet"
    customers.screen_customers(load_table(spark, data_dir, CUSTOMERS), path)
    return read_dataset(spark, path)


def kyc_risky_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overdraft limits and ledger activity for each customer flagged as a credit risk."""
    tables = (
        load_table(spark, data_dir, name) for name in (CUSTOMERS, ACCOUNTS, ENTRIES)
    )
    return customers.risky_customer_activity(*tables)


def kyc_pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer profiles with PII partially masked."""
    path = f"{new_run_folder(spark, 'customer-mask')}/masked.parquet"
    customers.write_masked_customers(load_table(spark, data_dir, CUSTOMERS), path)
    return read_dataset(spark, path)


def kyc_multi_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer profiles as CSV, JSON and Parquet, and read the exports back."""
    folder = new_run_folder(spark, "customer-export")
    customers.export_customers(load_table(spark, data_dir, CUSTOMERS), folder)
    return customers.read_exports(spark, folder)


def loan_approval_by_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of loan decisions for good and bad credit history."""
    return loans.approval_by_credit_history(load_table(spark, data_dir, APPLICATIONS))


def loan_high_income_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan applications with a combined monthly income above 10,000."""
    return loans.high_income_applicants(load_table(spark, data_dir, APPLICATIONS))


def audit_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, quartiles and missing rate of each audit column."""
    return describe(load_table(spark, data_dir, FINDINGS))


def audit_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high-risk and low-risk audits."""
    return audits.risk_summary(load_table(spark, data_dir, FINDINGS))


def audit_high_risk_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations where most audits are rated high-risk."""
    return audits.high_risk_locations(load_table(spark, data_dir, FINDINGS))


def audit_risk_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audits whose recorded risk is inconsistent with its three risk factors."""
    return audits.risk_identity_breaks(load_table(spark, data_dir, FINDINGS))
