import pytest

from tallyhouse.plans.banking import expected, queries
from tests.support.compare import assert_matches_sql

EXPECTED_SQL = {
    queries.ledger_active_account_entries: expected.ACTIVE_ACCOUNT_ENTRIES,
    queries.ledger_account_summary: expected.LEDGER_ACCOUNT_TOTALS,
    queries.ledger_balance_reconciliation: expected.BALANCE_MISMATCHES,
    queries.ledger_double_entry_check: expected.UNBALANCED_POSTINGS,
    queries.ledger_high_value_entries: expected.HIGH_VALUE_ENTRIES,
    queries.ledger_export_stats: expected.EXPORT_CONTROL_TOTALS,
    queries.bank_account_summary: expected.STATEMENT_ACCOUNT_TOTALS,
    queries.bank_large_transactions: expected.LARGE_TRANSACTIONS,
    queries.bank_transaction_velocity: expected.TRANSACTION_VELOCITY,
    queries.bank_rapid_balance_changes: expected.BALANCE_JUMPS,
    queries.bank_monthly_cash_flow: expected.MONTHLY_CASH_FLOW,
    queries.kyc_customer_screening: expected.SCREENED_CUSTOMERS,
    queries.kyc_risky_customer_activity: expected.RISKY_CUSTOMER_ACTIVITY,
    queries.kyc_pii_mask: expected.MASKED_CUSTOMERS,
    queries.kyc_multi_format_export: expected.EXPORTED_CUSTOMERS,
    queries.loan_approval_by_credit_history: expected.APPROVAL_BY_CREDIT_HISTORY,
    queries.loan_high_income_applicants: expected.HIGH_INCOME_APPLICATIONS,
    queries.audit_describe: expected.AUDIT_COLUMN_STATISTICS,
    queries.audit_risk_summary: expected.RISK_SUMMARY,
    queries.audit_high_risk_locations: expected.HIGH_RISK_LOCATIONS,
    queries.audit_risk_identity_check: expected.RISK_IDENTITY_BREAKS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_expected_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
