import pytest

from tallyhouse.plans.warehouse import expected, queries
from tests.support.compare import assert_matches_sql

EXPECTED_SQL = {
    queries.warehouse_catalog_inventory: expected.CATALOG_INVENTORY,
    queries.pii_column_scan: expected.PII_COLUMN_SCAN,
    queries.missing_value_report: expected.MISSING_VALUES,
    queries.share_ml_training_data: expected.RECENT_FINAL_BARS,
    queries.share_partner_orders: expected.PARTNER_ORDERS,
    queries.share_auditor_transactions: expected.AUDITED_TRANSACTIONS,
    queries.share_customers_without_pii: expected.CUSTOMERS_WITHOUT_PII,
    queries.share_recent_accounts: expected.RECENT_ACCOUNTS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_expected_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
