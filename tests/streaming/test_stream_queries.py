import pytest

from tallyhouse.streaming import expected, queries
from tests.support.compare import assert_matches_sql

EXPECTED_SQL = {
    queries.order_stream_consume: expected.ACCEPTED_ORDERS,
    queries.order_stream_masked_checks: expected.CHECKED_ORDERS,
    queries.order_stream_latest_state: expected.ORDER_STATES,
    queries.order_stream_minute_stats: expected.MINUTE_STATISTICS,
    queries.audit_stream_high_risk_alerts: expected.HIGH_RISK_ALERTS,
    queries.bank_stream_aml_watch: expected.LARGE_TRANSACTION_RECORDS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
