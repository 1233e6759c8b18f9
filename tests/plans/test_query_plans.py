"""Check the query plan properties needed to scale to large tables."""

import re

import pytest

from tallyhouse.models import queries as models
from tallyhouse.plans.banking import queries as banking
from tallyhouse.plans.market import queries as market
from tallyhouse.plans.orders import queries as orders
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import largest_task_share, get_query_plan


@pytest.mark.parametrize(
    "query, pushed",
    [
        (banking.ledger_high_value_entries, "GreaterThan(debit_amount,100000.0)"),
        (banking.ledger_active_account_entries, "EqualTo(account_status,ACTIVE)"),
        (banking.bank_large_transactions, "GreaterThan(withdrawal_amt,100000.0)"),
        (banking.kyc_risky_customer_activity, "LessThan(credit_score,650)"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_dir, query, pushed):
    assert any(
        pushed in line
        for line in re.findall(
            "PushedFilters: .*", get_query_plan(query(spark, tiny_dir))
        )
    )


@pytest.mark.parametrize(
    "query, unneeded",
    [
        (banking.ledger_account_summary, "description"),
        (banking.ledger_balance_reconciliation, "description"),
        (banking.bank_transaction_velocity, "transaction_details"),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, query, unneeded):
    assert unneeded not in get_query_plan(query(spark, tiny_dir))


@pytest.mark.parametrize(
    "query",
    [
        market.market_rule_violations,
        orders.trade_etl_clean,
        banking.audit_risk_identity_check,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, tiny_dir, query):
    assert not re.search("Exchange|Python", get_query_plan(query(spark, tiny_dir)))


def test_deduplication_does_not_shuffle_full_rows(spark, tiny_dir):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*",
        get_query_plan(orders.trade_volume_by_symbol(spark, tiny_dir)),
    )
    assert shuffle_inputs and not any(
        "trader_id" in columns for columns in shuffle_inputs
    )


@pytest.fixture(scope="module")
def skewed_dir(sample_dir, tmp_path_factory):
    """Write skewed tables in which one account holds a third of the rows, enough to split across many partitions."""
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    write_edge_case_tables(sample_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        banking.ledger_active_account_entries,
        banking.ledger_balance_reconciliation,
        banking.bank_transaction_velocity,
        models.bank_fraud_scores,
    ],
)
def test_skewed_account_is_split_across_tasks(
    spark, skewed_dir, as_if_large, set_conf, query
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = query(spark, skewed_dir)
    assert not re.search("CartesianProduct|NestedLoop", get_query_plan(result))
    assert largest_task_share(result) < 0.3
