import random
from datetime import date, timedelta

from tallyhouse.models.fraud import compute_fraud_scores
from tallyhouse.sources.tables import load_table
from tests.support.frames import collect_sorted

STATEMENT_SCHEMA = """
    line_no bigint, account_no string, txn_date date, withdrawal_amt double, deposit_amt double, balance_amt double"""


def date_from_offset(days):
    return date(2025, 1, 1) + timedelta(days)


def generate_normal_transactions(account, typical_amount):
    rng = random.Random(account)
    for day_offset in range(0, 360, 4):
        amount = typical_amount * rng.uniform(0.5, 2)
        yield account, date_from_offset(day_offset), *rng.choice(
            [(amount, None), (None, amount)]
        ), typical_amount * 100


def test_flags_injected_fraud_but_not_routine_large_amounts(frame):
    normal_txns = [
        txn
        for account in ("theft", "spree", "mule")
        for txn in generate_normal_transactions(account, 1e3)
    ]
    normal_txns += generate_normal_transactions("company", 5e6)
    # Synthetic fraud: one very large withdrawal, 30 withdrawals in a day, and a large deposit withdrawn in typical amounts.
    fraud_txns = [
        ("theft", date_from_offset(362), 6e4, None, 4e4),
        *[("spree", date_from_offset(362), 1e3, None, 9e4)] * 30,
    ]
    fraud_txns += [
        ("mule", date_from_offset(361), None, 8e3, 1e5),
        *(("mule", date_from_offset(362 + i // 2), 2e3, None, 1e5) for i in range(4)),
    ]
    scores_df = compute_fraud_scores(
        frame(
            STATEMENT_SCHEMA,
            [(line_no, *txn) for line_no, txn in enumerate(normal_txns + fraud_txns)],
        )
    )
    flagged_df = scores_df.filter("needs_review")
    assert min(collect_sorted(flagged_df.select("line_no"))) == (len(normal_txns),)
    assert collect_sorted(
        flagged_df.filter("withdrawal_amt > 0")
        .select("account_no", "main_reason")
        .distinct()
    ) == [
        ("mule", "pass_through"),
        ("spree", "busy_day"),
        ("theft", "unusual_amount"),
    ]


def test_each_transaction_is_scored_once_and_review_rate_is_low(spark, data_dir):
    transactions_df = load_table(spark, data_dir, "bank_transactions")
    scores = compute_fraud_scores(transactions_df).collect()
    assert sorted((row.line_no,) for row in scores) == collect_sorted(
        transactions_df.select("line_no")
    )
    assert all(
        0 <= row.fraud_score < 1 and row.needs_review == (row.fraud_score >= 0.5)
        for row in scores
    )
    assert sum(row.needs_review for row in scores) <= 0.1 * len(scores)
