"""Anomaly scoring of bank transactions against each account's own history.

Scoring needs no labels or training. Each of four signals approximates the negative log-likelihood of the
transaction for its account, and their sum is mapped to a score from 0 to 1:

- ``unusual_amount``: the amount is far above the account's other amounts, on a log scale;
- ``busy_day``: the account has far more transactions that day than on its other active days;
- ``balance_drain``: the withdrawal removes most of the account balance;
- ``pass_through``: withdrawals over three days roughly match a single unusually large recent deposit.

Each transaction or day is excluded from its own baseline, and the baselines of accounts with little history are
shrunk toward the bank-wide average.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_replace,
    struct,
    substring_index,
    trim,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import LINE_NO
from tallyhouse.functions.numbers import exceeds, finite_or_null, or_zero
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.storage import checkpoint_dataframe

SIGNALS = ("unusual_amount", "busy_day", "balance_drain", "pass_through")

# Weight of the bank-wide prior in each account's baseline, as a pseudo-count of transactions or days.
PRIOR_WEIGHT = 5
# Variance floor for log amounts, so that small deviations from an otherwise constant amount are not flagged.
MIN_VARIANCE = 0.05
DEPOSIT_WEIGHT = 0.5
MAX_DRAIN_FRACTION = 0.98
PASS_THROUGH_DAYS = 3
# The signal total at which a transaction scores 0.5 and is flagged for review.
REVIEW_THRESHOLD = 5.0


def _prepare_transactions(lines: DataFrame) -> DataFrame:
    withdrawn, deposited = (
        when(exceeds(col(name), 0), col(name))
        for name in ("withdrawal_amt", "deposit_amt")
    )
    return lines.select(
        LINE_NO,
        # A struct join key is null-safe, so rows with a null account or date still match.
        struct("account_no", "txn_date").alias("day"),
        "withdrawal_amt",
        "deposit_amt",
        withdrawn.alias("withdrawn"),
        deposited.alias("deposited"),
        log1p(greatest(withdrawn, deposited)).alias("size"),
        finite_or_null(col("balance_amt")).alias("balance"),
    )


def _aggregate_account_days(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("day").agg(
        F.count("*").alias("lines"),
        F.count("size").alias("amounts"),
        F.sum("size").alias("sizes"),
        F.sum(col("size") * col("size")).alias("squares"),
        F.sum("withdrawn").alias("outflow"),
        F.max("deposited").alias("top_deposit"),
    )


def _sum_squared_deviations(
    count: Column, total: Column, sum_squares: Column
) -> Column:
    """Compute the sum of squared deviations from the mean, given the count, sum and sum of squares of log amounts."""
    return or_zero(sum_squares - try_divide(total * total, count))


def _compute_bank_stats(daily_stats: DataFrame) -> Row:
    """Compute the mean log amount, its bank-wide and within-account variance, and mean transactions per active day."""
    sum_columns = ("amounts", "sizes", "squares")
    account_stats = daily_stats.groupBy("day.account_no").agg(
        F.count("*").alias("days"),
        *(F.sum(name).alias(name) for name in ("lines", *sum_columns)),
    )
    degrees_of_freedom = F.sum("amounts") - F.count("sizes")
    return account_stats.agg(
        try_divide(F.sum("sizes"), F.sum("amounts")).alias("mean"),
        try_divide(
            _sum_squared_deviations(*map(F.sum, sum_columns)), F.sum("amounts")
        ).alias("variance"),
        or_zero(
            try_divide(
                F.sum(_sum_squared_deviations(*map(col, sum_columns))),
                degrees_of_freedom,
            )
        ).alias("account_variance"),
        try_divide(F.sum("lines"), F.sum("days")).alias("lines_per_day"),
    ).first()


def _with_account_history(daily_stats: DataFrame) -> DataFrame:
    """Add account totals and rolling cash flows. Window partitions are bounded because they hold one row per day."""
    account_window = Window.partitionBy("day.account_no")
    rolling_window = account_window.orderBy(unix_date("day.txn_date")).rangeBetween(
        1 - PASS_THROUGH_DAYS, 0
    )
    return daily_stats.select(
        "day",
        "lines",
        F.count("*").over(account_window).alias("all_days"),
        *(
            F.sum(name).over(account_window).alias(f"all_{name}")
            for name in ("lines", "amounts", "sizes", "squares")
        ),
        F.sum("outflow").over(rolling_window).alias("recent_outflow"),
        F.max("top_deposit").over(rolling_window).alias("recent_deposit"),
    )


def _amount_anomaly_score(log_amount: Column, bank_stats: Row) -> Column:
    """Return half the squared leave-one-out z-score of a log amount within its account; null unless above the mean."""
    other_count = col("all_amounts") - 1
    other_sum = col("all_sizes") - log_amount
    other_sum_squares = col("all_squares") - log_amount * log_amount
    mean = (other_sum + lit(bank_stats.mean)) / (other_count + 1)
    within_variance = (
        _sum_squared_deviations(other_count, other_sum, other_sum_squares)
        + PRIOR_WEIGHT * bank_stats.account_variance
    ) / (other_count + PRIOR_WEIGHT)
    # Accounts differ, so shrinking toward the bank-wide mean adds uncertainty that grows with the weight of that mean.
    variance = within_variance + lit(bank_stats.variance) / F.pow(other_count + 1, 2)
    return when(
        log_amount > mean,
        F.pow(log_amount - mean, 2) / greatest(variance, lit(MIN_VARIANCE)) / 2,
    )


def _build_signals(bank_stats: Row) -> dict[str, Column]:
    withdrawn = col("withdrawn")
    balance = col("balance")
    daily_count = col("lines")
    outflow = col("recent_outflow")
    deposit = col("recent_deposit")
    has_account_and_date = (
        col("day.account_no").isNotNull() & col("day.txn_date").isNotNull()
    )

    unusual_amount = _amount_anomaly_score(col("size"), bank_stats) * when(
        withdrawn.isNull(), DEPOSIT_WEIGHT
    ).otherwise(1.0)
    baseline_total = (
        col("all_lines") - daily_count + PRIOR_WEIGHT * lit(bank_stats.lines_per_day)
    )
    expected_count = baseline_total / (col("all_days") - 1 + PRIOR_WEIGHT)
    # Poisson deviance, divided by the expected count so high-volume accounts don't get the day's full score on every row.
    busy_day = when(
        has_account_and_date & (daily_count > expected_count),
        (
            daily_count * log(daily_count / expected_count)
            - (daily_count - expected_count)
        )
        / expected_count,
    )
    drain_fraction = when(
        balance + withdrawn > 0, withdrawn / greatest(balance + withdrawn, withdrawn)
    )
    match_ratio = try_divide(least(outflow, deposit), greatest(outflow, deposit))
    pass_through = when(
        has_account_and_date & withdrawn.isNotNull(),
        match_ratio * _amount_anomaly_score(log1p(deposit), bank_stats),
    )
    return dict(
        zip(
            SIGNALS,
            map(
                or_zero,
                (
                    unusual_amount,
                    busy_day,
                    -log1p(-MAX_DRAIN_FRACTION * drain_fraction),
                    pass_through,
                ),
            ),
        )
    )


def compute_fraud_scores(lines: DataFrame) -> DataFrame:
    """Score every transaction from 0 to 1, with its four signals and, if it needs review, the main reason."""
    transactions = _prepare_transactions(lines)
    daily_stats = checkpoint_dataframe(_aggregate_account_days(transactions))
    joined = salted_join(
        transactions, _with_account_history(daily_stats), ["day"], spread_by=LINE_NO
    )
    signal_total = sum(map(col, SIGNALS))
    needs_review = signal_total >= REVIEW_THRESHOLD
    top_signal = coalesce(
        *(when(col(name) == greatest(*SIGNALS), name) for name in SIGNALS)
    )
    return joined.withColumns(_build_signals(_compute_bank_stats(daily_stats))).select(
        LINE_NO,
        "day.account_no",
        "day.txn_date",
        "withdrawal_amt",
        "deposit_amt",
        *SIGNALS,
        (signal_total / (signal_total + REVIEW_THRESHOLD)).alias("fraud_score"),
        needs_review.alias("needs_review"),
        when(needs_review, top_signal).alias("main_reason"),
    )


def with_counterparty_shares(lines: DataFrame) -> DataFrame:
    """Add the count (``party_lines``) and share (``party_share``) of the account's transactions with each counterparty.

    The counterparty is assumed to be the last word of the details, after the channel and ignoring reference numbers.
    """
    words = trim(regexp_replace("transaction_details", r"\P{L}+", " "))
    counterparty_key = xxhash64("account_no", substring_index(words, " ", -1))
    keyed = lines.withColumns(
        {"_account": xxhash64("account_no"), "_party": counterparty_key}
    )
    counterparty_counts = checkpoint_dataframe(
        keyed.groupBy("_account", "_party").agg(F.count("*").alias("party_lines"))
    )
    account_counts = counterparty_counts.groupBy("_account").agg(
        F.sum("party_lines").alias("_lines")
    )
    shares = salted_join(
        counterparty_counts, account_counts, ["_account"], spread_by="_party"
    ).select(
        "_party",
        "party_lines",
        (col("party_lines") / col("_lines")).alias("party_share"),
    )
    return salted_join(keyed, shares, ["_party"], spread_by=LINE_NO).drop(
        "_account", "_party"
    )
