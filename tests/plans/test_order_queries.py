import numpy as np
import pytest

from tallyhouse.plans.orders import expected, queries
from tests.support.compare import assert_matches_sql, run_sql


def test_step_plan_matches_expected_sql_and_includes_reasons(spark, data_dir):
    plan = queries.trade_step_plan(spark, data_dir)
    assert_matches_sql(
        plan.drop("reason"), expected.STEP_PLAN_WITHOUT_REASONS, data_dir
    )
    assert all(step.reason for step in plan.collect())


def read_sorted_values(data_dir, column):
    is_present = (
        f"isfinite({column})"
        if column in expected.NUMERIC_COLUMNS
        else f"{column} <> ''"
    )
    return (
        run_sql(
            f"SELECT {column} FROM trade_orders WHERE {is_present} ORDER BY 1", data_dir
        )
        .column(0)
        .to_numpy()
    )


def is_within_rank_tolerance(value, sorted_values, probability):
    ranks = np.flatnonzero(sorted_values == value) + 1
    return any(
        abs(ranks - probability * len(sorted_values)) <= 0.001 * len(sorted_values) + 1
    )


def test_approximate_profile_is_within_tolerance(spark, data_dir):
    profile = queries.trade_profile_approx(spark, data_dir).collect()
    distinct_row_count = run_sql(expected.DISTINCT_ORDERS, data_dir).num_rows
    assert {row.column_name for row in profile} == {
        *expected.NUMERIC_COLUMNS,
        *expected.STRING_COLUMNS,
    }
    for row in profile:
        values = read_sorted_values(data_dir, row.column_name)
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert row.distinct_rows_estimate == pytest.approx(
            distinct_row_count, rel=0.02, abs=2
        )
        has_quartiles = row.column_name in expected.NUMERIC_COLUMNS and len(values) > 0
        for quartile, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert (
                is_within_rank_tolerance(quartile, values, probability)
                if has_quartiles
                else quartile is None
            )


def test_iqr_capping_is_exact_given_approximate_quartiles(spark, data_dir):
    caps = queries.trade_iqr_cap_approx(spark, data_dir).collect()
    assert [row.column_name for row in caps] == list(expected.NUMERIC_COLUMNS)
    for column, count, q1, q3, *actual_stats in caps:
        values = read_sorted_values(data_dir, column)
        assert count == len(values)
        if not count:
            assert [q1, q3, *actual_stats] == [None, None, None, None, 0, 0, None]
            continue
        assert is_within_rank_tolerance(q1, values, 0.25) and is_within_rank_tolerance(
            q3, values, 0.75
        )
        low = q1 - 1.5 * (q3 - q1)
        high = q3 + 1.5 * (q3 - q1)
        expected_stats = [
            low,
            high,
            sum(values < low),
            sum(values > high),
            values.clip(low, high).mean(),
        ]
        assert actual_stats == pytest.approx(expected_stats, rel=1e-9)


def cap_in_memory(values):
    for iteration in range(1, 21):
        mean, stddev = values.mean(), values.std(ddof=1)
        low, high = mean - 3 * stddev, mean + 3 * stddev
        capped = values.clip(low, high)
        is_last = bool(iteration == 20 or abs(capped - values).max() <= 0.01 * stddev)
        yield pytest.approx(
            (iteration, mean, stddev, low, high, sum(capped != values), is_last),
            rel=1e-9,
        )
        if is_last:
            return
        values = capped


def test_iterative_capping_matches_in_memory_reference(spark, data_dir):
    caps = queries.trade_outlier_cap_rounds(spark, data_dir).collect()
    for column in expected.NUMERIC_COLUMNS:
        values = read_sorted_values(data_dir, column).astype(float)
        expected_caps = list(cap_in_memory(values)) if len(values) > 1 else []
        assert (
            sorted(cap[1:] for cap in caps if cap.column_name == column)
            == expected_caps
        )
