"""Alternative outlier capping methods for orders: approximate IQR fences and iterative capping until convergence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, struct

from tallyhouse.execution import run_concurrently, create_small_dataframe
from tallyhouse.functions.numbers import clamp
from tallyhouse.operators.cleaning import cast_to_doubles
from tallyhouse.operators.outliers import (
    cap_columns,
    cap_until_converged,
    combine_cap_bounds,
    get_iqr_bounds,
)
from tallyhouse.operators.statistics import summarize_approx
from tallyhouse.plans.orders.rules import MEASURE_COLUMNS
from tallyhouse.sources.datasets import write_dataset

NO_BOUNDS = (None, None)


def _cap_impact_aggregate(
    value: Column, lower: float | None, upper: float | None
) -> Column:
    """Build an aggregate of the counts below ``lower`` and above ``upper``, and the mean after capping."""
    return struct(
        count_if(value < lower),
        count_if(value > upper),
        avg(clamp(value, lower, upper)),
    )


def cap_at_estimated_fences(orders: DataFrame, output_path: str) -> DataFrame:
    """Write orders capped at approximate IQR fences, without shuffling rows, and return the impact per measure."""
    orders = cast_to_doubles(orders, MEASURE_COLUMNS)
    summaries = summarize_approx(orders, MEASURE_COLUMNS)
    bounds = get_iqr_bounds(summaries)
    impact_df = orders.agg(
        *(
            _cap_impact_aggregate(col(name), *bounds.get(name, NO_BOUNDS))
            for name in MEASURE_COLUMNS
        )
    )
    impacts, _ = run_concurrently(
        orders.sparkSession,
        impact_df.first,
        lambda: write_dataset(cap_columns(orders, bounds), output_path),
    )
    rows = [
        (
            name,
            summary.count,
            summary.q1,
            summary.q3,
            *bounds.get(name, NO_BOUNDS),
            *impact,
        )
        for (name, summary), impact in zip(summaries.items(), impacts)
    ]
    schema = """
        column_name string, value_count bigint, q1 double, q3 double, lower_bound double, upper_bound double,
        raised_count bigint, lowered_count bigint, capped_mean double"""
    return create_small_dataframe(orders.sparkSession, rows, schema)


def cap_repeatedly(orders: DataFrame, output_path: str) -> DataFrame:
    """Write orders capped iteratively until the bounds converge, and return one row per measure and iteration."""
    steps_by_column = {
        name: steps
        for name, steps in cap_until_converged(orders, MEASURE_COLUMNS).items()
        if steps
    }
    final_bounds = {
        name: combine_cap_bounds(steps) for name, steps in steps_by_column.items()
    }
    write_dataset(
        cap_columns(cast_to_doubles(orders, MEASURE_COLUMNS), final_bounds), output_path
    )
    rows = [
        (
            name,
            round_no,
            step.mean,
            step.stddev,
            step.lower,
            step.upper,
            step.capped_count,
            round_no == len(steps),
        )
        for name, steps in steps_by_column.items()
        for round_no, step in enumerate(steps, start=1)
    ]
    schema = """
        column_name string, round_no int, mean double, stddev double, lower_bound double, upper_bound double,
        capped_count bigint, is_last boolean"""
    return create_small_dataframe(orders.sparkSession, rows, schema)
