"""The eight quality checks on orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.columns import column, data_columns, numeric_columns
from tallyhouse.functions.numbers import to_finite_double
from tallyhouse.operators import checks
from tallyhouse.operators.checks import Check, QualityReport
from tallyhouse.operators.counting import (
    RowCounts,
    most_frequent_values,
    tally_with_duplicates,
)
from tallyhouse.operators.outliers import outlier_conditions, sigma_bounds
from tallyhouse.operators.statistics import Summary, complete_summaries
from tallyhouse.plans.orders import rules


def numeric_measures(orders: DataFrame) -> list[str]:
    """Return the measure columns that have a numeric type and are therefore checked for outliers."""
    return [name for name in rules.MEASURE_COLUMNS if name in numeric_columns(orders)]


def _count_issues(orders: DataFrame, known: Mapping[str, Summary] | None) -> RowCounts:
    data_cols = data_columns(orders)
    numeric_cols = numeric_columns(orders)
    summaries = complete_summaries(orders, numeric_measures(orders), known)
    conditions_by_check = {
        checks.COMPLETENESS: {
            name: (
                to_finite_double(orders, name) if name in numeric_cols else column(name)
            ).isNull()
            for name in data_cols
        },
        checks.BUSINESS_RULES: rules.invalid_value_conditions(orders),
        checks.CONSISTENCY: rules.invalid_code_conditions(),
        checks.OUTLIERS: outlier_conditions(sigma_bounds(summaries, sample=True)),
        checks.INTEGRITY: rules.execution_mismatch_conditions(orders),
    }
    conditions = {
        (check, name): expr
        for check, exprs in conditions_by_check.items()
        for name, expr in exprs.items()
    }
    return tally_with_duplicates(orders, conditions)


def check_orders(
    orders: DataFrame, known: Mapping[str, Summary] | None = None
) -> QualityReport:
    """Run all eight checks over every order; only one of the scans reads all columns.

    Precomputed summaries in ``known`` are reused and must describe the same orders.
    """
    issue_counts, top_values = run_concurrently(
        orders.sparkSession,
        lambda: _count_issues(orders, known),
        lambda: most_frequent_values(orders, ["order_status"]),
    )
    results = (
        checks.build_check_from_counts(checks.COMPLETENESS, issue_counts),
        checks.check_numeric_types(orders, rules.MEASURE_COLUMNS),
        checks.build_check_from_counts(checks.BUSINESS_RULES, issue_counts),
        Check.of(checks.DUPLICATES, {"all columns": issue_counts.duplicates}),
        checks.build_check_from_counts(checks.CONSISTENCY, issue_counts),
        checks.build_check_from_counts(checks.OUTLIERS, issue_counts),
        checks.build_check_from_counts(checks.INTEGRITY, issue_counts),
        checks.check_distribution(top_values, issue_counts.rows),
    )
    return QualityReport(issue_counts.rows, results)
