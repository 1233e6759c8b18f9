"""Repair orders based on their quality report, without dropping rows or imputing missing values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.execution import create_small_dataframe
from tallyhouse.functions.numbers import clamp
from tallyhouse.operators import checks
from tallyhouse.operators.checks import QualityReport
from tallyhouse.operators.cleaning import cast_to_doubles
from tallyhouse.operators.outliers import cap_columns, sigma_bounds
from tallyhouse.operators.statistics import Summary, complete_summaries
from tallyhouse.plans.orders import rules
from tallyhouse.plans.orders.quality import check_orders


def cap_executed_quantity(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "executed_quantity", clamp(col("executed_quantity"), None, col("quantity"))
    )


def cap_execution_price(orders: DataFrame) -> DataFrame:
    order_price = when(col("order_price") > 0, col("order_price"))
    capped_price = clamp(
        col("execution_price"),
        order_price * rules.PRICE_FLOOR,
        order_price * rules.PRICE_CEILING,
    )
    return orders.withColumn("execution_price", capped_price)


def repair_orders(
    orders: DataFrame,
    quality_report: QualityReport,
    precomputed_summaries: Mapping[str, Summary] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Apply repairs for the failed checks and return the orders with a description of each fix.

    Measure columns are cast to double. Outliers are capped once, at three sample standard deviations. Capping
    runs before executions are reconciled with their orders so that it cannot undo those fixes. Any
    ``precomputed_summaries`` are reused and must describe these same orders.
    """
    converted_columns = list(quality_report[checks.DATA_TYPES].findings)
    fixes = [f"Converted '{name}' to numbers" for name in converted_columns]
    orders = cast_to_doubles(orders, rules.MEASURE_COLUMNS)

    # Include the converted columns, which the outlier check skipped because they were strings.
    summaries = complete_summaries(
        orders,
        [*quality_report[checks.OUTLIERS].findings, *converted_columns],
        precomputed_summaries,
    )
    bounds = sigma_bounds(summaries, sample=True)
    fixes += [
        f"Capped '{name}' to [{lower:.2f}, {upper:.2f}]"
        for name, (lower, upper) in bounds.items()
    ]
    orders = cap_columns(orders, bounds)

    integrity_violations = quality_report[checks.INTEGRITY].findings
    if rules.OVER_EXECUTED in integrity_violations:
        orders = cap_executed_quantity(orders)
        fixes.append("Lowered executed quantities to the ordered quantity")
    if rules.OFF_MARKET in integrity_violations:
        orders = cap_execution_price(orders)
        fixes.append("Moved execution prices to within 5% of the order price")
    return orders, fixes


def rescore_repair(orders: DataFrame) -> DataFrame:
    """Compare check results before and after one repair pass. Checks rerun from scratch to expose remaining issues."""
    report_before = check_orders(orders)
    report_after = check_orders(repair_orders(orders, report_before)[0])
    scores = (
        report_before.score,
        report_after.score,
        report_after.score - report_before.score,
    )
    rows = [
        (
            before.name,
            before.issue_count,
            after.issue_count,
            before.status,
            after.status,
            *scores,
        )
        for before, after in zip(report_before.checks, report_after.checks)
    ]
    schema = """
        check_name string, issues_before bigint, issues_after bigint, status_before string, status_after string,
        score_before double, score_after double, improvement double"""
    return create_small_dataframe(orders.sparkSession, rows, schema)
