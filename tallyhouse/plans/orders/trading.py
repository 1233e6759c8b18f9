"""Trading volume and execution quality metrics. Duplicate rows count as one order."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tallyhouse.execution import ObservedMetrics
from tallyhouse.functions.numbers import exceeds, or_zero
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.dedupe import deduplicate_with_counts
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.storage import Report

log = logging.getLogger(__name__)


def volume_by_symbol(orders: DataFrame) -> DataFrame:
    """Return the order count and total volume per symbol."""
    deduped_df = deduplicate_with_counts(
        orders.filter(col("symbol").isNotNull()), "symbol", "volume"
    )
    return deduped_df.groupBy("symbol").agg(
        count("*").alias("order_count"), or_zero(F.sum("volume")).alias("total_volume")
    )


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def measure_execution(orders: DataFrame, output_path: str) -> Report:
    """Write fill rate, slippage and delay by exchange and order type, and return the overall metrics."""
    order_price = col("order_price")
    execution_price = col("execution_price")
    placed_at = parse_time(col("order_time"))
    executed_at = parse_time(col("execution_time"))
    slippage = when(
        exceeds(order_price, 0) & exceeds(execution_price, 0),
        execution_price - order_price,
    ).alias("slippage")
    delay = (executed_at - placed_at).cast("bigint").alias("delay")
    deduped_df = deduplicate_with_counts(
        orders, "exchange_code", "order_type", "order_status", slippage, delay
    )
    filled_count = count_if(col("order_status") == "FILLED")
    venue_metrics_df = deduped_df.groupBy("exchange_code", "order_type").agg(
        count("*").alias("order_count"),
        filled_count.alias("filled_count"),
        count_if(col("order_status") == "CANCELLED").alias("cancelled_count"),
        (filled_count / count("*") * 100).alias("fill_rate_pct"),
        avg("slippage").alias("avg_slippage"),
        avg("delay").alias("avg_delay_seconds"),
        count("slippage").alias("priced_count"),
        count("delay").alias("timed_count"),
    )
    overall_metrics = ObservedMetrics(
        venue_metrics_df,
        {
            "fillRatePct": _weighted_mean("fill_rate_pct", "order_count"),
            "avgSlippage": _weighted_mean("avg_slippage", "priced_count"),
            "avgDelaySeconds": _weighted_mean("avg_delay_seconds", "timed_count"),
        },
    )
    write_dataset(overall_metrics.rows.drop("priced_count", "timed_count"), output_path)
    log.info("Execution over all orders: %s", overall_metrics.values())
    return overall_metrics.values()
