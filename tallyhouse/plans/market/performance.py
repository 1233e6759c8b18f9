"""Risk metrics and a moving average crossover backtest over each symbol's full price history.

Both use only positive closing prices. With one bar per day, a symbol's window partition is bounded by the date range.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    lag,
    percentile,
    product,
    row_number,
    stddev_samp,
    when,
)

from tallyhouse.functions.numbers import holds
from tallyhouse.plans.market.history import price_history

TRADING_DAYS_PER_YEAR = 252
RISK_PERCENTILE = 0.05
SHORT_BARS, LONG_BARS = 20, 50
# Relative tolerance for comparing moving averages, so floating-point error does not trigger a signal.
SIGNAL_MARGIN = 1e-9


def _positive_closes(bars: DataFrame) -> DataFrame:
    return price_history(bars, ("close_price",)).filter(col("close_price") > 0)


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trading_date")


def _growth_factor() -> Column:
    return col("close_price") / lag("close_price").over(_symbol_date_window())


def risk_summary(bars: DataFrame) -> DataFrame:
    """Return each symbol's mean daily return, annualized volatility, daily VaR and maximum drawdown, as fractions."""
    drawdown = 1 - col("close_price") / F.max("close_price").over(_symbol_date_window())
    daily_metrics = _positive_closes(bars).withColumns(
        {"gain": _growth_factor() - 1, "drawdown": drawdown}
    )
    return daily_metrics.groupBy("symbol").agg(
        count("*").alias("bar_count"),
        avg("gain").alias("mean_return"),
        (stddev_samp("gain") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
        (0 - percentile("gain", RISK_PERCENTILE)).alias("value_at_risk"),
        F.max("drawdown").alias("max_drawdown"),
    )


def trend_backtest(
    bars: DataFrame, short_period: int = SHORT_BARS, long_period: int = LONG_BARS
) -> DataFrame:
    """Backtest investing one unit of capital only while the short moving average is above the long moving average.

    Each day's signal sets the next day's position to avoid look-ahead bias. Transaction costs are ignored.
    ``hold_value`` is the buy-and-hold benchmark.
    """

    def moving_average(period: int) -> Column:
        mean = avg("close_price").over(_symbol_date_window().rowsBetween(1 - period, 0))
        return when(row_number().over(_symbol_date_window()) >= period, mean)

    short_avg = col("short_average")
    long_avg = col("long_average")
    return (
        _positive_closes(bars)
        .withColumns(
            {
                "short_average": moving_average(short_period),
                "long_average": moving_average(long_period),
            }
        )
        .withColumn("signal", holds(short_avg - long_avg > SIGNAL_MARGIN * long_avg))
        .withColumn(
            "factor",
            when(lag("signal").over(_symbol_date_window()), _growth_factor()).otherwise(
                1.0
            ),
        )
        .withColumn("strategy_value", product("factor").over(_symbol_date_window()))
        .withColumn(
            "hold_value",
            col("close_price") / first("close_price").over(_symbol_date_window()),
        )
        .drop("factor")
    )
