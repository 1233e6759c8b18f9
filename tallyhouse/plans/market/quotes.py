"""Flatten quote service responses, which store timestamps and prices as parallel arrays."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    get,
    posexplode,
    posexplode_outer,
)

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.times import from_epoch
from tallyhouse.sources.datasets import read_dataset, write_to_paths, write_dataset
from tallyhouse.sources.storage import Report
from tallyhouse.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

DAILY, BY_MINUTE = "1d", "1m"
BARS = "bars.csv"
BAR_COUNTS = "bars_per_symbol.csv"
TICKS, TICKS_COPY = "ticks.parquet", "ticks.jsonl"


def _with_quotes(responses: DataFrame, interval: str, *fields: str) -> DataFrame:
    """Filter responses to ``interval`` and add ``quotes``: the first result's timestamps zipped with ``fields``."""
    result = get("chart.result", 0)
    first_quote = get(result["indicators"]["quote"], 0)
    arrays = {"seconds": result["timestamp"]} | {
        name: coalesce(first_quote[name], array()) for name in fields
    }
    filtered = responses.filter(col("bar_interval") == interval)
    return filtered.withColumns(arrays).withColumn("quotes", arrays_zip(*arrays))


def _has_time_and_close(quote: Column) -> Column:
    return quote["seconds"].isNotNull() & quote["close"].isNotNull()


def daily_bars(responses: DataFrame) -> DataFrame:
    """Return one bar per daily quote with a timestamp and close. Overlapping responses are not deduplicated."""
    price_fields = ("open", "high", "low", "close")
    # With a non-outer explode, Spark would zip the arrays two more times just to filter out empty ones.
    quotes = _with_quotes(responses, DAILY, *price_fields, "volume").select(
        "response_id",
        "fetched_at",
        "symbol",
        posexplode_outer("quotes").alias("position", "quote"),
    )
    return quotes.filter(_has_time_and_close(col("quote"))).select(
        "response_id",
        "fetched_at",
        "position",
        "symbol",
        from_epoch(col("quote.seconds")).cast("date").alias("trading_date"),
        *(col("quote")[name].alias(f"{name}_price") for name in price_fields),
        "quote.volume",
    )


def minute_ticks(responses: DataFrame) -> DataFrame:
    """Return one tick per one-minute quote with a timestamp and close, numbered from 1 within each response."""
    quotes = _with_quotes(responses, BY_MINUTE, "close", "volume").select(
        "response_id",
        "symbol",
        posexplode(F.filter("quotes", _has_time_and_close)).alias(
            "kept_before", "quote"
        ),
    )
    return quotes.select(
        "response_id",
        (col("kept_before") + 1).alias("tick_no"),
        "symbol",
        from_epoch(col("quote.seconds")).cast("string").alias("tick_time"),
        col("quote.close").alias("price"),
        or_zero(col("quote.volume")).alias("volume"),
    )


def ingest_daily_quotes(
    spark: SparkSession, input_path: str, output_folder: str
) -> Report:
    """Write the daily bars of all symbols to one CSV dataset and the bar counts per symbol to another."""
    bars = daily_bars(read_dataset(spark, input_path, SCHEMAS["chart_responses"])).drop(
        "fetched_at"
    )
    counts_by_symbol = bars.groupBy("symbol").agg(count("*").alias("bar_count"))
    bars_result, counts_result = run_concurrently(
        spark,
        lambda: write_dataset(bars, f"{output_folder}/{BARS}"),
        lambda: write_dataset(counts_by_symbol, f"{output_folder}/{BAR_COUNTS}"),
    )
    report = {
        "bars": bars_result["rows"],
        "symbols": counts_result["rows"],
        "barsPerSymbol": f"{output_folder}/{BAR_COUNTS}",
    }
    log.info("Ingested daily quotes: %s", report)
    return report


def ingest_minute_quotes(
    spark: SparkSession, input_path: str, output_folder: str
) -> Report:
    """Write the ticks of all symbols as Parquet for batch consumers and as JSON Lines for streaming consumers."""
    ticks = minute_ticks(read_dataset(spark, input_path, SCHEMAS["chart_responses"]))
    return {
        "ticks": write_to_paths(
            ticks, [f"{output_folder}/{TICKS}", f"{output_folder}/{TICKS_COPY}"]
        )["rows"]
    }
