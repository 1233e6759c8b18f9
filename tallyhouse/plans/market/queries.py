"""Market queries over a data directory. Queries that write files use a new run folder and return the written data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import create_small_dataframe
from tallyhouse.plans import stages
from tallyhouse.plans.market import corrections, job, performance, quotes
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.storage import Report, new_run_folder
from tallyhouse.sources.tables import load_table, table_path

BARS = "market_bars"
RESPONSES = "chart_responses"


def market_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote service's daily responses and return the flattened bars."""
    folder = new_run_folder(spark, "daily-quotes")
    quotes.ingest_daily_quotes(spark, table_path(data_dir, RESPONSES), folder)
    # The CSV reader turns empty strings into nulls; restore them, since a response's symbol is never null.
    return read_dataset(spark, f"{folder}/{quotes.BARS}").fillna("", ["symbol"])


def market_intraday_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote service's one-minute responses and return the numbered price ticks."""
    folder = new_run_folder(spark, "minute-quotes")
    quotes.ingest_minute_quotes(spark, table_path(data_dir, RESPONSES), folder)
    return read_dataset(spark, f"{folder}/{quotes.TICKS}")


def market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw price file and return one row per column."""
    report_path = (
        f"{new_run_folder(spark, 'market-profile')}/{stages.PROFILE_REPORT_FILE}"
    )
    job.profile_stage(spark, table_path(data_dir, BARS), report_path)
    profile = stages.load_profile(spark, report_path)
    rows = [
        (
            c.name,
            c.data_type,
            c.null_count,
            c.numbers.minimum,
            c.numbers.maximum,
            c.numbers.mean,
            c.numbers.stddev,
        )
        + (c.is_pii, profile.row_count, profile.duplicate_count)
        for c in profile.columns
        if profile.row_count
    ]
    schema = """
        column_name string, inferred_type string, null_count bigint, min_value double, max_value double,
        mean double, stddev double, is_pii boolean, row_count bigint, duplicate_count bigint"""
    return create_small_dataframe(spark, rows, schema)


def market_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars with duplicate rows removed."""
    folder = new_run_folder(spark, "market-dedupe")
    raw_path = table_path(data_dir, BARS)
    report_path = f"{folder}/{stages.PROFILE_REPORT_FILE}"
    deduped_path = f"{folder}/distinct.json"
    job.profile_stage(spark, raw_path, report_path)
    job.dedupe_stage(spark, report_path, raw_path, deduped_path)
    return read_dataset(spark, deduped_path)


def market_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and cast the bars, then add returns, ranges, volume categories and date parts."""
    folder = new_run_folder(spark, "market-etl")
    raw_path = table_path(data_dir, BARS)
    report_path = f"{folder}/{stages.PROFILE_REPORT_FILE}"
    deduped_path = f"{folder}/distinct.parquet"
    typed_path = f"{folder}/typed.json"
    job.profile_stage(spark, raw_path, report_path, duplicates=False)
    job.dedupe_stage(spark, report_path, raw_path, deduped_path)
    job.etl_stage(spark, report_path, deduped_path, typed_path)
    return read_dataset(spark, typed_path)


def market_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven quality checks on the transformed bars and return the results with the quality score."""
    folder = new_run_folder(spark, "market-check")
    report_path = f"{folder}/{stages.QUALITY_REPORT_FILE}"
    job.check_stage(
        spark,
        job.write_transformed_bars(load_table(spark, data_dir, BARS), folder),
        report_path,
    )
    return stages.load_quality_report(spark, report_path).to_frame(spark)


def _run_repair_stage(folder: str, spark: SparkSession, data_dir: str) -> Report:
    report_path = f"{folder}/{stages.QUALITY_REPORT_FILE}"
    transformed_path = job.write_transformed_bars(
        load_table(spark, data_dir, BARS), folder
    )
    job.check_stage(spark, transformed_path, report_path)
    return job.repair_stage(spark, report_path, transformed_path, folder)


def market_final_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the transformed bars based on their quality report and return the final bars."""
    folder = new_run_folder(spark, "market-repair")
    _run_repair_stage(folder, spark, data_dir)
    return read_dataset(spark, f"{folder}/{job.FINAL_BARS_PARQUET}")


def market_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bars affected by each fix, with the statistics used for each cap."""
    fixes = _run_repair_stage(new_run_folder(spark, "market-repair"), spark, data_dir)[
        "fixLog"
    ]
    schema = (
        "fix string, column_name string, row_count bigint, mean double, stddev double"
    )
    return create_small_dataframe(spark, (list(fix.values()) for fix in fixes), schema)


def market_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars that violate a type, date or price rule."""
    return corrections.rule_violations(load_table(spark, data_dir, BARS))


def market_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the price file's date format and drop bars with unparseable dates."""
    path = f"{new_run_folder(spark, 'market-dates')}/bars.parquet"
    corrections.repair_dates(spark, table_path(data_dir, BARS), path)
    return read_dataset(spark, path)


def market_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's volatility, value at risk and maximum drawdown over its full history."""
    return performance.risk_summary(load_table(spark, data_dir, BARS))


def market_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving-average trend strategy against buy-and-hold, with daily results per symbol."""
    return performance.trend_backtest(load_table(spark, data_dir, BARS))
