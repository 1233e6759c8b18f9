"""Order queries over a data directory. Jobs that write files use a new run directory and return the written output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import create_small_dataframe
from tallyhouse.functions.columns import data_columns
from tallyhouse.operators.counting import value_shares
from tallyhouse.operators.dedupe import find_duplicate_keys
from tallyhouse.operators.histograms import compute_histograms
from tallyhouse.operators.profiling import profile_table_approx, profile_typed_table
from tallyhouse.plans import recommendations, stages
from tallyhouse.plans.orders import capping, job, surveillance, trading
from tallyhouse.plans.orders.repair import rescore_repair
from tallyhouse.plans.orders.rules import CATEGORICAL_COLUMNS, MEASURE_COLUMNS
from tallyhouse.plans.orders.transform import clean_orders
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.storage import new_run_folder
from tallyhouse.sources.tables import load_table, table_path

ORDERS = "trade_orders"
HISTOGRAM_BINS = 50


def trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the orders file and return one row per column."""
    report_path = (
        f"{new_run_folder(spark, 'order-profile')}/{stages.PROFILE_REPORT_FILE}"
    )
    job.profile_stage(spark, table_path(data_dir, ORDERS), report_path)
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
        + (
            c.numbers.q1,
            c.numbers.median,
            c.numbers.q3,
            c.is_pii,
            profile.row_count,
            profile.duplicate_count,
        )
        for c in profile.columns
        if profile.row_count
    ]
    schema = """
        column_name string, data_type string, null_count bigint, min_value double, max_value double, mean double,
        stddev double, q1 double, median double, q3 double, is_pii boolean, row_count bigint,
        duplicate_count bigint"""
    return create_small_dataframe(spark, rows, schema)


def trade_step_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended stages for the orders file in execution order, each with its reason."""
    profile = profile_typed_table(load_table(spark, data_dir, ORDERS), quartiles=False)
    rows = [
        (step.process, priority, step.required, step.finding, step.reason)
        for priority, step in enumerate(
            recommendations.recommend_order_steps(profile), start=1
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "process string, priority int, required boolean, finding bigint, reason string",
    )


def trade_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with duplicate rows removed."""
    run_dir = new_run_folder(spark, "order-dedupe")
    input_path = table_path(data_dir, ORDERS)
    report_path = f"{run_dir}/{stages.PROFILE_REPORT_FILE}"
    output_path = f"{run_dir}/distinct.json.gz"
    job.profile_stage(spark, input_path, report_path, quartiles=False, outliers=False)
    job.dedupe_stage(spark, report_path, input_path, output_path)
    return read_dataset(spark, output_path)


def trade_pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with the second half of each PII value masked."""
    run_dir = new_run_folder(spark, "order-mask")
    input_path = table_path(data_dir, ORDERS)
    report_path = f"{run_dir}/{stages.PROFILE_REPORT_FILE}"
    output_path = f"{run_dir}/masked.json.gz"
    job.profile_stage(
        spark,
        input_path,
        report_path,
        duplicates=False,
        quartiles=False,
        outliers=False,
    )
    job.mask_stage(spark, report_path, input_path, output_path)
    return read_dataset(spark, output_path)


def trade_etl_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with text normalized, missing values imputed and outliers capped at the IQR bounds."""
    report_path = f"{new_run_folder(spark, 'order-clean')}/{stages.PROFILE_REPORT_FILE}"
    job.profile_stage(
        spark,
        table_path(data_dir, ORDERS),
        report_path,
        duplicates=False,
        outliers=False,
    )
    return clean_orders(
        load_table(spark, data_dir, ORDERS), stages.load_profile(spark, report_path)
    )


def trade_etl_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores, min-max scaled values, size buckets and row number for each order row."""
    run_dir = new_run_folder(spark, "order-transform")
    input_path = table_path(data_dir, ORDERS)
    report_path = f"{run_dir}/{stages.PROFILE_REPORT_FILE}"
    output_path = f"{run_dir}/enriched.json.gz"
    job.profile_stage(
        spark,
        input_path,
        report_path,
        duplicates=False,
        quartiles=False,
        outliers=False,
    )
    job.etl_stage(
        spark, report_path, input_path, output_path, steps=[recommendations.TRANSFORM]
    )
    return read_dataset(spark, output_path).drop(
        *data_columns(load_table(spark, data_dir, ORDERS))
    )


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight data quality checks on the orders and return the results with the overall score."""
    report_path = f"{new_run_folder(spark, 'order-check')}/{stages.QUALITY_REPORT_FILE}"
    job.check_stage(spark, table_path(data_dir, ORDERS), report_path)
    return stages.load_quality_report(spark, report_path).to_frame(spark)


def trade_final_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the orders based on their quality report and return the result."""
    run_dir = new_run_folder(spark, "order-repair")
    input_path = table_path(data_dir, ORDERS)
    report_path = f"{run_dir}/{stages.QUALITY_REPORT_FILE}"
    job.check_stage(spark, input_path, report_path)
    job.repair_stage(spark, report_path, input_path, run_dir)
    return read_dataset(spark, f"{run_dir}/{job.FINAL_ORDERS_PARQUET}")


def trade_repair_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quality check results before and after repair."""
    return rescore_repair(load_table(spark, data_dir, ORDERS))


def trade_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each numeric order column."""
    return compute_histograms(
        load_table(spark, data_dir, ORDERS), MEASURE_COLUMNS, HISTOGRAM_BINS
    )


def category_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value distribution of each categorical column, flagging skew toward a single value."""
    return value_shares(load_table(spark, data_dir, ORDERS), CATEGORICAL_COLUMNS)


def trade_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, order_id) keys. The key is composite because order IDs restart for each symbol."""
    duplicates_df = find_duplicate_keys(
        load_table(spark, data_dir, ORDERS), ["symbol", "order_id"], show="order_status"
    )
    return duplicates_df.withColumnRenamed("kept_value", "kept_status")


def trade_execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rate, slippage and execution delay by exchange and order type."""
    output_path = f"{new_run_folder(spark, 'execution-quality')}/venues.parquet"
    trading.measure_execution(load_table(spark, data_dir, ORDERS), output_path)
    return read_dataset(spark, output_path)


def trade_round_trip_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that reverse an earlier trade with the same trader, symbol and day."""
    return surveillance.find_round_trips(load_table(spark, data_dir, ORDERS))


def trade_volume_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traded volume per symbol."""
    return trading.volume_by_symbol(load_table(spark, data_dir, ORDERS))


def trade_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the orders in a single scan, using approximate distinct counts and quartiles."""
    return profile_table_approx(load_table(spark, data_dir, ORDERS))


def trade_iqr_cap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of capping each numeric order column at approximate IQR bounds."""
    output_path = f"{new_run_folder(spark, 'order-fences')}/capped.parquet"
    return capping.cap_at_estimated_fences(
        load_table(spark, data_dir, ORDERS), output_path
    )


def trade_outlier_cap_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each numeric order column at three sigma until its bounds converge, and report each iteration."""
    output_path = f"{new_run_folder(spark, 'order-caps')}/capped.parquet"
    return capping.cap_repeatedly(load_table(spark, data_dir, ORDERS), output_path)
