"""The order job: six stages from a raw order file to stored final orders.

Each stage can run independently, infers file formats from the path extensions and returns a report.
``run_order_job`` runs all stages and is resumable.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import parse_time, year_month
from tallyhouse.operators.profiling import profile_typed_table
from tallyhouse.plans import recommendations, stages
from tallyhouse.plans.orders.quality import check_orders, numeric_measures
from tallyhouse.plans.orders.repair import repair_orders
from tallyhouse.plans.orders.transform import clean_orders, enrich_orders
from tallyhouse.sources.datasets import (
    infer_format,
    cache_if_text_format,
    read_dataset,
    write_dataset,
)
from tallyhouse.sources.deliveries import (
    REJECTED_FILE,
    read_order_delivery,
    read_orders,
)
from tallyhouse.sources.statistics import read_statistics, write_with_statistics
from tallyhouse.sources.storage import Report

FINAL_FOLDER = "6_repair"
FINAL_ORDERS_PARQUET = "final_orders.parquet"
ORDER_MONTH = "order_month"


def profile_stage(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    duplicates: bool = True,
    quartiles: bool = True,
    outliers: bool = True,
) -> Report:
    """Profile an order file and write the report used by downstream stages. Unneeded metrics can be disabled."""
    with cache_if_text_format(read_orders(spark, input_path), input_path) as orders:
        profile = profile_typed_table(orders, duplicates, quartiles, outliers)
    return stages.save_profile(
        spark,
        report_path,
        input_path,
        profile,
        recommendations.recommend_order_steps(profile),
    )


def dedupe_stage(
    spark: SparkSession, report_path: str, input_path: str, output_path: str
) -> Report:
    """Deduplicate order rows, keeping the first occurrence."""
    profile = stages.load_profile(spark, report_path)
    return stages.write_deduplicated(
        read_orders(spark, input_path), profile, output_path
    )


def mask_stage(
    spark: SparkSession, report_path: str, input_path: str, output_path: str
) -> Report:
    """Mask half of each value in the columns that the profile flagged as PII."""
    return stages.write_masked(
        read_orders(spark, input_path),
        stages.load_profile(spark, report_path),
        output_path,
    )


def etl_stage(
    spark: SparkSession,
    report_path: str,
    input_path: str,
    output_path: str,
    steps: Sequence[str] = (),
) -> Report:
    """Run the given ETL steps (ETL_CLEAN, ETL_TRANSFORM), defaulting to those that the profile recommends."""
    profile = stages.load_profile(spark, report_path)
    etl_steps = {
        recommendations.CLEAN: clean_orders,
        # No step adds or drops rows, so the input's line number range stays valid.
        recommendations.TRANSFORM: partial(
            enrich_orders, lines=read_statistics(spark, input_path).lines
        ),
    }
    steps = steps or [
        step.process
        for step in recommendations.recommend_order_steps(profile)
        if step.process in etl_steps
    ]
    if not profile.row_count:
        # Empty input has no recommendations, but downstream consumers still expect the derived columns.
        steps = [recommendations.TRANSFORM]
    with cache_if_text_format(read_orders(spark, input_path), input_path) as orders:
        for step in steps:
            orders = etl_steps[step](orders, profile)
        write_result = write_with_statistics(
            orders, output_path, numeric_measures(orders)
        )
    return {"steps": list(steps), "rowsWritten": write_result["rows"]}


def _open_with_source_schema(
    spark: SparkSession, path: str
) -> AbstractContextManager[DataFrame]:
    """Read orders with the file's own schema, as the type check requires. Only typed formats are accepted."""
    infer_format(path, accepted=("json", "parquet"))
    return cache_if_text_format(read_orders(spark, path, declared=False), path)


def check_stage(spark: SparkSession, input_path: str, report_path: str) -> Report:
    """Run the eight quality checks on a JSON or Parquet order file and write the scored report."""
    with _open_with_source_schema(spark, input_path) as orders:
        quality_report = check_orders(
            orders, read_statistics(spark, input_path).summaries
        )
    return stages.save_quality_report(spark, report_path, quality_report)


def repair_stage(
    spark: SparkSession,
    report_path: str,
    input_path: str,
    output_folder: str,
    by_month: bool = False,
) -> Report:
    """Repair orders using their quality report; write Parquet, optionally partitioned by month, and a fix report."""
    quality_report = stages.load_quality_report(spark, report_path)
    with _open_with_source_schema(spark, input_path) as orders:
        repaired, fixes = repair_orders(
            orders, quality_report, read_statistics(spark, input_path).summaries
        )
        if by_month:
            repaired = repaired.withColumn(
                ORDER_MONTH, year_month(parse_time(col("order_timestamp")))
            )
        # No rebalance needed: row numbering range-partitioned the orders by line, and each range spans few months.
        partition_by = [ORDER_MONTH] if by_month else []
        write_result = write_dataset(
            repaired,
            f"{output_folder}/{FINAL_ORDERS_PARQUET}",
            partition_by,
            rebalance=False,
        )
    return stages.save_processing_report(
        spark, output_folder, quality_report, fixes, write_result["rows"]
    )


def run_order_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    stop_after: str | None = None,
) -> dict[str, Report]:
    """Run all stages on a raw order file, resuming after the last stage completed by a previous run.

    The input is parsed once into Parquet, the intermediate format for all stages. Malformed lines are counted
    and quarantined. Deduplication runs before masking, because masking can make distinct orders identical.
    Only the folders before ``3_mask`` contain unmasked data.
    """
    landed_path = f"{output_folder}/0_landed/orders.parquet"
    rejected_path = f"{output_folder}/0_landed/{REJECTED_FILE}"
    profile_path = f"{output_folder}/1_profile/{stages.PROFILE_REPORT_FILE}"
    deduped_path = f"{output_folder}/2_dedupe/orders.parquet"
    masked_path = f"{output_folder}/3_mask/orders.parquet"
    transformed_path = f"{output_folder}/4_etl/orders.parquet"
    quality_path = f"{output_folder}/5_check/{stages.QUALITY_REPORT_FILE}"
    ordered_stages = {
        "land": lambda: read_order_delivery(spark, input_path).land(
            landed_path, rejected_path
        ),
        "profile": partial(profile_stage, spark, landed_path, profile_path),
        "dedupe": partial(dedupe_stage, spark, profile_path, landed_path, deduped_path),
        "mask": partial(mask_stage, spark, profile_path, deduped_path, masked_path),
        "etl": partial(etl_stage, spark, profile_path, masked_path, transformed_path),
        "check": partial(check_stage, spark, transformed_path, quality_path),
        "repair": partial(
            repair_stage,
            spark,
            quality_path,
            transformed_path,
            f"{output_folder}/{FINAL_FOLDER}",
            by_month=True,
        ),
    }
    return stages.run_stages(
        spark, input_path, output_folder, ordered_stages, stop_after
    )


def read_final_orders(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the final orders that a completed job wrote to ``output_folder``."""
    return read_dataset(
        spark, f"{output_folder}/{FINAL_FOLDER}/{FINAL_ORDERS_PARQUET}"
    ).drop(ORDER_MONTH)
