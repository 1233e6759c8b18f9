"""Six-stage market data pipeline that processes a raw price file and stores the final bars.

Each stage can run independently, infers file formats from path extensions, and returns a report.
``run_market_job`` runs all stages and can resume an interrupted run.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import create_small_dataframe
from tallyhouse.functions.columns import numeric_columns
from tallyhouse.operators import checks
from tallyhouse.operators.checks import QualityReport
from tallyhouse.operators.dedupe import drop_duplicate_rows, empty_text_as_null
from tallyhouse.operators.profiling import profile_string_table
from tallyhouse.operators.statistics import Bounds
from tallyhouse.plans import stages
from tallyhouse.plans.market import repair
from tallyhouse.plans.market.quality import check_bars
from tallyhouse.plans.market.transform import transform_bars
from tallyhouse.plans.recommendations import recommend_price_steps
from tallyhouse.sources.datasets import (
    cache_if_text_format,
    read_dataset,
    write_dataset,
)
from tallyhouse.sources.deliveries import (
    REJECTED_FILE,
    Delivery,
    read_with_line_numbers,
)
from tallyhouse.sources.statistics import read_statistics, write_with_statistics
from tallyhouse.sources.storage import Report, read_document, write_document

log = logging.getLogger(__name__)

FINAL_BARS_PARQUET = "final_bars.parquet"
FINAL_BARS_JSON = "final_bars.json"
FIX_MESSAGE_TEMPLATES = {
    repair.SWAP: "Swapped high and low in {row_count} bars",
    repair.CLAMP: "Moved {row_count} closes into the day's range",
    repair.SPLIT_POSITIVE: "Split off {row_count} values of '{column_name}' that are not negative",
    repair.SPLIT_NEGATIVE: "Split off {row_count} negative values of '{column_name}'",
    repair.CAP: "Capped {row_count} values of '{column_name}' to [{0:.2f}, {1:.2f}]",
    repair.DROP_INVALID: "Removed {row_count} bars without a valid date",
    repair.DROP_DUPLICATE: "Removed {row_count} repeated bars",
}


def profile_stage(
    spark: SparkSession, input_path: str, report_path: str, duplicates: bool = True
) -> Report:
    """Profile a price file of any schema, reading all columns as strings, and write the report used by later stages."""
    with cache_if_text_format(
        read_with_line_numbers(spark, input_path), input_path
    ) as bars:
        profile = profile_string_table(bars, duplicates)
    return stages.save_profile(
        spark, report_path, input_path, profile, recommend_price_steps(profile)
    )


def dedupe_stage(
    spark: SparkSession, report_path: str, input_path: str, output_path: str
) -> Report:
    """Deduplicate price rows, keeping the first occurrence. Empty strings are treated as null."""
    bars = empty_text_as_null(read_with_line_numbers(spark, input_path))
    return stages.write_deduplicated(
        bars, stages.load_profile(spark, report_path), output_path
    )


def mask_stage(
    spark: SparkSession, report_path: str, input_path: str, output_path: str
) -> Report:
    """Partially mask the columns that the profile flagged as PII."""
    return stages.write_masked(
        read_with_line_numbers(spark, input_path),
        stages.load_profile(spark, report_path),
        output_path,
    )


def _row_count(bars: DataFrame, path: str) -> int:
    line_stats = read_statistics(bars.sparkSession, path).lines
    return line_stats.rows if line_stats else bars.count()


def etl_stage(
    spark: SparkSession, report_path: str, input_path: str, output_path: str
) -> Report:
    """Cast the bar columns and any other non-PII columns profiled as numeric, then derive the analysis columns."""
    profile = stages.load_profile(spark, report_path)
    extra_numeric_cols = [
        name for name in profile.summaries if name not in profile.pii_columns
    ]
    with cache_if_text_format(
        read_with_line_numbers(spark, input_path), input_path
    ) as bars:
        row_count = _row_count(bars, input_path)
        transformed = transform_bars(bars, extra_numeric_cols, row_count=row_count)
        write_metrics = write_with_statistics(
            transformed, output_path, numeric_columns(transformed)
        )
        report = {"rowsRead": row_count, "rowsWritten": write_metrics["rows"]}
    log.info("Transformed: %s", report)
    return report


def write_transformed_bars(raw_bars: DataFrame, folder: str) -> str:
    """Deduplicate, transform and write bars with a known schema, skipping profiling. Return the output path."""
    bars = empty_text_as_null(raw_bars)
    path = f"{folder}/typed.parquet"
    write_dataset(transform_bars(drop_duplicate_rows(bars), guide=bars), path)
    return path


def check_stage(
    spark: SparkSession, input_path: str, report_path: str, zero_is_missing: bool = True
) -> Report:
    """Run the seven quality checks on transformed bars and write the scored report."""
    with cache_if_text_format(
        read_with_line_numbers(spark, input_path), input_path
    ) as bars:
        quality_report = check_bars(
            bars, zero_is_missing, read_statistics(spark, input_path).summaries
        )
    return stages.save_quality_report(spark, report_path, quality_report)


def _describe_fixes(
    bars: DataFrame, bounds: dict[str, Bounds], fix_log: list[repair.FixLogEntry]
) -> list[str]:
    cast_messages = [
        f"Converted '{name}' from text to numbers"
        for name in repair.find_numeric_string_columns(bars)
    ]
    applied_fixes = (fix for fix in fix_log if fix.row_count)
    fix_messages = [
        FIX_MESSAGE_TEMPLATES[fix.fix].format(
            *bounds.get(fix.column_name, ()), **fix._asdict()
        )
        for fix in applied_fixes
    ]
    return cast_messages + fix_messages


def repair_stage(
    spark: SparkSession,
    report_path: str,
    input_path: str,
    output_folder: str,
    for_rescore: bool = False,
) -> Report:
    """Repair bars based on their quality report, and write them as Parquet and JSON with a processing report.

    With ``for_rescore``, summary statistics are collected during the write, saving the rescore stage a scan.
    """
    quality_report = stages.load_quality_report(spark, report_path)
    parquet_path = f"{output_folder}/{FINAL_BARS_PARQUET}"
    json_path = f"{output_folder}/{FINAL_BARS_JSON}"
    with cache_if_text_format(
        read_with_line_numbers(spark, input_path), input_path
    ) as bars:
        plan = repair.BarRepair.plan(
            bars, cap_outliers=quality_report[checks.OUTLIERS].failed
        )
        change_counter = plan.count_changes()
        final_bars = plan.final_bars(change_counter)
        rows_written = write_with_statistics(
            final_bars,
            parquet_path,
            numeric_columns(final_bars) if for_rescore else [],
            [json_path],
        )["rows"]
        change_counts = (
            change_counter.result(_row_count(bars, input_path))
            if rows_written
            else change_counter.recount()
        )
    fix_log = plan.log_of(change_counts, rows_written)
    fix_messages = _describe_fixes(bars, plan.bounds, fix_log)
    log_entries = [fix._asdict() for fix in fix_log]
    return stages.save_processing_report(
        spark,
        output_folder,
        quality_report,
        fix_messages,
        rows_written,
        change_counts.rows - rows_written,
        fixLog=log_entries,
    )


def rescore_stage(spark: SparkSession, report_path: str, final_folder: str) -> Report:
    """Rerun the quality checks on the final bars, and add the new score and improvement to the processing report."""
    before = stages.load_quality_report(spark, report_path)
    bars_path = f"{final_folder}/{FINAL_BARS_PARQUET}"
    after = check_bars(
        read_dataset(spark, bars_path),
        zero_is_missing=False,
        known=read_statistics(spark, bars_path).summaries,
    )
    report = stages.save_quality_report(
        spark, f"{final_folder}/{stages.QUALITY_REPORT_FILE}", after
    )
    quality_metrics = {
        name: report[name]
        for name in ("checksPerformed", "checksPassed", "checksFailed")
    }
    quality_metrics |= {
        "finalQualityScore": report["qualityScore"],
        "improvement": f"{after.score - before.score:.1f}%",
    }
    processing_report_path = f"{final_folder}/{stages.PROCESSING_REPORT_FILE}"
    write_document(
        spark,
        processing_report_path,
        read_document(spark, processing_report_path) | quality_metrics,
    )
    return report


def run_market_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    stop_after: str | None = None,
    multi_line: bool = False,
) -> dict[str, Report]:
    """Run all stages on a raw price file, resuming after the last stage completed by a previous run.

    The input is parsed once and landed as Parquet, which is also the intermediate format between stages. Malformed
    lines are counted and quarantined.
    """
    landed_path = f"{output_folder}/0_landed/bars.parquet"
    rejected_path = f"{output_folder}/0_landed/{REJECTED_FILE}"
    profile_path = f"{output_folder}/1_profile/{stages.PROFILE_REPORT_FILE}"
    deduplicated_path = f"{output_folder}/2_dedupe/bars.parquet"
    masked_path = f"{output_folder}/3_mask/bars.parquet"
    transformed_path = f"{output_folder}/4_etl/bars.parquet"
    quality_report_path = f"{output_folder}/5_check/{stages.QUALITY_REPORT_FILE}"
    final_folder = f"{output_folder}/6_repair"
    pipeline_stages = {
        "land": lambda: Delivery.open(spark, input_path, multi_line).land(
            landed_path, rejected_path
        ),
        "profile": partial(profile_stage, spark, landed_path, profile_path),
        "dedupe": partial(
            dedupe_stage, spark, profile_path, landed_path, deduplicated_path
        ),
        "mask": partial(
            mask_stage, spark, profile_path, deduplicated_path, masked_path
        ),
        "etl": partial(etl_stage, spark, profile_path, masked_path, transformed_path),
        "check": partial(check_stage, spark, transformed_path, quality_report_path),
        "repair": partial(
            repair_stage,
            spark,
            quality_report_path,
            transformed_path,
            final_folder,
            for_rescore=True,
        ),
        "rescore": partial(rescore_stage, spark, quality_report_path, final_folder),
    }
    return stages.run_stages(
        spark, input_path, output_folder, pipeline_stages, stop_after
    )


def summarize_job(spark: SparkSession, reports: dict[str, Report]) -> DataFrame:
    """Return one row per check with issue counts before and after repair, plus the job's row counts and scores."""
    before, after = (
        QualityReport.from_document(reports[stage]) for stage in ("check", "rescore")
    )
    job_metrics = (
        reports["land"]["rows"],
        reports["dedupe"]["finalRows"],
        after.total_records,
        before.score,
        after.score,
    )
    rows = [
        (
            check.name,
            before[check.name].issue_count,
            check.issue_count,
            check.status,
            *job_metrics,
        )
        for check in after.checks
    ]
    schema = """
        check_name string, issues_before bigint, issues_after bigint, status_after string, raw_rows bigint,
        deduplicated_rows bigint, final_rows bigint, score_before double, score_after double"""
    return create_small_dataframe(spark, rows, schema)
