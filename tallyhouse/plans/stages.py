"""Shared helpers for the market and order jobs: report I/O, deduplication, PII masking and resumable runs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.checks import QualityReport
from tallyhouse.operators.dedupe import drop_duplicate_rows
from tallyhouse.operators.pii import mask_columns
from tallyhouse.operators.profiling import Profile
from tallyhouse.plans.recommendations import Step
from tallyhouse.sources.datasets import infer_format, write_dataset
from tallyhouse.sources.statistics import write_with_statistics
from tallyhouse.sources.storage import (
    Report,
    find_document,
    fingerprint,
    read_document,
    write_document,
)

log = logging.getLogger(__name__)

PROFILE_REPORT_FILE = "profile_report.json"
QUALITY_REPORT_FILE = "quality_report.json"
PROCESSING_REPORT_FILE = "processing_report.json"
PROGRESS_FILE = "progress.json"


def _now() -> str:
    return datetime.now(UTC).isoformat()


def save_profile(
    spark: SparkSession,
    report_path: str,
    input_path: str,
    profile: Profile,
    steps: Sequence[Step],
) -> Report:
    report = {
        "profileId": f"{PurePosixPath(input_path).stem}_profile",
        "timestamp": _now(),
        "source": {"path": input_path, "format": infer_format(input_path)},
        "dataProfile": profile.to_document(),
        "recommendations": [
            {"priority": priority, **step._asdict()}
            for priority, step in enumerate(steps, start=1)
        ],
    }
    write_document(spark, report_path, report)
    return report


def load_profile(spark: SparkSession, report_path: str) -> Profile:
    return Profile.from_document(read_document(spark, report_path)["dataProfile"])


def save_quality_report(
    spark: SparkSession, report_path: str, quality_report: QualityReport
) -> Report:
    report = {"timestamp": _now(), **quality_report.to_document()}
    write_document(spark, report_path, report)
    log.info(
        "Quality score %.1f%% over %d records",
        quality_report.score,
        quality_report.total_records,
    )
    return report


def load_quality_report(spark: SparkSession, report_path: str) -> QualityReport:
    return QualityReport.from_document(read_document(spark, report_path))


def save_processing_report(
    spark: SparkSession,
    output_dir: str,
    quality_report: QualityReport,
    fixes: Sequence[str],
    rows_written: int,
    rows_removed: int = 0,
    **details: object,
) -> Report:
    report = {
        "timestamp": _now(),
        "originalQualityScore": f"{quality_report.score:.1f}%",
        "totalRecords": rows_written,
        "recordsRemoved": rows_removed,
        "fixesApplied": len(fixes),
        "fixes": list(fixes),
        **details,
        "status": "COMPLETED",
    }
    write_document(spark, f"{output_dir}/{PROCESSING_REPORT_FILE}", report)
    log.info(
        "Applied %d fixes; stored %d rows and removed %d",
        len(fixes),
        rows_written,
        rows_removed,
    )
    return report


def write_deduplicated(df: DataFrame, profile: Profile, output_path: str) -> Report:
    """Write the first occurrence of each row, skipping the shuffle if the profile found no duplicates."""
    rows_written = write_dataset(
        df if profile.duplicate_count == 0 else drop_duplicate_rows(df), output_path
    )["rows"]
    report = {
        "originalRows": profile.row_count,
        "removedRows": profile.row_count - rows_written,
        "finalRows": rows_written,
    }
    log.info("Deduplicated: %s", report)
    return report


def write_masked(df: DataFrame, profile: Profile, output_path: str) -> Report:
    """Write the rows with the profile's PII columns masked, or unchanged if there are none."""
    pii_columns = [name for name in profile.pii_columns if name in df.columns]
    write_metrics = write_with_statistics(mask_columns(df, pii_columns), output_path)
    report = {"rowsProcessed": write_metrics["rows"], "columnsMasked": pii_columns}
    log.info("Masked: %s", report)
    return report


def run_stages(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    stages: Mapping[str, Callable[[], Report]],
    stop_after: str | None = None,
) -> dict[str, Report]:
    """Run the stages in order, skipping those completed by a previous run on the same input.

    Completed stages and their reports are recorded in the output directory. Progress resets if the input changes.
    """
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"Unknown stage {stop_after!r}: expected one of {', '.join(stages)}"
        )
    progress_path = f"{output_dir}/{PROGRESS_FILE}"
    input_fingerprint = fingerprint(spark, input_path)
    progress = find_document(spark, progress_path)
    if progress is None or progress["input"] != input_fingerprint:
        progress = {"input": input_fingerprint, "finished": {}}
        write_document(spark, progress_path, progress)
    for name, stage in stages.items():
        if name in progress["finished"]:
            log.info("Stage %s is already finished", name)
        else:
            log.info("Running stage %s", name)
            progress["finished"][name] = stage()
            write_document(spark, progress_path, progress)
        if name == stop_after:
            break
    return progress["finished"]
