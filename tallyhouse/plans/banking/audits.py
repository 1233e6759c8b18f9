"""Audit risk assessments. Records have no business key, so they are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    concat_ws,
    count,
    lower,
    when,
    xxhash64,
)

from tallyhouse.execution import ObservedMetrics
from tallyhouse.functions.columns import LINE_NO
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.dedupe import row_hash
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.storage import Report, exists, find_document, write_document
from tallyhouse.sources.tables import SCHEMAS

RISK_TOLERANCE = 0.001
HIGH_RISK_SHARE = 0.5
# Archive subdirectory that tracks reserved line number ranges. Spark readers ignore it due to the underscore.
NUMBERING = "_numbering"


def risk_summary(findings: DataFrame) -> DataFrame:
    """Return the audit count and mean risk scores for high-risk and low-risk audits."""
    risk_columns = ("audit_risk", "inherent_risk", "control_risk")
    means = (
        avg(finite_or_null(col(name))).alias(f"avg_{name}") for name in risk_columns
    )
    return (
        findings.filter(col("risk").isNotNull())
        .groupBy("risk")
        .agg(count("*").alias("audit_count"), *means)
    )


def high_risk_locations(findings: DataFrame) -> DataFrame:
    """Find the locations where more than half of the rated audits are high-risk."""
    return (
        findings.filter(col("location_id").isNotNull() & col("risk").isNotNull())
        .groupBy("location_id")
        .agg(count("*").alias("audit_count"), avg("risk").alias("mean_risk"))
        .filter(col("mean_risk") > HIGH_RISK_SHARE)
    )


def risk_identity_breaks(findings: DataFrame) -> DataFrame:
    """Return audits that are incomplete or whose stored risk differs from inherent * control * detection risk."""
    inherent, control, detection, stored = (
        finite_or_null(col(f"{risk_type}_risk"))
        for risk_type in ("inherent", "control", "detection", "audit")
    )
    computed = inherent * control * detection
    abs_diff = F.abs(stored - computed)
    finding = when(abs_diff.isNull(), "incomplete").when(
        abs_diff > RISK_TOLERANCE, "mismatch"
    )
    return findings.select(
        LINE_NO,
        "location_id",
        finding.alias("finding"),
        stored.alias("stored_risk"),
        computed.alias("computed_risk"),
    ).filter(col("finding").isNotNull())


def _open_validated_delivery(spark: SparkSession, path: str) -> Delivery:
    """Open and validate an audit CSV delivery. Any error fails the load, since archived rows are immutable."""
    delivery = Delivery.of_feed(spark, "audit_findings", path, file_format="csv")
    # Headers must match because Spark applies the first file's header to all files.
    # Data rows are purely numeric, so this filter selects only header lines.
    headers = (
        spark.read.text(path)
        .filter(lower("value").contains("audit_risk"))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(f"The files of {path} must share one header")
    if any((validation_errors := delivery.inspect()).values()):
        raise ValueError(
            f"{path} is not archived, since it has faults: {validation_errors}"
        )
    return delivery


def read_archive(spark: SparkSession, archive_folder: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["audit_findings"]).parquet(archive_folder)


def _assign_archive_line_numbers(lines: DataFrame, archive_folder: str) -> DataFrame:
    """Offset 1-based line numbers into a reserved range, keyed by content hash so that reruns reuse it."""
    spark = lines.sparkSession
    metadata_dir = f"{archive_folder}/{NUMBERING}"
    checksums = (bit_xor(xxhash64(LINE_NO, row_hash(lines, seed))) for seed in (1, 2))
    row_count, digest = lines.agg(
        count("*"), concat_ws("-", count("*"), *map(F.hex, checksums))
    ).first()
    reservation = find_document(spark, f"{metadata_dir}/{digest}.json")
    if reservation is None:
        max_line_no = (
            exists(spark, archive_folder)
            and read_archive(spark, archive_folder).agg(F.max(LINE_NO)).first()[0]
        )
        reservation = {
            "after": max(
                max_line_no or 0,
                find_document(spark, f"{metadata_dir}/highest.json") or 0,
            )
        }
        write_document(
            spark, f"{metadata_dir}/highest.json", reservation["after"] + row_count
        )
        write_document(spark, f"{metadata_dir}/{digest}.json", reservation)
    return lines.withColumn(LINE_NO, col(LINE_NO) + reservation["after"])


def archive_findings(
    spark: SparkSession, input_path: str, archive_folder: str
) -> Report:
    """Append new rows from an audit CSV delivery to the append-only archive.

    The load is idempotent: a rerun adds nothing, and a retry after an interruption adds only the missing rows. A
    delivery without line numbers is identified by its content hash and numbered after the archive's high-water mark.
    Only archived rows within the delivery's line number range are compared.
    """
    delivery = _open_validated_delivery(spark, input_path)
    findings = (
        delivery.rows()
        if delivery.sources[LINE_NO]
        else _assign_archive_line_numbers(delivery.rows(), archive_folder)
    )
    if exists(spark, archive_folder):
        min_line_no, max_line_no = findings.agg(F.min(LINE_NO), F.max(LINE_NO)).first()
        archived = read_archive(spark, archive_folder).filter(
            col(LINE_NO).between(min_line_no, max_line_no)
        )
        findings = findings.join(archived.select(LINE_NO), LINE_NO, "left_anti")
    observed = ObservedMetrics(findings, {"appendedRows": count("*")})
    observed.rows.write.parquet(archive_folder, mode="append", compression="snappy")
    return observed.values()
