"""Recommend processing stages for a file based on its profile, with a reason for each."""

from typing import NamedTuple

from tallyhouse.functions.columns import filter_names_by_keywords
from tallyhouse.operators.profiling import Profile

PROFILING = "DATA_PROFILING"
DEDUPLICATION = "DEDUPLICATION"
CLEAN = "ETL_CLEAN"
TRANSFORM = "ETL_TRANSFORM"
MASKING = "PII_MASKING"
QUALITY_CHECK = "QUALITY_CHECK"
FINAL_PROCESSING = "FINAL_PROCESSING"

# Outlier detection is only meaningful for columns with more values than this.
LOW_CARDINALITY_THRESHOLD = 10
# Recommend derived measures for tables with more columns than this.
COLUMN_COUNT_THRESHOLD = 5


class Step(NamedTuple):
    """A recommended processing step. ``finding`` is the count the recommendation is based on."""

    process: str
    required: bool
    finding: int | None
    reason: str


FINAL_STEPS = (
    Step(
        QUALITY_CHECK,
        True,
        None,
        "Every file is checked against the quality rules before it is stored",
    ),
    Step(
        FINAL_PROCESSING, True, None, "Repair what the checks find and store the result"
    ),
)


def _initial_steps(profile: Profile) -> list[Step]:
    duplicate_count = profile.duplicate_count
    reason = (
        "Repeated rows were not counted"
        if duplicate_count is None
        else f"{duplicate_count} rows repeat an earlier one"
    )
    return [
        Step(PROFILING, True, profile.row_count, f"Profiled {profile.row_count} rows"),
        Step(DEDUPLICATION, duplicate_count != 0, duplicate_count, reason),
    ]


def _masking_step(profile: Profile) -> Step:
    pii_columns = profile.pii_columns
    return Step(
        MASKING,
        bool(pii_columns),
        len(pii_columns),
        f"Personal data in {', '.join(pii_columns) or 'no column'}",
    )


def recommend_price_steps(profile: Profile) -> list[Step]:
    """Return all six stages. Deduplication is optional if the profile shows no duplicates, and masking if no PII."""
    if not profile.row_count:
        return []
    transform_step = Step(
        TRANSFORM,
        True,
        None,
        "Type the bars and derive returns, ranges and date fields",
    )
    return [
        *_initial_steps(profile),
        transform_step,
        _masking_step(profile),
        *FINAL_STEPS,
    ]


def _transform_step(profile: Profile) -> Step:
    column_names = [c.name for c in profile.columns]
    outlier_column = next(
        (
            c
            for c in profile.columns
            if c.outlier_count and c.numbers.count > LOW_CARDINALITY_THRESHOLD
        ),
        None,
    )
    reasons = []
    if outlier_column:
        reasons.append(
            f"{outlier_column.outlier_count} outliers in {outlier_column.name}"
        )
    if len(column_names) > COLUMN_COUNT_THRESHOLD:
        reasons.append(f"{len(column_names)} columns to derive measures from")
    if filter_names_by_keywords(column_names, ("date", "time")):
        reasons.append("dates or times to derive fields from")
    return Step(
        TRANSFORM,
        bool(reasons),
        outlier_column.outlier_count if outlier_column else 0,
        f"Found {'; '.join(reasons)}",
    )


def recommend_order_steps(profile: Profile) -> list[Step]:
    """Return the stages in execution order, including cleaning, transformation and masking only when required."""
    if not profile.row_count:
        return []
    incomplete_count = len(profile.incomplete_columns)
    optional_steps = [
        Step(
            CLEAN,
            incomplete_count > 0,
            incomplete_count,
            f"Missing values in {incomplete_count} columns",
        ),
        _transform_step(profile),
        _masking_step(profile),
    ]
    return [
        *_initial_steps(profile),
        *(step for step in optional_steps if step.required),
        *FINAL_STEPS,
    ]
