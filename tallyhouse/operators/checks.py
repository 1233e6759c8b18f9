"""Data quality checks and the scored report that summarizes them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import create_small_dataframe
from tallyhouse.functions.columns import numeric_columns
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.counting import RowCounts, is_dominant

COMPLETENESS = "Completeness"
DATA_TYPES = "Data Types"
BUSINESS_RULES = "Business Rules"
DUPLICATES = "Duplicates"
CONSISTENCY = "Consistency"
OUTLIERS = "Statistical Outliers"
INTEGRITY = "Referential Integrity"
DISTRIBUTION = "Data Distribution"

ISSUE_TEMPLATES = {
    COMPLETENESS: "Column '{subject}': {count} missing values ({percent}%)",
    DATA_TYPES: "Column '{subject}' is not numeric",
    DUPLICATES: "{count} duplicate records by {subject}",
    OUTLIERS: "Column '{subject}': {count} values over 3 standard deviations from the mean",
    DISTRIBUTION: "Over 80% of the records have {subject}",
}
RULE_ISSUE_TEMPLATE = "{count} records with {subject}"


@dataclass(frozen=True)
class Check:
    """The result of a data quality check.

    ``findings`` holds issue counts by column or rule. A row that violates several rules may count only once
    in ``issue_count``.
    """

    name: str
    issue_count: int
    findings: dict[str, int]
    examples: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, counts: Mapping[str, int]) -> "Check":
        return cls(
            name,
            sum(counts.values()),
            {subject: count for subject, count in counts.items() if count},
        )

    @property
    def failed(self) -> bool:
        return self.issue_count > 0

    @property
    def status(self) -> str:
        return "FAIL" if self.failed else "PASS"

    def issues(self, total_records: int) -> list[str]:
        template = ISSUE_TEMPLATES.get(self.name, RULE_ISSUE_TEMPLATE)
        return [
            template.format(
                subject=subject,
                count=count,
                percent=percentage(count, total_records, 2),
            )
            for subject, count in self.findings.items()
        ]


def build_check_from_counts(name: str, row_counts: RowCounts) -> Check:
    """Build a check from the condition counts keyed by ``(name, subject)``."""
    return Check.of(
        name,
        {
            subject: count
            for (check, subject), count in row_counts.counts.items()
            if check == name
        },
    )


def check_numeric_types(df: DataFrame, columns: Iterable[str]) -> Check:
    """Report one issue for each of ``columns`` that does not have a numeric type."""
    return Check.of(
        DATA_TYPES, {name: 1 for name in columns if name not in numeric_columns(df)}
    )


def check_distribution(
    top_values: Mapping[str, tuple[str | None, int]], total: int
) -> Check:
    """Report one issue for each column dominated by a single value."""
    dominant = [
        f"{name} = {value!r}"
        for name, (value, count) in top_values.items()
        if is_dominant(count, total)
    ]
    return Check.of(DISTRIBUTION, dict.fromkeys(sorted(dominant), 1))


@dataclass(frozen=True)
class QualityReport:
    total_records: int
    checks: tuple[Check, ...]

    def __getitem__(self, name: str) -> Check:
        return {check.name: check for check in self.checks}[name]

    @property
    def passed_count(self) -> int:
        return sum(not check.failed for check in self.checks)

    @property
    def score(self) -> float:
        """The percentage of checks passed, rounded to one decimal place."""
        return percentage(self.passed_count, len(self.checks), 1)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                check.name,
                check.issue_count,
                check.status,
                self.total_records,
                self.score,
            )
            for check in self.checks
        ]
        schema = "check_name string, issue_count bigint, status string, total_records bigint, quality_score double"
        return create_small_dataframe(spark, rows, schema)

    def to_document(self) -> dict[str, Any]:
        return {
            "totalRecords": self.total_records,
            "qualityScore": f"{self.score:.1f}%",
            "checksPerformed": len(self.checks),
            "checksPassed": self.passed_count,
            "checksFailed": len(self.checks) - self.passed_count,
            "checks": {
                check.name: {
                    "status": check.status,
                    "issueCount": check.issue_count,
                    "issues": check.issues(self.total_records),
                    "findings": check.findings,
                    "examples": list(check.examples),
                }
                for check in self.checks
            },
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "QualityReport":
        checks = tuple(
            Check(
                name, check["issueCount"], check["findings"], tuple(check["examples"])
            )
            for name, check in document["checks"].items()
        )
        return cls(document["totalRecords"], checks)
