"""The seven quality checks on transformed bars."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.columns import (
    LINE_NO,
    column,
    data_columns,
    filter_names_by_keywords,
    numeric_columns,
)
from tallyhouse.functions.numbers import to_finite_double
from tallyhouse.operators import checks
from tallyhouse.operators.checks import Check, QualityReport
from tallyhouse.operators.counting import (
    ObservedRowCounts,
    RowCounts,
    most_frequent_values,
    tally_with_duplicates,
)
from tallyhouse.operators.outliers import outlier_conditions, sigma_bounds
from tallyhouse.operators.statistics import Summary, complete_summaries, summarize
from tallyhouse.plans.market.roles import Roles, day_in, key_columns

# Column name keywords that identify the categorical columns to check for skew.
CATEGORY_KEYWORDS = ("symbol", "ticker", "status", "type", "category")
EXAMPLE_COUNT = 5
# Violations are also counted up to each of these line numbers, to limit the scan for examples.
LINE_SCAN_LIMITS = (100, 1_000, 10_000, 100_000, 1_000_000)

HIGH_BELOW_LOW = "high below low"
CLOSE_OUTSIDE_RANGE = "close outside the day's range"
ANY_RULE = ("any", "rule")


def price_rules(bars: DataFrame) -> dict[str, Column]:
    """Return a violation condition for each business rule that applies to the available columns."""
    roles = Roles.of(bars)
    rules = {}
    if roles.high and roles.low:
        high = to_finite_double(bars, roles.high)
        low = to_finite_double(bars, roles.low)
        rules[HIGH_BELOW_LOW] = high < low
        if roles.close:
            rules[CLOSE_OUTSIDE_RANGE] = ~to_finite_double(bars, roles.close).between(
                low, high
            )
    # Include price changes: the final bars must have no negative values, and the repair splits these columns by sign.
    for name in [
        *roles.measures,
        *filter_names_by_keywords(data_columns(bars), ("price",)),
    ]:
        rules[f"negative {name}"] = to_finite_double(bars, name) < 0
    return rules


def _any_rule_violated(rules: dict[str, Column]) -> Column:
    return reduce(or_, rules.values(), lit(False))


def _get_violation_examples(
    bars: DataFrame, rules: dict[str, Column], issue_counts: RowCounts
) -> tuple[str, ...]:
    num_examples = min(EXAMPLE_COUNT, issue_counts.counts[ANY_RULE])
    if scan_limits := [
        line
        for line in LINE_SCAN_LIMITS
        if issue_counts.counts["up_to", line] >= num_examples
    ]:
        # This filter is pushed down to the Parquet scan, which skips pages that contain only later lines.
        bars = bars.filter(col(LINE_NO).isNull() | (col(LINE_NO) <= min(scan_limits)))
    violations = concat_ws(
        ", ", *(when(condition, rule) for rule, condition in rules.items())
    )
    examples = (
        bars.filter(_any_rule_violated(rules))
        .orderBy(LINE_NO)
        .limit(EXAMPLE_COUNT)
        .select(LINE_NO, violations.alias("broken"))
    )
    return tuple(
        f"Line {line_no}: {rule_names}" for line_no, rule_names in examples.collect()
    )


def _count_issues(
    bars: DataFrame,
    rules: dict[str, Column],
    key_cols: list[str],
    known: Mapping[str, Summary] | None,
) -> RowCounts:
    """Count row-level issues and duplicates on ``key_cols`` in a single scan."""
    roles = Roles.of(bars)
    numeric_cols = numeric_columns(bars)
    conditions = {ANY_RULE: _any_rule_violated(rules)}
    if LINE_NO in bars.columns:
        conditions |= {
            ("up_to", line): (col(LINE_NO) <= line) & conditions[ANY_RULE]
            for line in LINE_SCAN_LIMITS
        }
    conditions |= {
        (checks.BUSINESS_RULES, rule): condition for rule, condition in rules.items()
    }
    conditions |= {("null", name): column(name).isNull() for name in data_columns(bars)}
    conditions |= {("zero", name): column(name) == 0 for name in numeric_cols}
    if roles.date:
        conditions[checks.CONSISTENCY, "no valid date"] = day_in(
            bars, roles.date
        ).isNull()
    outliers = outlier_conditions(
        sigma_bounds(complete_summaries(bars, numeric_cols, known), sample=False)
    )
    conditions |= {
        (checks.OUTLIERS, name): condition for name, condition in outliers.items()
    }
    observation = ObservedRowCounts(bars, conditions)
    key_counts = tally_with_duplicates(
        observation.rows.select(*map(column, key_cols)), {}
    )
    return replace(
        observation.result(key_counts.rows), duplicates=key_counts.duplicates
    )


def check_bars(
    bars: DataFrame,
    zero_is_missing: bool = True,
    known: Mapping[str, Summary] | None = None,
) -> QualityReport:
    """Run all seven checks over every bar.

    Zeros count as missing by default because casting replaces unparseable numbers with 0. In repaired bars,
    zeros fill the unused side of a sign-split column and should not count. Precomputed summaries in ``known``
    are reused and must describe the same bars.
    """
    roles, rules = Roles.of(bars), price_rules(bars)
    key_cols = key_columns(bars) or data_columns(bars)
    issue_counts, top_values = run_concurrently(
        bars.sparkSession,
        lambda: _count_issues(bars, rules, key_cols, known),
        lambda: most_frequent_values(
            bars, filter_names_by_keywords(data_columns(bars), CATEGORY_KEYWORDS)
        ),
    )
    examples = (
        _get_violation_examples(bars, rules, issue_counts)
        if issue_counts.counts[ANY_RULE]
        else ()
    )
    missing_counts = {
        name: issue_counts.counts["null", name]
        + (issue_counts.counts.get(("zero", name), 0) if zero_is_missing else 0)
        for name in data_columns(bars)
    }
    rule_findings = checks.build_check_from_counts(
        checks.BUSINESS_RULES, issue_counts
    ).findings
    results = (
        Check.of(checks.COMPLETENESS, missing_counts),
        checks.check_numeric_types(bars, roles.measures),
        Check(
            checks.BUSINESS_RULES,
            issue_counts.counts[ANY_RULE],
            rule_findings,
            examples,
        ),
        Check.of(checks.DUPLICATES, {", ".join(key_cols): issue_counts.duplicates}),
        checks.build_check_from_counts(checks.CONSISTENCY, issue_counts),
        checks.build_check_from_counts(checks.OUTLIERS, issue_counts),
        checks.check_distribution(top_values, issue_counts.rows),
    )
    return QualityReport(issue_counts.rows, results)


def has_outliers(bars: DataFrame) -> bool:
    """Return whether the outlier check would fail, using each column's min and max instead of counting outliers."""
    summaries = summarize(bars, numeric_columns(bars))
    return any(
        summaries[name].minimum < lower or summaries[name].maximum > upper
        for name, (lower, upper) in sigma_bounds(summaries, sample=False).items()
    )
