"""Count rows, duplicates, rule violations and categorical values in batched aggregations."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, try_divide, when

from tallyhouse.execution import ObservedMetrics
from tallyhouse.operators.cells import cells, look_up_by_column
from tallyhouse.operators.dedupe import COPY_COUNT_COLUMN, deduplicate_with_counts

DOMINANT_PERCENT = 80
FLAGS_PER_WORD = 30


@dataclass(frozen=True)
class RowCounts:
    """Total and per-condition row counts. ``duplicates`` excludes first occurrences and is None if not computed."""

    rows: int
    duplicates: int | None
    counts: dict[Hashable, int]


def tally(
    rows: DataFrame, conditions: Mapping[Hashable, Column], copies: str | None = None
) -> RowCounts:
    """Count all rows and those matching each condition in a single scan, without shuffling rows.

    For deduplicated input, ``copies`` names the column that holds each row's occurrence count.
    """
    weight = col(copies) if copies else lit(1)
    agg_df = rows.agg(
        F.count("*"),
        F.sum(weight),
        *(F.sum(when(cond, weight)) for cond in conditions.values()),
    )
    group_count, total, *counts = (count or 0 for count in agg_df.first())
    return RowCounts(
        total, total - group_count if copies else None, dict(zip(conditions, counts))
    )


class ObservedRowCounts:
    """Collect ``tally`` counts as observed metrics while another job reads all of ``self.rows``, saving a scan.

    If that job shuffles, a retried map task (for example after executor loss) counts its rows twice. The
    observed metrics are therefore used only if their total matches the table's actual row count.
    """

    def __init__(self, rows: DataFrame, conditions: Mapping[Hashable, Column]):
        count_exprs = {
            f"met_{i}": count_if(condition)
            for i, condition in enumerate(conditions.values())
        }
        self._source, self._conditions = rows, conditions
        self._totals = ObservedMetrics(rows, {"rows": F.count("*"), **count_exprs})
        self.rows = self._totals.rows

    def result(self, row_count: int) -> RowCounts:
        """Return the observed counts, or recount if ``row_count`` is zero or does not match. Call after the job."""
        if not row_count or (metrics := self._totals.values())["rows"] != row_count:
            return self.recount()
        return RowCounts(
            row_count,
            None,
            {key: metrics[f"met_{i}"] for i, key in enumerate(self._conditions)},
        )

    def recount(self) -> RowCounts:
        """Compute the counts in a separate scan. Spark loses observed metrics when a job has no rows to shuffle."""
        return tally(self._source, self._conditions)


def tally_with_duplicates(
    rows: DataFrame, conditions: Mapping[Hashable, Column]
) -> RowCounts:
    """Like ``tally``, but also count duplicate rows, comparing all data columns.

    This still takes a single scan. Only a hash and one bit per condition are shuffled for each distinct row.
    """
    bitmasks, flag_checks = {}, []
    for i, condition in enumerate(conditions.values()):
        mask_name, bit = f"_flags_{i // FLAGS_PER_WORD}", 1 << i % FLAGS_PER_WORD
        bitmasks[mask_name] = (
            when(condition, bit).otherwise(0).bitwiseOR(bitmasks.get(mask_name, 0))
        )
        flag_checks.append(col(mask_name).bitwiseAND(bit) != 0)
    deduped_df = deduplicate_with_counts(
        rows, *(mask.alias(mask_name) for mask_name, mask in bitmasks.items())
    )
    return tally(deduped_df, dict(zip(conditions, flag_checks)), COPY_COUNT_COLUMN)


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` for each column's distinct values, including null."""
    counts_df = (
        cells(rows, columns, "string")
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.select(
        look_up_by_column(columns).alias("column_name"), "value", "row_count"
    )


def most_frequent_values(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str | None, int]]:
    """Return each column's most frequent value and its count."""
    if not columns:
        return {}
    top_df = (
        value_counts(rows, columns)
        .groupBy("column_name")
        .agg(max_by("value", "row_count"), F.max("row_count"))
    )
    return {name: (value, count) for name, value, count in top_df.collect()}


def is_dominant(count: Any, total: int) -> Any:
    """Check whether ``count`` (a number or a Column) exceeds 80% of ``total``, using integer arithmetic."""
    return count * 100 > total * DOMINANT_PERCENT


def value_shares(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's row percentage (``share_pct``) and dominance flag (``is_skewed``)."""
    total = rows.count()
    count = col("row_count")
    share_exprs = {
        "share_pct": try_divide(count * 100.0, lit(total)),
        "is_skewed": is_dominant(count, total),
    }
    return value_counts(rows, columns).withColumns(share_exprs)
