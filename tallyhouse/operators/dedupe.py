"""Deduplicate rows. Partial aggregation before the shuffle keeps large groups from overloading a task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, min_by, struct, xxhash64

from tallyhouse.functions.columns import LINE_NO, column, data_columns, text_columns
from tallyhouse.functions.text import empty_to_null

COPY_COUNT_COLUMN = "_copies"


def empty_text_as_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null to match CSV semantics."""
    return rows.withColumns(
        {name: empty_to_null(column(name)) for name in text_columns(rows)}
    )


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, keeping the lowest ``line_no`` of each group."""
    deduped_df = rows.groupBy(*map(column, data_columns(rows))).agg(
        F.min(LINE_NO).alias(LINE_NO)
    )
    return deduped_df.select(*map(column, rows.columns))


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of the data columns. Spark's hash skips nulls, so null positions are hashed too."""
    columns = [column(name) for name in data_columns(rows)]
    return xxhash64(lit(seed), *columns, xxhash64(*(col.isNull() for col in columns)))


def deduplicate_with_counts(
    rows: DataFrame, *output_columns: str | Column
) -> DataFrame:
    """Return each distinct row's ``output_columns``, count (``_copies``) and, if present, first ``line_no``.

    A 128-bit hash is shuffled instead of the remaining columns. For a trillion rows, the probability of any
    hash collision is about 1e-15.
    """
    hashed_df = rows.select(
        *(F.col(name) for name in rows.columns if name == LINE_NO),
        row_hash(rows, seed=1).alias("_first_half"),
        row_hash(rows, seed=2).alias("_second_half"),
        *output_columns,
    )
    line_aggs = [F.min(LINE_NO).alias(LINE_NO)] if LINE_NO in rows.columns else []
    deduped_df = hashed_df.groupBy(*map(column, data_columns(hashed_df))).agg(
        count("*").alias(COPY_COUNT_COLUMN), *line_aggs
    )
    return deduped_df.drop("_first_half", "_second_half")


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    non_keys = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*map(column, keys))
    if set(non_keys).isdisjoint(text_columns(rows)):
        # Aggregating fixed-width columns separately allows hash aggregation; structs and strings force a sort.
        deduped_df = grouped.agg(
            *(agg_fn(column(name)).alias(name) for name in non_keys)
        )
    else:
        deduped_df = grouped.agg(
            agg_fn(struct(*map(column, non_keys))).alias("_row")
        ).select(*map(column, keys), "_row.*")
    return deduped_df.select(*map(column, rows.columns))


def keep_first_row_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``line_no`` per key. If ``keys`` is empty, deduplicate on all data columns."""
    if not keys:
        return drop_duplicate_rows(rows)
    return _select_row_per_key(rows, keys, lambda col: min_by(col, LINE_NO))


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` value per key. That column must be unique within each key."""
    return _select_row_per_key(rows, keys, lambda col: max_by(col, column(order)))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str], show: str) -> DataFrame:
    """Return the keys that occur in more than one row.

    The result includes each key's ``row_count``, its number of distinct rows (``version_count``), and the line
    number and ``show`` column of its first row (``kept_line_no``, ``kept_value``).
    """
    versions_df = deduplicate_with_counts(rows, *map(column, [*keys, show]))
    key_stats_df = versions_df.groupBy(*map(column, keys)).agg(
        F.sum(COPY_COUNT_COLUMN).alias("row_count"),
        count("*").alias("version_count"),
        F.min(LINE_NO).alias("kept_line_no"),
        min_by(column(show), LINE_NO).alias("kept_value"),
    )
    return key_stats_df.filter(F.col("row_count") > 1)
