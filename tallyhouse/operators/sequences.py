"""Skew-tolerant window functions: lag, forward fill, running totals and row numbers per key.

A regular window sends all rows of a key through one task. Here, hot keys are range-partitioned into segments
that are windowed separately. Each segment's carry-over from earlier segments is computed from one aggregate row
per segment and broadcast back. All other keys use a regular window, and the rows are shuffled once.

In every function, ``order`` must be unique within a key, and null is treated as a regular key. ``guide`` is
a DataFrame with the same key and order columns that is cheaper to read than ``df``, such as the table before a
join. It is sampled for segment boundaries; if there are any, ``df`` is checkpointed to shared storage so that it
is computed only once. Passing the ``row_count`` of ``guide`` (or of ``df`` without a guide) skips a count pass.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tallyhouse.functions.columns import LINE_NO, column
from tallyhouse.functions.numbers import holds, or_zero
from tallyhouse.operators import hot_keys
from tallyhouse.sources.storage import checkpoint_dataframe

SEGMENT = "_segment"
CARRY_OVER = "_carried"


@dataclass(frozen=True)
class _Cuts:
    """Sorted segment boundaries for hot keys, serialized as JSON to support any column type."""

    is_hot: Column
    position: Column
    position_type: DataType
    places: list[str]

    @classmethod
    def find(
        cls,
        guide: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None,
    ) -> "_Cuts | None":
        """Compute segment boundaries from a sample of ``guide``, or return None if no key needs splitting."""
        column_names = [*keys, *order]
        sample = hot_keys.sample_keys(
            guide.select(*map(column, column_names)),
            however_small=not keys,
            row_count=row_count,
        )
        if sample is None:
            return None
        key_hash = xxhash64(lit(0), *map(column, keys))
        sort_key = struct(
            *(
                column(name).alias(f"_{index}")
                for index, name in enumerate(column_names)
            )
        )
        key_boundaries = F.filter(
            sort_array(collect_list(sort_key)),
            lambda _, index: (index + 1) % hot_keys.SAMPLES_PER_SLICE == 0,
        )
        boundaries_df = sample.groupBy(key_hash.alias("key_hash")).agg(
            explode(key_boundaries).alias("cut")
        )
        sorted_json = transform(
            sort_array(collect_list("cut")), lambda boundary: to_json(boundary)
        )
        hot_hashes, boundaries = boundaries_df.agg(
            collect_set("key_hash"), sorted_json
        ).first()
        return (
            cls(
                key_hash.isin(hot_hashes),
                sort_key,
                boundaries_df.schema["cut"].dataType,
                boundaries,
            )
            if boundaries
            else None
        )

    def with_segment(self, df: DataFrame) -> DataFrame:
        """Add a segment ID to hot-key rows: the number of boundaries at or before the row.

        Uses a binary search with one step per bit of the ID.
        """
        segment = col(SEGMENT)
        df = df.withColumns({"_position": self.position, SEGMENT: when(self.is_hot, 0)})
        for bit in reversed(range(len(self.places).bit_length())):
            midpoints = ",".join(self.places[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = get(
                from_json(lit(f"[{midpoints}]"), ArrayType(self.position_type)), segment
            )
            df = df.withColumn(
                SEGMENT, 2 * segment + holds(midpoint <= col("_position")).cast("int")
            )
        return df.drop("_position")


class _SegmentedMeasure(NamedTuple):
    """A window calculation that is evaluated per segment.

    ``carry`` takes a window over a key's segments and returns each segment's carry-over from their aggregates.
    ``result`` takes a window over a segment's rows and that carry-over, which is null for a key's first segment.
    """

    carry: Callable[[WindowSpec], Column]
    result: Callable[[WindowSpec, Column], Column]


def _apply_segmented_window(
    df: DataFrame,
    measures: Mapping[str, _SegmentedMeasure],
    keys: Sequence[str],
    order: Sequence[str],
    guide: DataFrame | None,
    row_count: int | None = None,
) -> DataFrame:
    key_columns = [column(key) for key in keys]
    order_columns = [column(name) for name in order]
    boundaries = _Cuts.find(df if guide is None else guide, keys, order, row_count)
    if boundaries is None:
        key_window = Window.partitionBy(*key_columns).orderBy(*order_columns)
        return df.withColumns(
            {
                name: measure.result(key_window, lit(None))
                for name, measure in measures.items()
            }
        )

    if guide is not None:
        df = checkpoint_dataframe(df)
    join_key = struct(*key_columns, SEGMENT)
    cross_segment_window = Window.partitionBy(*key_columns).orderBy(SEGMENT)
    segment_window = Window.partitionBy(*key_columns, SEGMENT).orderBy(*order_columns)
    # Safe to broadcast: one row per hot-key segment, and the sample size bounds the number of segments.
    carry_over_df = (
        boundaries.with_segment(df.filter(boundaries.is_hot))
        .groupBy(*key_columns, SEGMENT)
        .agg(
            struct(
                *(
                    measure.carry(cross_segment_window).alias(name)
                    for name, measure in measures.items()
                )
            ).alias(CARRY_OVER)
        )
        .select(join_key.alias("_address"), CARRY_OVER)
    )
    return (
        boundaries.with_segment(df)
        .join(broadcast(carry_over_df), join_key == col("_address"), "left")
        .withColumns(
            {
                name: measure.result(segment_window, col(CARRY_OVER)[name])
                for name, measure in measures.items()
            }
        )
        .drop(SEGMENT, CARRY_OVER, "_address")
    )


def with_lag(
    df: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    guide: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the previous row's ``value`` within each key, or null for the key's first row."""
    last_value = max_by(value, struct(*map(column, order)))

    def compute_lag(window: WindowSpec, carry_over: Column) -> Column:
        return when(row_number().over(window) == 1, carry_over).otherwise(
            lag(value).over(window)
        )

    return _apply_segmented_window(
        df,
        {output_column: _SegmentedMeasure(lag(last_value).over, compute_lag)},
        keys,
        order,
        guide,
        row_count,
    )


def with_forward_fill(
    df: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add a column for each item in ``values`` with the key's last non-null value up to and including the current row."""

    def build_fill_measure(value: Column) -> _SegmentedMeasure:
        segment_last_value = max_by(
            value, when(value.isNotNull(), struct(*map(column, order)))
        )

        def compute_carry_over(window: WindowSpec) -> Column:
            return F.last(segment_last_value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def forward_fill(window: WindowSpec, carry_over: Column) -> Column:
            cumulative_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return coalesce(
                F.last(value, ignorenulls=True).over(cumulative_window), carry_over
            )

        return _SegmentedMeasure(compute_carry_over, forward_fill)

    return _apply_segmented_window(
        df,
        {name: build_fill_measure(value) for name, value in values.items()},
        keys,
        order,
        None,
    )


def _sum_preceding_segments(segment_total: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: F.sum(segment_total).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_total(value: Column) -> _SegmentedMeasure:
    def compute_total(window: WindowSpec, carry_over: Column) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return or_zero(carry_over) + or_zero(F.sum(value).over(cumulative_window))

    return _SegmentedMeasure(_sum_preceding_segments(F.sum(value)), compute_total)


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[str],
    guide: DataFrame | None = None,
) -> DataFrame:
    """Add a per-key running total for each item in ``values``, including the current row. Nulls count as 0."""
    return _apply_segmented_window(
        df,
        {name: _running_total(value) for name, value in values.items()},
        keys,
        order,
        guide,
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order: Sequence[str],
    guide: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or across the whole table if ``keys`` is empty."""

    def compute_row_number(window: WindowSpec, carry_over: Column) -> Column:
        return or_zero(carry_over) + row_number().over(window).cast("bigint")

    return _apply_segmented_window(
        df,
        {
            output_column: _SegmentedMeasure(
                _sum_preceding_segments(count("*")), compute_row_number
            )
        },
        keys,
        order,
        guide,
        row_count,
    )


class LineRange(NamedTuple):
    """A table's row count and its minimum and maximum ``line_no``."""

    rows: int
    first: int | None
    last: int | None


def line_range_aggregate() -> Column:
    """Return an aggregate expression that computes the ``LineRange`` fields as a struct."""
    return struct(
        count("*").alias("rows"),
        F.min(LINE_NO).alias("first"),
        F.max(LINE_NO).alias("last"),
    )


def with_line_rank(
    df: DataFrame, output_column: str, lines: LineRange | None = None
) -> DataFrame:
    """Add 1-based row numbers ordered by the unique ``line_no``. Contiguous line numbers need no shuffle.

    The line range is computed from ``df`` unless ``lines`` is provided.
    """
    row_count, min_line_no, max_line_no = (
        lines or df.agg(line_range_aggregate()).first()[0]
    )
    if row_count and max_line_no - min_line_no + 1 == row_count:
        return df.withColumn(
            output_column, col(LINE_NO).cast("bigint") - min_line_no + 1
        )
    return with_row_number(df, output_column, [], [LINE_NO], row_count=row_count)
