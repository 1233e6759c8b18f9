"""All-pairs comparison within buckets of any size.

Large buckets are hash-partitioned into bands. Each pair of bands, including a band with itself, forms a tile that is
processed by one task. Pairs exist only as matrix cells inside that task and are never materialized as DataFrame rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

MATRIX_CELLS = 1_000_000
# A row's side of a tile: the lower band, the higher band, or both when a band is paired with itself.
LOWER, BOTH, HIGHER = range(3)

SlicePairs = Iterator[tuple[slice, slice]]


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each row once per band in its bucket, adding the ``tile`` and ``side`` for that pair of bands."""
    num_bands = col("bands")
    other_band = col("other_band")
    band = pmod(xxhash64("node"), num_bands)
    side = (
        when(band < other_band, LOWER).when(band > other_band, HIGHER).otherwise(BOTH)
    )
    return (
        members.withColumn("other_band", explode(sequence(lit(0), num_bands - 1)))
        .withColumns(
            {
                "tile": least(band, other_band) * num_bands
                + greatest(band, other_band),
                "side": side.cast("byte"),
            }
        )
        .drop("bands", "other_band")
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.append(True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that every batch ends on a tile boundary."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(batch)[-1]
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _iter_slice_pairs(batch: pa.RecordBatch) -> SlicePairs:
    starts = _tile_starts(batch)
    sides = batch["side"].to_numpy()
    ends = np.append(starts[1:], len(batch))
    heights, widths = (
        np.add.reduceat(sides != other_side, starts, dtype=np.int64)
        for other_side in (HIGHER, LOWER)
    )
    tile_bounds = np.column_stack([starts, starts + heights, ends - widths, ends])
    for left_start, left_end, right_start, right_end in tile_bounds[
        (heights * widths > 0) & (ends - starts > 1)
    ].tolist():
        step = max(1, MATRIX_CELLS // (right_end - right_start))
        for row in range(left_start, left_end, step):
            yield slice(row, min(row + step, left_end)), slice(right_start, right_end)


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch, SlicePairs], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to ``members``, which has ``bucket``, ``bands`` (its band count), ``node`` and any payload.

    ``compare`` receives a batch and pairs of row slices, and must compare each row in the left slice with the later
    rows in the right slice. Across all calls, every pair of rows in a bucket is then compared exactly once.
    Row order is deterministic, so a retried task produces the same output.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(batch, _iter_slice_pairs(batch))

    tiles = _replicate_to_tiles(members).repartition("bucket", "tile")
    return tiles.sortWithinPartitions("bucket", "tile", "side", "node").mapInArrow(
        compare_partition, schema
    )
