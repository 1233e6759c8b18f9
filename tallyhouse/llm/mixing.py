"""Interleave sources in proportion to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks, and the mix is a sequence of slots holding one block each. Block ``j``
of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot
is assigned to the released block with the earliest deadline. After any ``t`` slots, each source's block count
therefore differs from ``w * t`` by less than one.

The schedule repeats with a period that depends only on the weights. Tasks compute slot ranges of one period in
parallel, and blocks are joined to the resulting schedule table to get their slots.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_mod,
    xxhash64,
)

from tallyhouse.execution import create_small_dataframe
from tallyhouse.llm.frames import deduplicate_by_key, materialize
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.sequences import with_row_number

BLOCK_ROWS = 8
# Weight mappings that need a longer period are rounded to multiples of 1 / MAX_PERIOD. Quotas are never rounded.
MAX_PERIOD = 100_000
# Number of slots a task holds in memory at once.
BATCH_SLOTS = 65_536
# Hash ranges per shuffle partition when ranking a source, so that no single task processes an entire source.
PARTS_PER_TASK = 8
QUOTA_SCHEMA = "source string, quota bigint"
SCHEDULE_SCHEMA = (
    "lane bigint, turn bigint, release bigint, deadline bigint, slot bigint"
)


class ScheduledBlock(NamedTuple):
    """A schedule entry in one period. ``lane`` is the source index and ``turn`` is the block index in that source."""

    lane: int
    turn: int
    release: int
    deadline: int
    slot: int


def _min_backlog(
    shares: np.ndarray, source_counts: np.ndarray, period: int, start: int, stop: int
) -> int:
    """Return the minimum backlog of released blocks after any slot in the range, given the source count per share."""
    # Use Python integers because multiplying by a slot number can overflow 64 bits.
    exact_shares = shares.astype(object)
    released_at_start, released_at_stop = (
        (-(-exact_shares * slot // period)).astype(np.int64) for slot in (start, stop)
    )
    offsets = (-exact_shares * start % period).astype(np.int64)
    new_counts = released_at_stop - released_at_start
    block_indices = np.arange(new_counts.sum()) - (
        new_counts.cumsum() - new_counts
    ).repeat(new_counts)
    releases = (offsets.repeat(new_counts) + block_indices * period) // shares.repeat(
        new_counts
    )
    arrivals = np.bincount(releases, source_counts.repeat(new_counts), stop - start)
    return int(
        released_at_start @ source_counts - start + (arrivals - 1).cumsum().min()
    )


def _count_blocks_before(shares: Sequence[int], slot: int) -> list[int]:
    """Count each source's blocks scheduled before ``slot`` without building the schedule.

    Every block due by then has been scheduled, and each source has at most one more that is released but not yet due.
    Those blocks get a slot only when no due block is pending, that is, when they would otherwise exceed the backlog.
    """
    period = sum(shares) or 1
    counts = [share * slot // period for share in shares]
    not_due = defaultdict(list)
    for lane, share in enumerate(shares):
        if share * slot % period:
            not_due[counts[lane] * period // share].append(
                (-(-(counts[lane] + 1) * period // share), lane)
            )
    distinct_shares, source_counts = np.unique(shares, return_counts=True)
    ready_heap = []
    for release, next_release in pairwise([*sorted(not_due), slot]):
        for block in not_due.pop(release):
            heapq.heappush(ready_heap, block)
        spans = pairwise([*range(release, next_release, BATCH_SLOTS), next_release])
        backlog = min(
            _min_backlog(distinct_shares, source_counts, period, *span)
            for span in spans
        )
        while len(ready_heap) > backlog:
            counts[heapq.heappop(ready_heap)[1]] += 1
    return counts


def schedule_pfair_period(
    shares: Sequence[int], start: int = 0
) -> Iterator[ScheduledBlock]:
    """Schedule one period from slot ``start``. Source ``i`` gets ``shares[i]`` slots; ties go to the lower index."""
    period = sum(shares)
    counts = _count_blocks_before(shares, start)
    release_heap = sorted(
        (counts[lane] * period // share, lane, counts[lane])
        for lane, share in enumerate(shares)
        if share
    )
    ready_heap = []
    for slot in range(start, period):
        while release_heap and release_heap[0][0] <= slot:
            release, lane, turn = heapq.heappop(release_heap)
            heapq.heappush(
                ready_heap,
                (-(-(turn + 1) * period // shares[lane]), lane, turn, release),
            )
        deadline, lane, turn, release = heapq.heappop(ready_heap)
        heapq.heappush(
            release_heap, ((turn + 1) * period // shares[lane], lane, turn + 1)
        )
        yield ScheduledBlock(lane, turn, release, deadline, slot)


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers proportional to ``weights``, approximated if their sum exceeds ``MAX_PERIOD``."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    period = min(
        MAX_PERIOD,
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
    )
    return [
        max(1, round(weight / total * period)) if weight else 0
        for weight in exact_weights
    ]


def _rank_by_hash(df: DataFrame, seed: int) -> DataFrame:
    """Add a zero-based ``rank`` within each ``lane``, ordered by a seeded hash. Hash ranges are ranked in parallel."""
    num_ranges = PARTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = xxhash64(lit(seed), "doc_id")
    df = df.withColumn("part", shiftright(sort_key, 64 - num_ranges.bit_length()))
    running_count = F.sum("count").over(Window.partitionBy("lane").orderBy("part"))
    offsets = (
        df.groupBy("lane", "part")
        .count()
        .select("lane", "part", (running_count - col("count")).alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("lane", "part").orderBy(sort_key, "doc_id")
    )
    # Force a sort-merge join: if the rows were broadcast, they would inherit the offsets' one task per lane.
    return df.join(offsets.hint("merge"), ["lane", "part"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _assign_lanes(quotas: DataFrame) -> DataFrame:
    """Return each source's ``share`` and zero-based index (``lane``) by name. The null source is always added last."""
    quotas = quotas.select("source", "quota").union(
        create_small_dataframe(quotas.sparkSession, [(None, 0)], QUOTA_SCHEMA)
    )
    shares = (
        quotas.groupBy("source")
        .agg(F.sum("quota").alias("share"))
        .withColumn("is_last", isnull("source"))
    )
    lanes = with_row_number(shares, "number", [], ["is_last", "source"])
    return materialize(
        lanes.select("source", "share", (col("number") - 1).alias("lane")), "mix-lanes"
    )


def _build_schedule(lanes: DataFrame, period: int) -> DataFrame:
    """Build the schedule table for one period. Each task receives all shares and schedules one range of slots."""
    num_tasks = min(
        int(lanes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        period // BATCH_SLOTS + 1,
    )
    span_size = -(-period // num_tasks)

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            for blocks in batched(
                islice(
                    schedule_pfair_period(task["shares"], task["id"] * span_size),
                    span_size,
                ),
                BATCH_SLOTS,
            ):
                yield pa.record_batch(
                    [pa.array(values, pa.int64()) for values in zip(*blocks)],
                    list(ScheduledBlock._fields),
                )

    shares = lanes.agg(
        sort_array(collect_list(struct("lane", "share")))["share"].alias("shares")
    )
    spans = lanes.sparkSession.range(num_tasks, numPartitions=num_tasks).crossJoin(
        broadcast(shares)
    )
    return materialize(
        spans.mapInArrow(schedule_partition, SCHEDULE_SCHEMA), "mix-turns"
    )


def _assign_slots(blocks: DataFrame, schedule: Lookup, period: int) -> DataFrame:
    """Add ``release``, ``deadline`` and ``slot`` to rows with ``lane``, ``share`` and ``block``."""
    period_start = expr("block div nullif(share, 0)") * period
    blocks = schedule.attach(
        blocks.withColumn("turn", try_mod("block", "share")), ["lane", "turn"], "block"
    )
    return blocks.withColumns(
        {name: period_start + col(name) for name in ("release", "deadline", "slot")}
    )


def _first_empty_slot(
    df: DataFrame, lanes: DataFrame, schedule: Lookup, period: int, block_rows: int
) -> int:
    block_counts = df.groupBy("lane").agg(ceil(count("*") / block_rows).alias("block"))
    block_counts = lanes.join(block_counts, "lane", "left").fillna({"block": 0})
    return (
        _assign_slots(block_counts, schedule, period).agg(F.min("slot")).first()[0] or 0
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    slots: int | None = None,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a weighted mix of sources. ``weights`` need not sum to 1.

    The weight for ``None`` is shared by the null source and all unlisted sources, and defaults to 0. The mix is
    ``slots`` blocks long. By default it ends at the first slot whose source is exhausted; in a longer mix such slots
    stay empty because documents are never reused. Weights in a mapping have a precision of ``1 / MAX_PERIOD``.

    ``weights`` may also be a DataFrame of ``source`` and ``quota`` (an integer block count). Quotas are exact at any
    size, and the mix length then defaults to their sum, so each source contributes only its quota.

    Returns one row per document: ``doc_id``, ``source``, its normalized ``weight``, the ``block`` index within the
    source, the position within the block (``place``), the block's ``release``, ``deadline`` and ``slot``, and
    ``selected`` (whether that slot is in the mix). Zero-weight sources have null schedule columns and are not selected.

    Deadline ties are broken by ascending source name. Document text is ignored. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the maximum source.
    """
    has_quotas = isinstance(weights, DataFrame)
    if not has_quotas:
        weights = create_small_dataframe(
            documents.sparkSession,
            zip(weights, to_integer_shares(list(weights.values()))),
            QUOTA_SCHEMA,
        )
    lanes = _assign_lanes(weights)
    period, min_share, fallback = lanes.agg(
        F.sum("share"), F.min("share"), F.max(struct("lane", "share"))
    ).first()
    if min_share < 0:
        raise ValueError("Quotas must not be negative")
    schedule = Lookup.measured(_build_schedule(lanes, period))

    doc_lanes = Lookup.measured(lanes).attach(
        deduplicate_by_key(documents, "doc_id", "source"), ["source"], "doc_id"
    )
    doc_lanes = doc_lanes.fillna({"lane": fallback.lane, "share": fallback.share})
    if slots is None:
        slots = (
            period
            if has_quotas
            else _first_empty_slot(doc_lanes, lanes, schedule, period, block_rows)
        )
    blocks = _rank_by_hash(doc_lanes, seed).withColumn(
        "block", expr(f"rank div {block_rows:d}")
    )
    return _assign_slots(blocks, schedule, period).select(
        "doc_id",
        "source",
        (col("share") / max(1, period)).alias("weight"),
        "block",
        (col("rank") % block_rows).cast("int").alias("place"),
        "release",
        "deadline",
        "slot",
        coalesce(col("slot") < slots, lit(False)).alias("selected"),
    )


def compute_damped_quotas(
    documents: DataFrame, exponent: float = 0.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute a block ``quota`` per ``source`` that downsamples large sources and never exceeds a source's size.

    A source at or below the mean size contributes all its documents; one ``x`` times the mean contributes
    ``x ** exponent`` times the mean. Every source gets its own quota regardless of size, including the null source.
    """
    sizes = materialize(
        deduplicate_by_key(documents, "doc_id", "source").groupBy("source").count(),
        "source-sizes",
    )
    size = col("count")
    mean_size = sizes.agg(avg("count")).first()[0] or 1.0
    damped_size = least(size, mean_size * (size / mean_size) ** exponent)
    return sizes.select("source", ceil(damped_size / block_rows).alias("quota"))
