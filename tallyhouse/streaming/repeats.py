"""Deduplication of topic messages, regardless of how late they are redelivered.

Duplicates can arrive at any time, which rules out a watermark, and ``dropDuplicates`` state would grow without
bound. Instead, seen message numbers are stored in a range-partitioned index. A message above its topic partition's
high-water mark is new. Only the ranges of the remaining messages are read, so lookup cost scales with batch size.
"""

import math
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import StructType

from tallyhouse.execution import run_concurrently
from tallyhouse.sources.batches import BATCH, BatchLog, CommitLog, read_partitions
from tallyhouse.sources.storage import Report, exists
from tallyhouse.streaming.files import run_stream

MESSAGE_NO = "message_no"
TOPIC_PARTITION = "topic_partition"
# Each index partition covers 2 ** RANGE_BITS message numbers.
RANGE_BITS = 16
SEEN_SCHEMA = (
    f"{TOPIC_PARTITION} int, {MESSAGE_NO} bigint, {BATCH} bigint, range bigint"
)


def get_dedup_keys(messages: DataFrame) -> list[str]:
    """Return the deduplication key columns: the topic partition, if present, and the message number."""
    return [name for name in (TOPIC_PARTITION, MESSAGE_NO) if name in messages.columns]


class MessageBatch:
    """A micro-batch of ``messages`` and the previously ``seen`` keys to deduplicate it against."""

    def __init__(self, folder: str, messages: DataFrame, batch_id: int):
        spark = messages.sparkSession
        self.messages = messages
        self.number = batch_id
        self._receipts = CommitLog(spark, f"{folder}/seen")
        self._ranges = f"{folder}/seen/numbers"
        partition = (
            col(TOPIC_PARTITION) if TOPIC_PARTITION in messages.columns else lit(0)
        )
        self._numbers = messages.select(
            partition.cast("int").alias(TOPIC_PARTITION),
            MESSAGE_NO,
            lit(batch_id).cast("bigint").alias(BATCH),
            shiftright(MESSAGE_NO, RANGE_BITS).alias("range"),
        )
        self._highest = (
            dict(self._receipts.receipt(batch_id - 1)["highest"]) if batch_id else {}
        )
        self.seen = read_partitions(
            spark, SEEN_SCHEMA, self._ranges, self._late_ranges()
        ).filter(col(BATCH) < batch_id)

    @cached_property
    def _spans(self) -> list[Row]:
        """The batch's minimum and maximum message number per topic partition and range."""
        return (
            self._numbers.groupBy(TOPIC_PARTITION, "range")
            .agg(F.min(MESSAGE_NO), F.max(MESSAGE_NO))
            .collect()
        )

    def _late_ranges(self) -> list[str]:
        bounds = self._spans if self._highest else ()
        late_ranges = {
            f"range={range_id}"
            for partition, range_id, min_no, _ in bounds
            if min_no <= self._highest.get(partition, -math.inf)
        }
        return [
            name
            for name in late_ranges
            if exists(self.messages.sparkSession, f"{self._ranges}/{name}")
        ]

    def file_numbers(self) -> None:
        """Index the batch's message numbers and commit each partition's high-water mark. Duplicates are harmless."""
        if self._receipts.receipt(self.number):
            return
        self._numbers.hint("rebalance", "range").write.parquet(
            self._ranges, "append", partitionBy="range"
        )
        partition_maxima = [
            *self._highest.items(),
            *((partition, max_no) for partition, _, _, max_no in self._spans),
        ]
        self._receipts.sign(
            self.number, highest=list(dict(sorted(partition_maxima)).items())
        )

    def first_deliveries(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` and drop previously seen messages. Each row must derive from a single message."""
        return rows.distinct().join(
            self.seen, get_dedup_keys(self.messages), "left_anti"
        )

    def log(self, target: BatchLog, rows: DataFrame, **totals: Column) -> Report:
        """Append deduplicated ``rows`` with the log's columns plus the dedup keys, and return the commit metadata."""
        columns = dict.fromkeys(
            [*get_dedup_keys(self.messages), *StructType.fromDDL(target.schema).names]
        )
        return target.append(
            self.number, self.first_deliveries(rows.select(*columns)), **totals
        )


def run_message_stream(
    messages: DataFrame,
    folder: str,
    every: str | None,
    handler: Callable[[MessageBatch], None],
) -> None:
    """Run ``handler`` on each micro-batch, storing the checkpoint and deduplication index under ``folder``."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        batch = MessageBatch(folder, rows, batch_id)
        run_concurrently(rows.sparkSession, partial(handler, batch), batch.file_numbers)

    run_stream(messages.writeStream.foreachBatch(process_batch), folder, every)
