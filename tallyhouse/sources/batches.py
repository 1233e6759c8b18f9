"""Parquet datasets with idempotent batch appends and upserts.

Batches are numbered consecutively from 0 and processed in order by a single writer. A batch is committed once its
commit file, which is written last, exists. An interrupted writer simply retries the batch. Writers never list or read
anything that grows with the number of previous batches.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.execution import ObservedMetrics, cached, create_small_dataframe
from tallyhouse.sources.storage import Report, exists, find_document, write_document

BATCH = "batch"
PART = "part"
COMMIT_FILE = "_receipt.json"


def read_partitions(
    spark: SparkSession, schema: str, base: str, names: Sequence[str]
) -> DataFrame:
    """Read the named partitions of a Parquet dataset without listing the others."""
    if not names:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base)
        .parquet(*(f"{base}/{name}" for name in names))
    )


class CommitLog:
    """Track committed batches with a small commit file in each ``batch=n`` directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, batch_no: int) -> str:
        return f"{self.folder}/{BATCH}={batch_no}"

    def receipt(self, batch_no: int) -> Report | None:
        return find_document(self.spark, f"{self._path(batch_no)}/{COMMIT_FILE}")

    def sign(self, batch_no: int, **metadata: object) -> Report:
        commit = {BATCH: batch_no, **metadata}
        write_document(self.spark, f"{self._path(batch_no)}/{COMMIT_FILE}", commit)
        return commit

    def finished(self) -> range:
        """Return the committed batch numbers, found by exponential search."""
        upper_bound = 1
        while self.receipt(upper_bound - 1):
            upper_bound *= 2
        return range(
            bisect_left(
                range(upper_bound - 1),
                True,
                upper_bound // 2,
                key=lambda n: self.receipt(n) is None,
            )
        )


class BatchLog(CommitLog):
    """An append-only log of batches that share the given ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self.schema = schema

    def append(self, batch_no: int, rows: DataFrame, **totals: Column) -> Report:
        """Write a batch unless already committed. Return its commit metadata, including the ``totals`` aggregates."""
        if commit := self.receipt(batch_no):
            return commit
        observed = ObservedMetrics(rows, {"rows": count("*"), **totals})
        observed.rows.write.parquet(self._path(batch_no), mode="overwrite")
        return self.sign(batch_no, **observed.values())

    def read_batches(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        partitions = [f"{BATCH}={batch_no}" for batch_no in numbers]
        return read_partitions(
            self.spark, f"{self.schema}, {BATCH} bigint", self.folder, partitions
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.finished()).drop(BATCH)


class KeyedTable:
    """A partitioned Parquet table with one row per key and upsert support, stored in the ``rows`` subdirectory.

    ``part`` derives a row's partition, a bounded integer, from its key; keys that are updated together should share
    a partition. ``merge`` reduces each key's rows to a single row, where newer rows have a higher ``batch``.
    An upsert reads and overwrites only the affected partitions. It stages them first, so an interrupted upsert can
    resume without merging anything twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        part: Column,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.schema = schema
        self.part = part.cast("int")
        self.merge = merge
        self._rows = f"{folder}/rows"
        self._staging = f"{folder}/staging"
        self._stored_schema = f"{schema}, {PART} int"
        self._staged = CommitLog(spark, f"{folder}/staged")
        self._applied = CommitLog(spark, f"{folder}/applied")

    def next_batch_no(self) -> int:
        """Return the batch number for the next upsert, starting at 0."""
        return len(self._staged.finished())

    def _merged_parts(self, updates_df: DataFrame) -> DataFrame:
        affected_partitions = (
            f"{PART}={part}"
            for (part,) in updates_df.select(self.part).distinct().collect()
        )
        existing_partitions = [
            name
            for name in affected_partitions
            if exists(self.spark, f"{self._rows}/{name}")
        ]
        existing_df = read_partitions(
            self.spark, self._stored_schema, self._rows, existing_partitions
        ).drop(PART)
        combined_df = existing_df.withColumn(BATCH, lit(0)).unionByName(
            updates_df.withColumn(BATCH, lit(1))
        )
        return self.merge(combined_df).drop(BATCH)

    def _replace_parts(self, rows: DataFrame) -> None:
        writer = (
            rows.withColumn(PART, self.part)
            .hint("rebalance", PART)
            .write.partitionBy(PART)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._rows, mode="overwrite"
        )

    def _apply_if_pending(self, batch_no: int) -> None:
        if batch_no > 0 and not self._applied.receipt(batch_no):
            self._replace_parts(
                self.spark.read.schema(self.schema).parquet(self._staging)
            )
            self._applied.sign(batch_no)

    def upsert(self, batch_no: int, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key. Idempotent for a given batch number."""
        if not self._staged.receipt(batch_no):
            self._apply_if_pending(batch_no - 1)
            if batch_no == 0:
                # The initial load has nothing to merge with, so it is safe to retry without staging.
                self._replace_parts(updates_df)
            else:
                with cached(updates_df):
                    self._merged_parts(updates_df).write.parquet(
                        self._staging, mode="overwrite"
                    )
            self._staged.sign(batch_no)
        self._apply_if_pending(batch_no)

    def read(self) -> DataFrame:
        """Read the current row for each key with a plain table scan."""
        if not exists(self.spark, self._rows):
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self._stored_schema).parquet(self._rows).drop(PART)
        )
