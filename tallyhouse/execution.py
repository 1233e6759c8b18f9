"""Spark execution helpers: concurrent actions, scoped caching and observed metrics."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent actions concurrently, so that one job's last tasks overlap with the start of the next job."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ObservedMetrics:
    """Aggregate metrics collected while ``self.rows`` is written, avoiding a second pass over the data.

    There must be no shuffle between ``self.rows`` and the write: only a job's final stage counts a
    retried task exactly once.
    """

    def __init__(self, rows: DataFrame, aggregates: Mapping[str, Column]):
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, *(expr.alias(name) for name, expr in aggregates.items())
        )

    def values(self) -> dict[str, Any]:
        """Return the metrics by name. Call this after the write completes."""
        return self._observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of rows, such as a report. Uses Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
