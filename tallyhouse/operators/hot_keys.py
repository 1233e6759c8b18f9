"""Detect hot keys: skewed keys with too many rows for a single task.

As in Spark's range partitioning, a bounded sample determines only how rows are distributed across tasks.
Every row is still processed, and results do not depend on the sample.
"""

from pyspark.sql import DataFrame

# Tables up to this size fit in one task regardless of skew, so they are not sampled by default.
SMALL_TABLE_ROWS = 100_000
MIN_SLICE_ROWS = 1_000
# Slices are hash-partitioned across tasks, so each task needs many of them to balance the load.
SLICES_PER_TASK = 16
# Limits the sample size, and therefore the hot key data that is collected or broadcast.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32


def sample_keys(
    keys: DataFrame, however_small: bool = False, row_count: int | None = None
) -> DataFrame | None:
    """Sample keys so that ``SAMPLES_PER_SLICE`` rows represent one slice, a fraction of the average task's rows.

    A key with more sampled rows than that is hot. Returns None if the table is empty or, unless
    ``however_small`` is set, too small to have hot keys. Pass ``row_count`` to avoid counting the rows.
    """
    total_rows = keys.count() if row_count is None else row_count
    if total_rows == 0 or (total_rows <= SMALL_TABLE_ROWS and not however_small):
        return None
    spark = keys.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_slices = min(
        MAX_SLICES, SLICES_PER_TASK * num_tasks, total_rows / MIN_SLICE_ROWS
    )
    return keys.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / total_rows), seed=0)
