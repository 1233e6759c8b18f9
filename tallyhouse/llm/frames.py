"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from tallyhouse.operators.joins import Lookup
from tallyhouse.sources.storage import new_run_folder
from tallyhouse.sources.tables import table_path


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the integer ``key`` and the given columns, with one row per key.

    Rows with a null key are dropped. For duplicate keys, the maximum row by ``columns`` is kept, with nulls sorting
    lowest. Only the key column and rows with duplicate keys are shuffled, unless there are too many duplicate keys
    to broadcast.
    """

    def max_row_per_key(candidates_df: DataFrame) -> DataFrame:
        return (
            candidates_df.groupBy(key)
            .agg(F.max(struct(*columns)).alias("chosen"))
            .select(key, "chosen.*")
        )

    df = df.select(col(key).cast("bigint").alias(key), *columns).filter(
        col(key).isNotNull()
    )
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = Lookup.measured(materialize(duplicate_keys, "repeated-keys"))
    if not duplicate_keys.is_small:
        return max_row_per_key(df)
    broadcast_keys = broadcast(duplicate_keys.rows)
    deduplicated_df = materialize(
        max_row_per_key(df.join(broadcast_keys, key, "left_semi")), "settled-rows"
    )
    return df.join(broadcast_keys, key, "left_anti").unionByName(deduplicated_df)


def utf8_text() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")
