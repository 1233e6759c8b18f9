"""Join a large, potentially skewed fact table to a lookup table with one row per key."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.functions.columns import column, text_columns
from tallyhouse.operators import hot_keys

BROADCAST_BYTES = 32 * 2**20
BYTES_PER_CELL = 16


def _estimate_salt_counts(keys: DataFrame) -> list[tuple[int, int]]:
    sample_df = hot_keys.sample_keys(keys)
    if sample_df is None:
        return []
    salt_count = ceil(count("*") / hot_keys.SAMPLES_PER_SLICE).alias("slices")
    return (
        sample_df.groupBy(xxhash64(*map(column, keys.columns)))
        .agg(salt_count)
        .filter(col("slices") > 1)
        .collect()
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    keep_unmatched: bool = False,
    guide: DataFrame | None = None,
) -> DataFrame:
    """Inner join on ``keys`` (left join if ``keep_unmatched``), salting hot keys to avoid skew.

    Fact rows with a hot key are salted by the hash of their ``spread_by`` column, and the matching lookup row
    is replicated once per salt value. Other keys are not split. Unlike AQE skew join handling, this also works
    when an aggregation or window shares the join's stage. ``guide`` is an optional, cheaper DataFrame with the
    same key columns as ``fact_df``, used to detect hot keys. Join key types must match on both sides.
    """
    how = "left" if keep_unmatched else "inner"
    key_columns = [column(key) for key in keys]
    if fact_df.select(*key_columns).dtypes != lookup_df.select(*key_columns).dtypes:
        raise TypeError(
            f"The join keys {list(keys)} have different types on the two sides"
        )
    salt_counts = _estimate_salt_counts(
        (fact_df if guide is None else guide).select(*key_columns)
    )
    if not salt_counts:
        return fact_df.join(lookup_df, list(keys), how)

    hot_keys_expr = lit(
        json.dumps(
            [
                {"_key_hash": key_hash, "_slices": salt_count}
                for key_hash, salt_count in salt_counts
            ]
        )
    )
    hot_keys_expr = inline(
        from_json(hot_keys_expr, "array<struct<_key_hash: bigint, _slices: bigint>>")
    )
    hot_keys_df = broadcast(
        fact_df.sparkSession.range(1, numPartitions=1).select(hot_keys_expr)
    )
    is_hot_key = xxhash64(*key_columns) == col("_key_hash")
    salt_count = coalesce("_slices", lit(1))
    salted_fact_df = fact_df.join(hot_keys_df, is_hot_key, "left").select(
        *map(column, fact_df.columns),
        pmod(xxhash64(column(spread_by)), salt_count).alias("_salt"),
    )
    replicated_lookup_df = lookup_df.join(hot_keys_df, is_hot_key, "left").select(
        *map(column, lookup_df.columns),
        explode(sequence(lit(0), salt_count - 1)).alias("_salt"),
    )
    return salted_fact_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key. ``is_small`` indicates whether it can be broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def measured(cls, rows: DataFrame) -> "Lookup":
        """Build a lookup from a table with a flat schema, estimating its size once for reuse across joins."""
        text_bytes = octet_length(concat_ws("", *map(column, text_columns(rows))))
        estimated_bytes = rows.agg(
            F.sum(text_bytes + BYTES_PER_CELL * len(rows.columns))
        ).first()[0]
        return cls(rows, (estimated_bytes or 0) <= BROADCAST_BYTES)

    def attach(
        self, fact_df: DataFrame, keys: Sequence[str], spread_by: str
    ) -> DataFrame:
        """Left join ``fact_df`` to the lookup, using a broadcast join for small lookups and a salted join otherwise."""
        if self.is_small:
            return fact_df.join(broadcast(self.rows), list(keys), "left")
        return salted_join(fact_df, self.rows, keys, spread_by, keep_unmatched=True)
