"""Exact top-k inner-product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, and each task searches one (shard, block) pair.
A shard stores each dimension as a sorted list. A query scans the lists in lockstep, each from its highest-scoring
end, tightening a lower and an upper bound on every candidate's score. The scan stops once no candidate outside the
current top k has an upper bound that reaches the k-th best lower bound. Exact scores are then computed for the top k
only, and the per-shard results are merged.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallyhouse.llm.arrays import to_padded_matrix
from tallyhouse.llm.frames import deduplicate_by_key

# Fractions of the list length at which the stopping condition is checked. Searches tend to stop early or late.
SCAN_DEPTH_FRACTIONS = (0, 1 / 64, 1 / 8, 1 / 2, 7 / 8, 63 / 64, 1)
BOUNDS_PER_BATCH = 1_000_000
SCORE_RANGE = (-(2**63), 2**63 - 1)
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def find_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each query's top ``k`` vectors and its scan depth. Ties go to the lower index."""
    num_vectors = len(vectors)
    # A negative query component scans its list in ascending order, i.e. the negated list in descending order.
    signed_values = np.hstack([vectors, -vectors])
    sorted_indices = np.argsort(-signed_values, axis=0)
    sorted_values = np.take_along_axis(signed_values, sorted_indices, axis=0)
    # Scale the scores to leave room for a row-index tiebreaker, so that no two bounds are equal.
    weights = num_vectors * np.maximum(np.hstack([queries, -queries]), 0)
    tiebreaker = np.arange(num_vectors)[::-1]

    top_indices = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    min_values = np.tile(sorted_values[-1], (num_vectors, 1))
    for start, depth in pairwise(
        sorted({math.ceil(fraction * num_vectors) for fraction in SCAN_DEPTH_FRACTIONS})
    ):
        active_queries = np.flatnonzero(depths == 0)
        if not len(active_queries):
            break
        np.put_along_axis(
            min_values, sorted_indices[start:depth], sorted_values[start:depth], axis=0
        )
        max_values = np.maximum(min_values, sorted_values[depth - 1])
        for batch in np.array_split(
            active_queries,
            math.ceil(len(active_queries) * num_vectors / BOUNDS_PER_BATCH),
        ):
            lower = weights[batch] @ min_values.T + tiebreaker
            upper = weights[batch] @ max_values.T + tiebreaker
            top_indices[batch] = np.argpartition(lower, num_vectors - k, axis=1)[
                :, num_vectors - k :
            ]
            kth_lower_bound = np.take_along_axis(lower, top_indices[batch, :1], axis=1)
            depths[batch[(upper >= kth_lower_bound).sum(axis=1) == k]] = depth
    return top_indices, depths


def _quantize(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Return ``floor(scale * x)`` in the fastest dtype that represents all ``find_top_k`` bounds exactly."""
    with np.errstate(over="ignore"):
        quantized = np.nan_to_num(np.floor(scale * to_padded_matrix(vectors)))
    largest_bound = (int(np.abs(quantized).max()) ** 2 + 1) * quantized.size
    if largest_bound < 2**53:
        return quantized
    return (
        quantized.astype(np.int64)
        if largest_bound < 2**63
        else np.frompyfunc(int, 1, 1)(quantized)
    )


def _search_shard(table: pa.Table, k: int, scale: int) -> pa.Table:
    table = table.sort_by("vec_id")
    is_query = table["is_query"].to_numpy()
    ids = table["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return MATCH_SCHEMA.empty_table()
    quantized = _quantize(table["embedding"], scale)
    queries = quantized[is_query]
    vectors = quantized[~is_query]
    top_indices, _ = find_top_k(queries, vectors, min(k, len(vectors)))
    scores = np.column_stack(
        [(queries * vectors[indices]).sum(axis=1) for indices in top_indices.T]
    )
    scores = scores.clip(*SCORE_RANGE).astype(np.int64)
    query_ids = np.repeat(ids[is_query], top_indices.shape[1])
    return pa.table(
        [query_ids, ids[~is_query][top_indices].ravel(), scores.ravel()],
        schema=MATCH_SCHEMA,
    )


def _replicate_to_shards(
    df: DataFrame, hash_col: str, num_buckets: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash each valid vector into a ``hash_col`` bucket and replicate it for every ``replica_col`` value."""
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return df.filter(is_finite).select(
        "vec_id",
        "embedding",
        pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(hash_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to ``floor(scale * x)``,
    and the score is the integer inner product. Ties go to the smaller id, and a candidate with the query's own id is
    excluded. ``shard_rows`` and ``block_rows`` control task size and do not affect the result.

    Vectors that are null or contain a null or non-finite component are skipped. Shorter or empty vectors are
    zero-padded. Scores are clipped to the int64 range. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the greatest vector.
    """
    queries, candidates = (
        deduplicate_by_key(df, "vec_id", "embedding") for df in (queries, candidates)
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    query_df = _replicate_to_shards(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", lit(True))
    candidate_df = _replicate_to_shards(
        candidates, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", lit(False))

    def search(table: pa.Table) -> pa.Table:
        # Fetch one extra match, since the results may include the query itself.
        return _search_shard(table, k + 1, scale)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        query_df.unionByName(candidate_df)
        .groupBy("shard", "block")
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .filter(col("query_id") != col("vec_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
