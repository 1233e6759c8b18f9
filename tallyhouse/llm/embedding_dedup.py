"""Near-duplicate vector detection with random-hyperplane LSH (Charikar, 2002), verified by exact cosine similarity.

Each hash table buckets a vector by the signs of its random projections, and vectors that share a bucket are compared.
Bucket sizes are computed first using only ids, so embeddings are never shuffled to singleton buckets. Identical
vectors are deduplicated before the search.
"""

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
)

from tallyhouse.llm.arrays import to_padded_matrix
from tallyhouse.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    build_spanning_edges,
)
from tallyhouse.llm.frames import deduplicate_by_key, materialize
from tallyhouse.llm.tiles import SlicePairs, compare_in_tiles
from tallyhouse.operators.joins import salted_join

# Each hash table has at least 2 ** EXTRA_HASH_BITS buckets per vector, so unrelated vectors rarely collide.
EXTRA_HASH_BITS = 4
ROWS_PER_BATCH = 2048


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Rescale each vector by an exact power of two so that squaring cannot overflow. Invalid vectors become zero."""
    matrix = to_padded_matrix(vectors)
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class LshTables:
    """LSH with enough ``bits`` for ``rows`` vectors and enough tables to reach ``recall`` for pairs at the threshold."""

    def __init__(self, rows: int, threshold: float, recall: float, seed: int):
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        self.threshold = threshold
        self.seed = seed
        self.bits = rows.bit_length() + EXTRA_HASH_BITS
        collision_probability = (1 - math.acos(threshold) / math.pi) ** self.bits
        self.tables = math.ceil(
            math.log1p(-recall) / math.log1p(-collision_probability)
        )
        self._drawn = np.zeros((0, self.tables * self.bits))

    def _planes(self, dimensions: int) -> np.ndarray:
        """Return random hyperplanes, sampled one dimension at a time to stay consistent across vector lengths."""
        if len(self._drawn) < dimensions:
            self._drawn = np.random.default_rng(self.seed).standard_normal(
                (dimensions, self.tables * self.bits)
            )
        return self._drawn[:dimensions]

    def _buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table. A bucket id modulo ``tables`` is its table index."""
        sign_bits = (vectors @ self._planes(vectors.shape[1]) > 0).reshape(
            len(vectors), self.tables, self.bits
        )
        return sign_bits @ 2 ** np.arange(self.bits) * self.tables + np.arange(
            self.tables
        )

    def _signed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _rescale_vectors(batch["embedding"])
        buckets = self._buckets(vectors)
        columns = {
            "vec_id": batch["vec_id"],
            "digest": [
                blake2b(vector.tobytes().rstrip(b"\0"), digest_size=16).digest()
                for vector in vectors
            ],
            "buckets": pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), self.tables
            ).cast(pa.list_(pa.int64())),
        }
        return pa.record_batch(columns).filter(vectors.any(axis=1))

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each valid vector's signature: a digest for exact deduplication and its bucket in each table."""
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                yield self._signed(batch.slice(start, ROWS_PER_BATCH))

    def verify(
        self, batch: pa.RecordBatch, slice_pairs: SlicePairs
    ) -> Iterator[pa.RecordBatch]:
        """Yield spanning edges for the verified pairs, then a null-parent row with each matched node's match count."""
        nodes = batch["node"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        vectors = _rescale_vectors(batch["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        table_ids = batch["bucket"].to_numpy() % self.tables
        row_ids = np.arange(len(batch))
        match_counts = np.zeros(len(batch), np.int64)

        def find_matching_pairs() -> Iterator[Edges]:
            cached_slice, cached_buckets = None, None
            for left, right in slice_pairs:
                cosines = (
                    vectors[left]
                    @ vectors[right].T
                    / (norms[left, None] * norms[right])
                )
                is_match = (cosines >= self.threshold) & (
                    row_ids[left, None] < row_ids[right]
                )
                if not is_match.any():
                    continue
                # Count each pair only in the first hash table where it collides.
                if right != cached_slice:
                    cached_slice = right
                    cached_buckets = self._buckets(vectors[right])
                for left_buckets, right_buckets in zip(
                    self._buckets(vectors[left]).T[: table_ids[left.start]],
                    cached_buckets.T,
                ):
                    is_match &= left_buckets[:, None] != right_buckets
                match_counts[left] += is_match @ copy_counts[right]
                match_counts[right] += copy_counts[left] @ is_match
                left_indices, right_indices = is_match.nonzero()
                yield nodes[left][left_indices], nodes[right][right_indices]

        for edges in build_spanning_edges(find_matching_pairs()):
            yield edges.append_column("partners", pa.repeat(0, len(edges)))
        counts_batch = pa.record_batch(
            {
                "node": nodes,
                "parent": pa.nulls(len(nodes), pa.int64()),
                "partners": match_counts,
            }
        )
        yield counts_batch.filter(match_counts > 0)


def _assign_lsh_buckets(
    distinct_df: DataFrame, vectors_df: DataFrame, tile_size: int
) -> DataFrame:
    """Return one row per distinct vector and bucket, excluding singleton buckets."""
    exploded_df = distinct_df.select(
        "node", "copies", explode("buckets").alias("bucket")
    )
    shared_buckets_df = exploded_df.groupBy("bucket").count().filter(col("count") > 1)
    shared_buckets_df = shared_buckets_df.select(
        "bucket", ceil(col("count") / tile_size).alias("bands")
    )
    assignments_df = (
        salted_join(
            exploded_df,
            materialize(shared_buckets_df, "shared-buckets"),
            ["bucket"],
            "node",
        )
        .groupBy("node")
        .agg(collect_list(struct("copies", "bucket", "bands")).alias("visits"))
    )
    return assignments_df.join(vectors_df.toDF("node", "embedding"), "node").select(
        "node", "embedding", inline("visits")
    )


def embedding_near_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    seed: int = 0,
    tile_size: int = 4096,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows that are connected by cosine similarity of at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of other vectors matched directly), ``component_id``
    (the smallest id in the cluster) and ``kept`` (whether ``vec_id`` equals ``component_id``). Pairs below the
    threshold never match. Regardless of input size, a pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and exact duplicates always. Buckets with more than
    ``tile_size`` vectors are split across tasks.

    Vectors that are null, empty, all zero, or contain a null or non-finite element never match. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest vector.
    """
    vectors_df = deduplicate_by_key(vectors_df, "vec_id", "embedding")
    lsh = LshTables(vectors_df.count(), threshold, recall, seed)
    signatures_df = vectors_df.mapInArrow(
        lsh.sign, "vec_id bigint, digest binary, buckets array<bigint>"
    )
    signatures_df = materialize(signatures_df, "signatures")
    distinct_df = signatures_df.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        min_by("buckets", "vec_id").alias("buckets"),
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")

    candidates_df = _assign_lsh_buckets(distinct_df, vectors_df, tile_size)
    verified_df = materialize(
        compare_in_tiles(candidates_df, lsh.verify, f"{EDGE_SCHEMA}, partners bigint"),
        "verified-links",
    )
    digest_components_df = (
        distinct_df.join(
            verified_df.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(connected_components(verified_df), "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    vector_components_df = salted_join(
        signatures_df.drop("buckets"), digest_components_df, ["digest"], "vec_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return vectors_df.join(vector_components_df, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )
