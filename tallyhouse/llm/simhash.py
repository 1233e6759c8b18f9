"""SimHash near-duplicate detection using a grid range join on the bit counts of fingerprint segments.

Each fingerprint is split into segments, whose bit counts form the coordinates of a point. Flipping one bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on their fingerprints' Hamming
distance. Points that share a cell in any of several grids are filtered by that bound, and the remaining candidate
pairs are verified on the full fingerprints.

Coordinates are unary-encoded, with one bit per boundary between adjacent values, so the Manhattan distance equals the
number of differing bits. Each grid's mask keeps about half of the bits, chosen so that any small set of bits is
excluded by some mask (Pagh, "Locality-sensitive Hashing without False Negatives", 2016). No matching pair is missed.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    build_spanning_edges,
)
from tallyhouse.llm.frames import deduplicate_by_key, materialize, utf8_text
from tallyhouse.llm.tiles import SlicePairs, compare_in_tiles
from tallyhouse.operators.joins import Lookup, salted_join

BITS = 64
HASH_SEED = 42
SEGMENT_WIDTHS = (1, 2, 4, 8, 16, 32)
# The number of grids doubles with each unit of distance, so larger distances are split across groups of bits.
MAX_SEARCH_RADIUS = 4
# Hot cell sizes are estimated from a sample in which this many points represent one full tile.
SAMPLES_PER_TILE = 64
# Long texts are processed in chunks of this size, each extended to the next word boundary.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words, word_count = [], 0
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + new_words
        word_count += len(new_words)
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    if 0 < word_count < shingle_words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in _hash_shingles(text, shingle_words):
        bit_counts += _unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each row's full ``text``.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes, counting duplicates. Text shorter than a shingle forms one shingle; text with no words hashes to 0.
    """

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return documents.select("doc_id", utf8_text()).mapInArrow(
        hash_partition, "doc_id bigint, fingerprint bigint"
    )


def _encode_segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Encode each segment's bit count in unary: a count of ``n`` sets the segment's lowest ``n`` bits."""
    one, coordinates = lit(1).cast("bigint"), []
    for start in range(0, BITS, segment_bits):
        count = bit_count(
            shiftrightunsigned(fingerprint, start).bitwiseAND(2**segment_bits - 1)
        )
        coordinates.append(shiftleft(call_function("shiftleft", one, count) - 1, start))
    return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)


def build_grid_masks(distance: int) -> list[int]:
    """Build one bit mask per grid, such that any set of ``distance`` bits is fully excluded by at least one mask.

    Some bit group contains at most ``r = distance // num_groups`` of those bits. Bits and grids get ``r + 1``-bit
    indices, and a grid keeps a bit if the AND of their indices has odd parity. Excluding ``r`` bits is therefore a
    homogeneous linear system with more unknowns than equations, which always has a nonzero solution.
    """
    num_groups = distance // (MAX_SEARCH_RADIUS + 1) + 1
    num_grids = 2 ** (distance // num_groups + 1) - 1
    return [
        sum(
            1 << bit
            for i, bit in enumerate(range(group, BITS, num_groups))
            if ((i % num_grids + 1) & grid).bit_count() % 2
        )
        for group in range(num_groups)
        for grid in range(1, num_grids + 1)
    ]


def _assign_grid_cells(points: DataFrame, distance: int) -> DataFrame:
    """Explode each point into one row per grid, with its cell hash as ``bucket``."""
    masks = np.array(build_grid_masks(distance), np.uint64).view(np.int64).tolist()
    cells = [
        xxhash64(lit(grid), col("point").bitwiseAND(mask))
        for grid, mask in enumerate(masks)
    ]
    return points.withColumn("bucket", explode(array(*cells)))


def _find_hot_cells(points: DataFrame, distance: int, tile_size: int) -> Lookup:
    """Find cells large enough to need multiple ``bands``. Sizes are estimated, which affects only partitioning."""
    sample_fraction = min(1.0, SAMPLES_PER_TILE / tile_size)
    cells = _assign_grid_cells(
        points.sample(sample_fraction, seed=0), distance
    ).groupBy("bucket")
    cells = cells.agg(ceil(F.count("*") / (sample_fraction * tile_size)).alias("bands"))
    return Lookup.measured(materialize(cells.filter(col("bands") > 1), "crowded-cells"))


def _verify_candidate_pairs(
    batch: pa.RecordBatch, slice_pairs: SlicePairs, distance: int
) -> Iterator[Edges]:
    nodes = batch["node"].to_numpy()
    points, fingerprints = (
        batch[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
    )
    for left_slice, right_slice in slice_pairs:
        manhattan = np.bitwise_count(points[left_slice, None] ^ points[right_slice])
        left, right = (manhattan <= distance).nonzero()
        left = left_slice.start + left
        right = right_slice.start + right
        is_match = (left < right) & (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
        )
        if is_match.any():
            yield nodes[left[is_match]], nodes[right[is_match]]


def _range_join(points: DataFrame, distance: int, tile_size: int) -> DataFrame:
    """Return spanning edges that connect the ``node`` ids of fingerprints differing in at most ``distance`` bits."""

    def find_edges(
        batch: pa.RecordBatch, slice_pairs: SlicePairs
    ) -> Iterator[pa.RecordBatch]:
        return build_spanning_edges(
            _verify_candidate_pairs(batch, slice_pairs, distance)
        )

    members = _find_hot_cells(points, distance, tile_size).attach(
        _assign_grid_cells(points, distance), ["bucket"], "node"
    )
    return compare_in_tiles(members.fillna({"bands": 1}), find_edges, EDGE_SCHEMA)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    segment_bits: int = 2,
    tile_size: int = 32_768,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of unique ``doc_id`` values and their ``fingerprint``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. The other parameters affect only
    performance: wider segments produce larger cells, and cells above roughly ``tile_size`` points are split across
    tasks. Fingerprints are deduplicated before the search.
    """
    if max_distance < 0 or segment_bits not in SEGMENT_WIDTHS:
        raise ValueError(
            f"max_distance must not be negative, and segment_bits must be one of {SEGMENT_WIDTHS}"
        )
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = materialize(
        nodes.withColumn(
            "point", _encode_segment_counts(col("fingerprint"), segment_bits)
        ),
        "simhash-points",
    )
    components = connected_components(_range_join(nodes, max_distance, tile_size))

    clusters = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component_id", "node").alias("component_id")
    )
    return salted_join(fingerprints, clusters, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's minimum id) and
    ``kept`` (whether ``doc_id`` equals ``component_id``).

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated. Rows
    with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text.
    """
    fingerprints = materialize(
        compute_fingerprints(
            deduplicate_by_key(documents, "doc_id", "text"), shingle_words
        ),
        "fingerprints",
    )
    components = cluster_fingerprints(fingerprints, max_distance)
    return components.withColumn("kept", col("doc_id") == col("component_id"))
