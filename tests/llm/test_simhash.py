import random
import re
import string
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries, simhash
from tests.llm.support import (
    TEXT_SCHEMA,
    by_id,
    reference_connected_components,
    make_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, votes in enumerate(zip(*hashes))
        if 2 * votes.count("1") > len(hashes)
    )


def reference_simhash_groups(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_query_matches_brute_force(spark, sample_dir):
    documents_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    fingerprints = dict(
        zip(documents_pdf.doc_id, map(plain_fingerprint, documents_pdf.text))
    )
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in reference_simhash_groups(fingerprints).items()
    }
    assert by_id(queries.simhash_groups(spark, sample_dir)) == expected


def test_any_four_bits_are_excluded_by_some_grid_mask():
    diff_masks = np.bitwise_or.reduce(
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64), axis=1
    )
    grid_masks = np.array(simhash.build_grid_masks(4), np.uint64)
    assert (
        len(grid_masks) == 31
        and ((diff_masks[:, None] & grid_masks) == 0).any(axis=1).all()
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 5, 9, 10, 20, 64])
def test_grid_masks_cover_various_hamming_distances(distance):
    rng = random.Random(distance)
    grid_masks = simhash.build_grid_masks(distance)
    for _ in range(2000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not diff_mask & grid_mask for grid_mask in grid_masks)


def test_unrelated_fingerprints_have_low_bucket_collision_rate(spark):
    num_rows = 20_000
    points_df = spark.range(num_rows).select(
        simhash._encode_segment_counts(xxhash64("id"), segment_bits=2).alias("point")
    )
    bucket_counts_df = (
        simhash._assign_grid_cells(points_df, distance=4).groupBy("bucket").count()
    )
    num_collisions = bucket_counts_df.agg(
        F.sum(col("count") * (col("count") - 1))
    ).first()[0]
    assert num_collisions / num_rows**2 < 1 / 150_000


@pytest.mark.parametrize(
    "distance, segment_bits, tile_size", [(4, 2, 4), (4, 32, 80), (7, 8, 4)]
)
def test_range_join_matches_brute_force_when_buckets_are_split(
    frame, as_if_large, distance, segment_bits, tile_size
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(300)]
    neighbors = [
        center
        ^ sum(
            1 << bit
            for bit in rng.sample(
                range(rng.choice([12, 64])), distance + rng.randint(-1, 1)
            )
        )
        for center in centers + [centers[0]] * 100 + [0, 2**64 - 1]
    ]
    fingerprints = dict(
        enumerate(
            value - 2**63
            for value in rng.sample(centers + neighbors + [0, 2**64 - 1], 704)
        )
    )
    df = frame("doc_id bigint, fingerprint bigint", fingerprints.items())
    result_df = simhash.cluster_fingerprints(df, distance, segment_bits, tile_size)
    assert {
        row.doc_id: row.component_id for row in result_df.collect()
    } == reference_simhash_groups(fingerprints, distance)


def test_handles_edge_case_rows(frame):
    long_text = make_text(1, 300_000)
    texts = {
        1: None,
        2: "",
        3: " \t\n",
        4: "One",
        5: "oNE\x0b",
        6: "a b c d",
        7: "É\xa0b\x1cc",
    }
    texts |= {8: long_text, 9: f"{long_text} x"}
    df = frame(
        TEXT_SCHEMA, [*texts.items(), (6, "a b c d"), (6, None), (None, "no id")]
    )
    actual = by_id(
        simhash.simhash_near_duplicates(
            with_conflicting_columns(df, "fingerprint", "node", "kept", "count")
        )
    )
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items() if doc_id != 9
    } == {
        doc_id: plain_fingerprint(text) for doc_id, text in texts.items() if doc_id != 9
    }
    assert [actual[doc_id].component_id for doc_id in texts] == [
        1,
        1,
        1,
        4,
        4,
        6,
        7,
        8,
        8,
    ]


def test_handles_empty_input(frame):
    assert simhash.simhash_near_duplicates(frame(TEXT_SCHEMA, [])).collect() == []
