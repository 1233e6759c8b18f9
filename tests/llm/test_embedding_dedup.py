import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.embedding_dedup import LshTables, embedding_near_duplicates
from tests.llm.support import (
    VECTOR_SCHEMA,
    by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.frames import collect_sorted


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return random unit vectors whose cosine similarity to the given unit vectors is exactly ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_edges_and_components_match_brute_force_when_skewed_buckets_are_split(
    frame, as_if_large
):
    rng = np.random.default_rng(0)
    bases = l2_normalize(rng.standard_normal((100, 32)))
    neighbors = make_vectors_at_cosine(bases[:30], 0.97, rng)
    hot_cluster = make_vectors_at_cosine(np.tile(bases[40], (90, 1)), 0.985, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                bases,
                neighbors,
                make_vectors_at_cosine(neighbors, 0.97, rng),
                hot_cluster,
                hot_cluster[:5],
                hot_cluster[:2],
                3 * bases[:9],
            ]
        )
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = embedding_near_duplicates(
        frame(VECTOR_SCHEMA, enumerate(vectors.tolist())), recall=0.9999, tile_size=10
    )
    assert collect_sorted(result_df) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_matches_pairs_just_above_threshold_and_none_just_below(frame):
    rng = np.random.default_rng(1)
    bases = l2_normalize(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(bases[:500], 0.950001, rng),
            make_vectors_at_cosine(bases[500:], 0.949999, rng),
        ]
    )
    actual = by_id(
        embedding_near_duplicates(frame(VECTOR_SCHEMA, enumerate(vectors.tolist())))
    )
    assert np.mean([actual[vec_id].n_links for vec_id in range(500)]) >= 0.98
    assert not any(actual[vec_id].n_links for vec_id in range(500, 1000))


@pytest.mark.parametrize("rows", [0, 10**3, 10**9])
def test_lsh_tables_meet_target_recall_at_any_row_count(rows):
    lsh = LshTables(rows, threshold=0.95, recall=0.995, seed=0)
    assert 2**lsh.bits > rows
    assert (1 - (1 - math.acos(0.95) / math.pi) ** lsh.bits) ** lsh.tables <= 0.005


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    parallel_vectors = [[1.0, 2.0], [1.0, 2.0, 0.0], [1e300, 2e300], [1e-320, 2e-320]]
    df = frame(
        VECTOR_SCHEMA,
        [
            *enumerate(parallel_vectors + [[-1.0, -2.0]] + invalid_vectors),
            (0, [1.0, 2.0]),
            (None, [1.0, 2.0]),
        ],
    )
    result_df = embedding_near_duplicates(
        with_conflicting_columns(df, "node", "bucket", "n_links", "digest")
    )
    assert collect_sorted(result_df) == [
        (vec_id, 3, 0, vec_id == 0) for vec_id in range(4)
    ] + [(vec_id, 0, vec_id, True) for vec_id in range(4, 17)]


def test_handles_empty_input(frame):
    assert embedding_near_duplicates(frame(VECTOR_SCHEMA, [])).collect() == []


def test_query_returns_neighbor_count_for_every_vector(spark, tiny_dir):
    embeddings_pdf = spark.read.parquet(f"{tiny_dir}/embeddings.parquet").toPandas()
    matrix = l2_normalize(np.stack(embeddings_pdf.embedding).astype(float))
    expected = dict(
        zip(embeddings_pdf.vec_id, (matrix @ matrix.T >= 0.95).sum(axis=1) - 1)
    )
    assert {
        vec_id: row.n_links
        for vec_id, row in by_id(queries.embedding_groups(spark, tiny_dir)).items()
    } == expected
