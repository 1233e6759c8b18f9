import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallyhouse.llm import expected, queries
from tallyhouse.llm.top_k import find_top_k, top_k_search
from tests.llm.support import VECTOR_SCHEMA, with_conflicting_columns
from tests.support.compare import assert_matches_sql
from tests.support.frames import collect_sorted


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        scores = sorted(
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def test_nearest_vectors_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        expected.NEAREST_VECTORS_SQL,
        sample_dir,
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(5, 40), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    )
)
def test_top_k_matches_stable_sort_with_ties(vectors):
    top_indices, _ = find_top_k(vectors[:5], vectors, 3)
    expected_indices = np.argsort(-vectors[:5] @ vectors.T, axis=1, kind="stable")[
        :, :3
    ]
    assert (np.sort(top_indices) == np.sort(expected_indices)).all()


def test_scan_terminates_early_once_top_k_is_final():
    vectors = np.random.default_rng(0).integers(0, 100, (6400, 4))
    vectors[[7, 70, 700]] += 1000
    top_indices, depths = find_top_k(
        np.array([[1, 2, 3, 4], [1, -1, 1, -1]]), vectors, 3
    )
    assert sorted(top_indices[0]) == [7, 70, 700]
    assert depths[0] == 100 < depths[1]


def test_search_is_exact_across_shards_and_blocks(frame):
    vectors = dict(
        enumerate((np.random.default_rng(1).integers(-2, 3, (200, 5)) / 3).tolist())
    )
    df = frame(VECTOR_SCHEMA, vectors.items())
    result_df = top_k_search(df.filter("vec_id < 30"), df, shard_rows=25, block_rows=8)
    assert collect_sorted(result_df) == brute_force_top_k(vectors, range(30), 10)


@pytest.mark.parametrize("large", [1.0, 100_000.001, 2_000_000.001])
def test_handles_edge_case_rows(frame, large):
    valid = {
        0: [large, -0.0001],
        1: [],
        2: [0.0, 0.0],
        3: [1.0],
        4: [large, 1.0, 5.0],
        5: [large, 1.001],
    }
    invalid = {6: None, 7: [1.0, None], 8: [math.nan, 1.0], 9: [-math.inf, 1.0]}
    df = frame(
        VECTOR_SCHEMA,
        [*valid.items(), *invalid.items(), (3, [1.0]), (None, [9.0, 9.0])],
    )
    df = with_conflicting_columns(df, "score", "rank", "shard", "is_query")
    assert collect_sorted(top_k_search(df, df)) == brute_force_top_k(valid, valid, 10)


def test_scores_are_clamped_to_int64_range(frame):
    df = frame(VECTOR_SCHEMA, [(0, [1e308]), (1, [1e30]), (2, [-1e30])])
    assert collect_sorted(top_k_search(df.filter("vec_id = 0"), df)) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]


def test_empty_queries_or_corpus_return_no_rows(frame):
    empty_df = frame(VECTOR_SCHEMA, [])
    single_row_df = frame(VECTOR_SCHEMA, [(0, [1.0])])
    assert (
        top_k_search(empty_df, single_row_df).collect()
        == top_k_search(single_row_df, empty_df).collect()
        == []
    )
