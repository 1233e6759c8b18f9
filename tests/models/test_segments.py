from datetime import date

import numpy as np
import pytest

from tallyhouse.models import queries, segments
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import load_table
from tests.support.frames import collect_sorted

AS_OF = date(2026, 2, 20)
CUSTOMER_SCHEMA = "customer_id string, annual_income bigint, date_of_birth date, credit_score int, account_balance double"


def pairwise_distances(points, centroids):
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        assignments = pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == segment].mean(axis=0)
                for segment in set(assignments)
            ]
        )
    return (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_converge_to_low_cost_k_means_solution(
    spark, request, tmp_path, tables
):
    customers_df = load_table(spark, request.getfixturevalue(tables), "kyc_customers")
    report = segments.segment_customers(customers_df, str(tmp_path), AS_OF)["segments"]
    segmented = customers_df.join(
        read_dataset(spark, f"{tmp_path}/{segments.ASSIGNMENTS_FILE}"),
        "customer_id",
        "left",
    ).toPandas()
    segmented["age_days"] = [
        birth_date and (AS_OF - birth_date).days
        for birth_date in segmented.date_of_birth
    ]
    features = (
        segmented[list(segments.INPUT_COLUMNS)]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
    centroids = np.array([list(segment["centre"].values()) for segment in report])

    assert list(segmented.segment) == list(
        pairwise_distances(points, centroids).argmin(axis=1)
    )
    assert np.allclose(
        segmented.distance, pairwise_distances(points, centroids).min(axis=1)
    )
    assert [segment["size"] for segment in report] == list(
        np.bincount(segmented.segment)
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.allclose(
        centroids,
        [points[segmented.segment == segment].mean(axis=0) for segment in range(4)],
        atol=0.02,
    )
    assert (segmented.distance**2).sum() <= 1.1 * min(
        reference_k_means_cost(points, seed) for seed in range(10)
    )


def test_empty_input_returns_no_assignments(spark, empty_dir):
    assert queries.kyc_customer_segments(spark, empty_dir).isEmpty()


def test_no_empty_segments_when_most_customers_are_identical(spark, frame, tmp_path):
    customers_df = frame(
        CUSTOMER_SCHEMA,
        [(str(i), max(i - 496, 0), None, 700, None) for i in range(500)],
    )
    report = segments.segment_customers(customers_df, str(tmp_path), AS_OF)
    assert [segment["size"] for segment in report["segments"]] == [497, 1, 1, 1]


def test_fewer_distinct_customers_than_segments(spark, frame, tmp_path):
    customers_df = frame(
        CUSTOMER_SCHEMA,
        [
            (customer_id, income, None, None, None)
            for customer_id, income in zip("abc", (9, 1, 9))
        ],
    )
    segments.segment_customers(customers_df, str(tmp_path), AS_OF)
    assignments_df = read_dataset(spark, f"{tmp_path}/{segments.ASSIGNMENTS_FILE}")
    assert collect_sorted(assignments_df) == [
        ("a", 1, 0.0),
        ("b", 0, 0.0),
        ("c", 1, 0.0),
    ]


def test_raises_when_centroids_do_not_converge(frame, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MAX_STEPS", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        segments.segment_customers(
            frame(CUSTOMER_SCHEMA, [("a", 1, None, None, None)]), str(tmp_path), AS_OF
        )
