"""Customer segmentation using k-means on income, age, credit score and balance."""

import logging
import math
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    date_diff,
    desc,
    lit,
    sqrt,
)

from tallyhouse.execution import cached, run_concurrently
from tallyhouse.functions.numbers import to_finite_double, or_zero
from tallyhouse.models import SEED
from tallyhouse.operators.scaling import z_score
from tallyhouse.operators.statistics import summarize
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.storage import Report, write_document

log = logging.getLogger(__name__)

# Income comes first so that sorting the centroids orders the segment IDs by income.
INPUT_COLUMNS = ("annual_income", "age_days", "credit_score", "account_balance")
SEGMENT_COUNT = 4
ASSIGNMENTS_FILE = "segments.parquet"
SEGMENT_REPORT_FILE = "segments.json"

RESTARTS = 8
CONVERGENCE_TOLERANCE = 0.005
MAX_STEPS = 200

Centroid = tuple[float, ...]


def standardize_features(customers: DataFrame, as_of: date) -> DataFrame:
    """Convert each customer's features to z-scores, imputing missing values with 0 (the mean)."""
    features_df = customers.withColumn(
        "age_days", date_diff(lit(as_of), "date_of_birth")
    )
    summaries = summarize(features_df, INPUT_COLUMNS)
    z_scores = (
        or_zero(z_score(to_finite_double(features_df, name), summaries[name])).alias(
            name
        )
        for name in INPUT_COLUMNS
    )
    return features_df.select("customer_id", *z_scores)


def assign(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as ``segment``, and the Euclidean ``distance`` to it."""
    squared_distances = (
        sum(F.pow(col(name) - coord, 2) for name, coord in zip(INPUT_COLUMNS, centroid))
        for centroid in centroids
    )
    min_squared_distance = array_min("_squares")
    assignment_exprs = {
        "segment": (array_position("_squares", min_squared_distance) - 1).cast("int"),
        "distance": sqrt(min_squared_distance),
    }
    return (
        points.withColumn("_squares", array(*squared_distances))
        .withColumns(assignment_exprs)
        .drop("_squares")
    )


def _initialize_centroids(points: DataFrame) -> list[Centroid]:
    """Run k-means on all points several times and return the lowest-cost centroids, to avoid a poor local optimum."""
    with cached(
        points.select(array_to_vector(array(*INPUT_COLUMNS)).alias("features"))
    ) as vectors:
        # Spark's k-means fails if initialization finds fewer than k distinct points.
        distinct_points = vectors.distinct().take(SEGMENT_COUNT + 1)
        if len(distinct_points) <= SEGMENT_COUNT:
            return [tuple(map(float, point.features)) for point in distinct_points]
        k_means = partial(
            KMeans, k=SEGMENT_COUNT, initSteps=SEGMENT_COUNT, tol=CONVERGENCE_TOLERANCE
        )
        fit_tasks = (
            partial(k_means(seed=SEED + i).fit, vectors) for i in range(RESTARTS)
        )
        models = run_concurrently(points.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(map(float, centroid)) for centroid in best_model.clusterCenters()]


def _refine_centroids(points: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Run Lloyd's algorithm on all points until the centroids converge."""
    for _ in range(MAX_STEPS):
        assignments = assign(points, centroids)
        means = {
            row[0]: tuple(row[1:])
            for row in assignments.groupBy("segment")
            .agg(*map(avg, INPUT_COLUMNS))
            .collect()
        }
        converged = all(
            math.dist(centroids[segment], mean) <= CONVERGENCE_TOLERANCE
            for segment, mean in means.items()
        )
        if len(means) < SEGMENT_COUNT:
            farthest_point = assignments.orderBy(
                desc("distance"), *INPUT_COLUMNS
            ).first()
            if farthest_point.distance > 1e-9:
                centroids = [
                    *means.values(),
                    tuple(farthest_point[name] for name in INPUT_COLUMNS),
                ]
                continue
        if converged:
            return [centroids[segment] for segment in means]
        centroids = list(means.values())
    raise RuntimeError(f"The segments have not settled after {MAX_STEPS} steps")


def segment_customers(customers: DataFrame, output_folder: str, as_of: date) -> Report:
    """Write each customer's segment and distance to its centroid, and report each segment's size and centroid."""
    with cached(standardize_features(customers, as_of)) as points:
        centroids = (
            sorted(_refine_centroids(points, _initialize_centroids(points)))
            if points.count()
            else [(0.0,) * len(INPUT_COLUMNS)]
        )
        assignments = assign(points, centroids).select(
            "customer_id", "segment", "distance"
        )
        count_exprs = {
            str(segment): count_if(col("segment") == segment)
            for segment in range(len(centroids))
        }
        sizes = write_dataset(
            assignments, f"{output_folder}/{ASSIGNMENTS_FILE}", totals=count_exprs
        )
    report = {
        "segments": [
            {
                "segment": segment,
                "size": sizes[str(segment)],
                "centre": dict(zip(INPUT_COLUMNS, centroid)),
            }
            for segment, centroid in enumerate(centroids)
        ]
    }
    write_document(
        customers.sparkSession, f"{output_folder}/{SEGMENT_REPORT_FILE}", report
    )
    log.info("Segmented customers: %s", report)
    return report
