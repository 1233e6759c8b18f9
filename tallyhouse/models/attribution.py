"""Shapley feature attributions for tree model predictions."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    get,
    lit,
    posexplode,
    row_number,
)

from tallyhouse.functions.columns import LINE_NO
from tallyhouse.models import shapley
from tallyhouse.models.features import TEST, FeatureSet
from tallyhouse.models.price import FOREST, TREE_MODELS, PriceModel
from tallyhouse.models.regressors import PREDICTED, VALUES
from tallyhouse.models.shapley import PathCondition, Leaf

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(shapley)

# Number of Arrow batches processed together, so that each Shapley lookup table is read once per group.
MAX_CONCURRENT_BATCHES = 3


def _iter_leaves(
    nodes: dict[int, Row], node_id: int, path: dict[int, PathCondition], weight: float
) -> Iterator[Leaf]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Leaf(weight * node.prediction, path)
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    lower, upper, cover_fraction = path.get(feature, PathCondition())
    child_bounds = {
        node.leftChild: (lower, min(upper, threshold)),
        node.rightChild: (max(lower, threshold), upper),
    }
    for child_id, bounds in child_bounds.items():
        child_fraction = (
            cover_fraction * nodes[child_id].impurityStats[0] / node.impurityStats[0]
        )
        yield from _iter_leaves(
            nodes,
            child_id,
            path | {feature: PathCondition(*bounds, child_fraction)},
            weight,
        )


def read_leaves(
    spark: SparkSession, model: PriceModel, model_folder: str
) -> list[Leaf]:
    """Read the leaves from a saved tree model's node table. The model's hyperparameters bound the leaf count."""
    if model.name not in TREE_MODELS:
        raise ValueError(f"Only tree models can be explained, not {model.name!r}")
    weights = model.fitted.treeWeights
    trees = [{} for _ in weights]
    for row in spark.read.parquet(
        f"{PriceModel.path_in(model_folder, model.name)}/stages/*/data"
    ).collect():
        trees[row.treeID][row.nodeData.id] = row.nodeData
    # A random forest averages its trees' predictions, whereas boosting sums them.
    scale = 1 / len(trees) if model.name == FOREST else 1
    return [
        leaf
        for nodes, weight in zip(trees, weights)
        for leaf in _iter_leaves(nodes, 0, {}, weight * scale)
    ]


def explain_predictions(
    model: PriceModel, model_folder: str, features_df: DataFrame
) -> DataFrame:
    """Return one row per input row and feature. An order's contributions plus ``base_value`` sum to ``predicted``."""
    leaves = read_leaves(features_df.sparkSession, model, model_folder)
    feature_names = list(model.inputs.fills)
    tables = features_df.sparkSession.sparkContext.broadcast(
        shapley.build_shapley_tables(leaves)
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, MAX_CONCURRENT_BATCHES):
            batch = pa.Table.from_batches(batch_group)
            inputs = (
                batch[VALUES]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(feature_names))
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(feature_names)
            contributions = pa.ListArray.from_arrays(
                offsets, shapley.look_up_contributions(tables.value, inputs).ravel()
            )
            yield from batch.drop_columns(VALUES).combine_chunks().append_column(
                "contributions", contributions
            ).to_batches()

    feature_values = array(*(col(name).cast("double") for name in feature_names)).alias(
        "feature_values"
    )
    schema = "line_no bigint, predicted double, feature_values array<double>, contributions array<double>"
    attributions = (
        model.predict(features_df)
        .select(LINE_NO, PREDICTED, feature_values, VALUES)
        .mapInArrow(explain_batches, schema)
        .select("*", posexplode("contributions").alias("position", "contribution"))
    )
    return attributions.select(
        LINE_NO,
        lit(model.name).alias("model"),
        get(lit(feature_names), "position").alias("feature"),
        get("feature_values", "position").alias("feature_value"),
        "contribution",
        lit(shapley.base_value(leaves)).alias("base_value"),
        PREDICTED,
    )


def explain_saved_model(
    spark: SparkSession, model_folder: str, model_name: str | None = None
) -> DataFrame:
    """Explain a saved tree model's predictions on the test split. Defaults to the best model in the folder."""
    model = PriceModel.load(spark, model_folder, model_name)
    return explain_predictions(
        model, model_folder, FeatureSet.load(spark, model_folder).split(TEST)
    )


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution, breaking ties by name, and report their contribution ranges."""
    feature_stats = attributions.groupBy("model", "feature").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.min("contribution").alias("min_contribution"),
        F.max("contribution").alias("max_contribution"),
    )
    importance_window = Window.partitionBy("model").orderBy(
        desc("mean_abs_contribution"), "feature"
    )
    return feature_stats.withColumn("rank", row_number().over(importance_window))
