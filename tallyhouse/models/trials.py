"""Evaluation of trained price models: A/B comparison and robustness to input noise."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.columns import LINE_NO
from tallyhouse.models import SEED
from tallyhouse.models.features import TEST, FeatureSet
from tallyhouse.models.price import LINEAR, ModelInputs, PriceModel
from tallyhouse.sources.storage import Report

DEFAULT_NOISE_LEVEL = 0.05


class RobustnessResult(NamedTuple):
    model: str
    test_rows: int
    clean_rmse: float | None
    noisy_rmse: float | None
    drop_pct: float | None


class VariantResult(NamedTuple):
    arm: str
    model: str
    test_rows: int
    rmse: float | None
    improvement_pct: float | None


def _deterministic_normal(feature: str) -> Column:
    """Return a standard normal sample per row and feature. It is hash-based, so task retries produce the same values."""
    u_radius, u_angle = (
        (
            shiftrightunsigned(xxhash64(LINE_NO, lit(f"{SEED}/{feature}/{part}")), 12)
            + 0.5
        )
        / 2.0**52
        for part in ("radius", "angle")
    )
    return sqrt(-2 * log(u_radius)) * cos(math.tau * u_angle)


def with_noise(
    df: DataFrame, inputs: ModelInputs, noise: float = DEFAULT_NOISE_LEVEL
) -> DataFrame:
    """Apply independent multiplicative Gaussian noise to each feature value.

    Tree models treat a perturbed category code as the nearest valid code.
    """
    features = inputs.filled_features()
    return df.withColumns(
        {
            name: value * (1 + noise * _deterministic_normal(name))
            for name, value in features.items()
        }
    )


def measure_robustness(
    model: PriceModel, df: DataFrame, noise: float = DEFAULT_NOISE_LEVEL
) -> RobustnessResult:
    """Compare the model's RMSE on clean and noisy features. The target is not perturbed."""
    datasets = (df, with_noise(df, model.inputs, noise))
    clean_metrics, noisy_metrics = run_concurrently(
        df.sparkSession, *(partial(model.evaluate, dataset) for dataset in datasets)
    )
    degradation_pct = (
        (noisy_metrics.rmse - clean_metrics.rmse) / clean_metrics.rmse * 100
        if clean_metrics.rmse
        else None
    )
    return RobustnessResult(
        model.name,
        clean_metrics.rows,
        clean_metrics.rmse,
        noisy_metrics.rmse,
        degradation_pct,
    )


def compare_variants(
    baseline: PriceModel, challenger: PriceModel, df: DataFrame
) -> list[VariantResult]:
    """Compare the RMSE of the baseline (A) and the challenger (B) on the same dataset."""
    models = (baseline, challenger)
    results = run_concurrently(
        df.sparkSession, *(partial(model.evaluate, df) for model in models)
    )
    baseline_rmse = results[0].rmse
    return [
        VariantResult(
            arm,
            model.name,
            metrics.rows,
            metrics.rmse,
            (
                (baseline_rmse - metrics.rmse) / baseline_rmse * 100
                if baseline_rmse
                else None
            ),
        )
        for arm, model, metrics in zip("AB", models, results)
    ]


def try_saved_models(
    spark: SparkSession, model_folder: str, noise: float = DEFAULT_NOISE_LEVEL
) -> Report:
    """Evaluate the best saved model for noise robustness and against the linear baseline, without retraining."""
    test_df = FeatureSet.load(spark, model_folder).split(TEST)
    best_model = PriceModel.load(spark, model_folder)
    arms = compare_variants(
        PriceModel.load(spark, model_folder, LINEAR), best_model, test_df
    )
    return {
        "robustness": measure_robustness(best_model, test_df, noise)._asdict(),
        "arms": [arm._asdict() for arm in arms],
    }
