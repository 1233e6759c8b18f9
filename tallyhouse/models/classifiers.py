"""Logistic regression models for loan approval, audit risk and fraud. Saved pipelines include imputation and encoding."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, try_divide, when, xxhash64

from tallyhouse.functions.columns import LINE_NO, data_columns
from tallyhouse.models import SEED
from tallyhouse.models.features import SPLIT, TEST, TRAIN
from tallyhouse.models.fraud import (
    SIGNALS,
    compute_fraud_scores,
    with_counterparty_shares,
)
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.operators.statistics import summarize
from tallyhouse.plans.banking import loans
from tallyhouse.sources.datasets import read_dataset, materialize, write_dataset
from tallyhouse.sources.storage import Report, checkpoint_dataframe, write_document

log = logging.getLogger(__name__)

TRAIN_PERCENT = 70
UNLABELLED = "unlabelled"
# Feature hashing handles unseen categories and needs no vocabulary.
CATEGORY_HASH_BUCKETS = 1024
# Each optimizer iteration scans the training set, and a tighter tolerance does not improve accuracy.
TOLERANCE = 1e-4

MODEL_DIR = "model"
SCORES_FILE = "scores.parquet"
MODEL_CARD_FILE = "model_card.json"

LOAN_CATEGORICAL_FEATURES = (*loans.APPLICANT_CATEGORICAL_COLUMNS, "credit_history")
# Raw findings only: the risk columns are derived from them and would leak the target.
AUDIT_NUMERIC_FEATURES = (
    "sector_score",
    "para_a",
    "para_b",
    "numbers",
    "money_value",
    "district_loss",
    "loss_history",
)
FRAUD_NUMERIC_FEATURES = (*SIGNALS, "fraud_score", "party_share", "party_lines")


def _with_split(df: DataFrame, label: Column, key_columns: Sequence[str]) -> DataFrame:
    """Add the label and a deterministic train/test split. Rows with equal ``key_columns`` get the same split."""
    is_train = pmod(xxhash64(*key_columns, lit(SEED)), 100) < TRAIN_PERCENT
    split = when(label.isNull(), UNLABELLED).when(is_train, TRAIN).otherwise(TEST)
    return df.withColumns({"label": label, SPLIT: split})


def _fit_pipeline(
    train_df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    reg_param: float,
) -> PipelineModel:
    """Fit the pipeline. Numeric features are imputed with the training median and get a log-scaled copy for long tails."""
    if train_df.isEmpty():
        raise ValueError("There are no labelled rows to train on")
    numeric_exprs = {}
    for name, summary in summarize(train_df, numeric_columns, quartiles=True).items():
        imputed = f"if(abs(double({name})) < double('inf'), double({name}), double({summary.median or 0.0!r}))"
        numeric_exprs |= {
            f"{name}_filled": imputed,
            f"{name}_log": f"signum({imputed}) * log1p(abs({imputed}))",
        }
    categorical_exprs = {
        f"{name}_text": f"coalesce(upper(trim(string({name}))), '')"
        for name in categorical_columns
    }
    select_list = ", ".join(
        f"{expression} AS {name}"
        for name, expression in (numeric_exprs | categorical_exprs).items()
    )
    hashers = (
        [
            FeatureHasher(
                inputCols=list(categorical_exprs),
                outputCol="hashed",
                numFeatures=CATEGORY_HASH_BUCKETS,
            )
        ]
        if categorical_exprs
        else []
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        *hashers,
        VectorAssembler(
            inputCols=[*numeric_exprs, *(hasher.getOutputCol() for hasher in hashers)],
            outputCol="features",
        ),
        LogisticRegression(
            family="binomial",
            regParam=reg_param,
            tol=TOLERANCE,
            probabilityCol="class_probabilities",
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def fit_and_predict(
    train_df: DataFrame,
    df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    reg_param: float,
    folder: str,
) -> DataFrame:
    """Fit a classifier for ``label`` on ``train_df``, save it in ``folder``, and add ``probability`` to ``df``."""
    _fit_pipeline(
        train_df, numeric_columns, categorical_columns, reg_param
    ).write().overwrite().save(f"{folder}/{MODEL_DIR}")
    # Reload the model: a freshly fitted one references its session, which cannot be serialized to executors.
    predictions = PipelineModel.load(f"{folder}/{MODEL_DIR}").transform(df)
    return predictions.withColumn(
        "probability", vector_to_array(col("class_probabilities"))[1]
    )


def area_under_roc(scores: DataFrame, label_column: str) -> float | None:
    """Compute ROC AUC: the chance that a positive row has a higher ``probability`` than a negative one; ties count half."""
    positives = col("ones")
    negatives = col("zeros")
    class_counts = scores.groupBy("probability").agg(
        F.sum(label_column).alias("ones"), F.sum(1.0 - col(label_column)).alias("zeros")
    )
    class_counts = with_running_totals(
        checkpoint_dataframe(class_counts),
        {"zeros_so_far": negatives},
        [],
        ["probability"],
    )
    u_statistic = F.sum(positives * (col("zeros_so_far") - negatives / 2))
    return class_counts.agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]


def _train_and_score(
    df: DataFrame,
    id_column: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    reg_param: float,
    folder: str,
) -> Report:
    scores = fit_and_predict(
        df.filter(col(SPLIT) == TRAIN),
        df,
        numeric_columns,
        categorical_columns,
        reg_param,
        folder,
    ).select(
        id_column,
        "label",
        SPLIT,
        "probability",
        (col("probability") >= 0.5).cast("int").alias("predicted"),
    )
    is_correct = when(
        col(SPLIT) == TEST, (col("predicted") == col("label")).cast("int")
    )
    metrics = {"testRows": count(is_correct), "testAccuracy": avg(is_correct)}
    report = write_dataset(scores, f"{folder}/{SCORES_FILE}", totals=metrics)
    test_scores = read_dataset(df.sparkSession, f"{folder}/{SCORES_FILE}").filter(
        col(SPLIT) == TEST
    )
    report["testAreaUnderRoc"] = area_under_roc(test_scores, "label")
    write_document(df.sparkSession, f"{folder}/{MODEL_CARD_FILE}", report)
    log.info("Trained a classifier: %s", report)
    return report


def model_loan_approval(applications: DataFrame, model_folder: str) -> Report:
    """Train an approval classifier on decided applications; save the model and a score for every application."""
    deduplicated = materialize(
        applications.distinct(), f"{model_folder}/applications.parquet"
    )
    label = when(col("loan_status") == "Y", 1).when(col("loan_status") == "N", 0)
    split_df = _with_split(deduplicated, label, ["loan_id"])
    # Regularize to avoid overfitting to rare, misspelled categories.
    return _train_and_score(
        split_df,
        "loan_id",
        loans.NUMERIC_COLUMNS,
        LOAN_CATEGORICAL_FEATURES,
        0.01,
        model_folder,
    )


def model_audit_risk(findings: DataFrame, model_folder: str) -> Report:
    """Train a classifier for high-risk ratings on raw findings; save the model and a score for every audit."""
    label = when(col("risk").isin(0, 1), col("risk"))
    split_df = _with_split(findings, label, data_columns(findings))
    return _train_and_score(
        split_df, LINE_NO, AUDIT_NUMERIC_FEATURES, (), 0.0, model_folder
    )


def model_fraud(reviewed: DataFrame, model_folder: str) -> Report:
    """Train a classifier on the fraud signals of reviewed transactions; save the model and every transaction's score.

    The data is split by account, so the test set contains only accounts unseen in training.
    """
    labels_and_shares = with_counterparty_shares(reviewed).select(
        LINE_NO, "is_fraud", "party_share", "party_lines"
    )
    features_df = materialize(
        compute_fraud_scores(reviewed).join(labels_and_shares, LINE_NO),
        f"{model_folder}/signs.parquet",
    )
    split_df = _with_split(
        features_df, when(col("is_fraud").isin(0, 1), col("is_fraud")), ["account_no"]
    )
    return _train_and_score(
        split_df, LINE_NO, FRAUD_NUMERIC_FEATURES, (), 0.0, model_folder
    )
