import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyhouse.models import classifiers, queries
from tallyhouse.models.fraud import compute_fraud_scores
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import load_table


def join_scores(df, scores_df):
    return df.distinct().join(scores_df, df.columns[0], "full").toPandas()


def run_scoring_job(job, df, output_dir):
    """Run the job and return its report and the deduplicated input rows joined to their scores."""
    report = job(df, str(output_dir))
    return report, join_scores(
        df, read_dataset(df.sparkSession, f"{output_dir}/{classifiers.SCORES_FILE}")
    )


def test_loan_approval_accuracy_meets_credit_history_baseline(
    spark, sample_dir, tmp_path
):
    applications_df = load_table(spark, sample_dir, "loan_applications")
    report, scored = run_scoring_job(
        classifiers.model_loan_approval, applications_df, tmp_path
    )
    scored["history"] = scored.credit_history.fillna(-1)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    baseline_predictions = test.history.map(
        train.groupby("history").label.mean().round()
    )
    assert len(train) / (len(train) + len(test)) == pytest.approx(0.7, abs=0.03)
    assert report["testAccuracy"] == pytest.approx(
        (test.predicted == test.label).mean()
    )
    assert report["testAccuracy"] >= (baseline_predictions == test.label).mean() - 0.02
    saved_model = PipelineModel.load(f"{tmp_path}/{classifiers.MODEL_DIR}")
    assert (
        saved_model.transform(applications_df.distinct())
        .where("prediction = 1")
        .count()
        == scored.predicted.sum()
    )


def reference_logistic_accuracy(train, test):
    """Return the test accuracy of a logistic regression (Newton's method, unscaled features, standard L2 penalty of 1)."""
    columns = list(classifiers.AUDIT_NUMERIC_FEATURES)
    x_train, x_test = (
        split[columns].fillna(train[columns].median()).assign(one=1.0).to_numpy()
        for split in (train, test)
    )
    weights = np.zeros(x_train.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(x_train @ weights / 2)) / 2
        hessian = x_train.T * probabilities * (1 - probabilities) @ x_train + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, x_train.T @ (train.label - probabilities) - weights
        )
    return ((x_test @ weights >= 0) == test.label).mean()


def test_audit_risk_accuracy_meets_logistic_regression_baseline(
    spark, sample_dir, tmp_path
):
    report, scored = run_scoring_job(
        classifiers.model_audit_risk,
        load_table(spark, sample_dir, "audit_findings"),
        tmp_path,
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        report["testAccuracy"] >= reference_logistic_accuracy(train, test) - 0.03 > 0.6
    )


def test_fraud_model_beats_heuristic_baseline_on_held_out_accounts(
    spark, sample_dir, tmp_path
):
    reviewed_df = load_table(spark, sample_dir, "reviewed_transactions")
    report, scored = run_scoring_job(classifiers.model_fraud, reviewed_df, tmp_path)
    assert scored[scored.label.notna()].groupby("account_no").split.nunique().max() == 1
    test_labels_df = (
        read_dataset(spark, f"{tmp_path}/{classifiers.SCORES_FILE}")
        .where("split = 'test'")
        .select("line_no", "label")
    )
    baseline_df = (
        compute_fraud_scores(reviewed_df)
        .withColumnRenamed("fraud_score", "probability")
        .join(test_labels_df, "line_no")
    )
    assert (
        report["testAreaUnderRoc"]
        > classifiers.area_under_roc(baseline_df, "label")
        > 0.8
    )


@pytest.mark.parametrize(
    "query, feed",
    [
        (queries.loan_approval_model, "loan_applications"),
        (queries.audit_risk_model, "audit_findings"),
        (queries.bank_fraud_model, "reviewed_transactions"),
    ],
)
def test_each_edge_case_row_is_scored_once(spark, awkward_dir, query, feed):
    df = load_table(spark, awkward_dir, feed)
    scored = join_scores(df, query(spark, awkward_dir))
    assert scored[df.columns[0]].is_unique and scored.probability.between(0, 1).all()
    assert (scored.predicted == (scored.probability >= 0.5)).all()
    assert ((scored.split == "unlabelled") == scored.label.isna()).all()
    assert (
        scored.groupby(df.drop("line_no").columns, dropna=False).split.nunique().max()
        == 1
    )
