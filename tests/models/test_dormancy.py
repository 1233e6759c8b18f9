from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyhouse.models import classifiers, expected, queries
from tallyhouse.models.dormancy import model_dormancy
from tallyhouse.sources.datasets import read_dataset
from tests.support.compare import assert_matches_sql
from tests.support.frames import collect_sorted

CUTOFF = date(2025, 11, 22)
ENTRY_SCHEMA = "entry_id string, account_id string, posted_timestamp timestamp_ntz"


def reference_roc_auc(scores, labels):
    positive_scores = scores[labels == 1].to_numpy()
    negative_scores = scores[labels == 0].to_numpy()
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_account_outcomes_match_sql(spark, data_dir):
    scores_df = queries.account_dormancy_model(spark, data_dir)
    assert_matches_sql(
        scores_df.drop("probability"), expected.ACCOUNT_OUTCOMES_SQL, data_dir
    )
    assert all(0 <= row.probability <= 1 for row in scores_df.collect())


def test_model_meets_baseline_auc_without_future_data_leakage(spark, frame, tmp_path):
    rng = np.random.default_rng(0)
    cutoff_noon = datetime(2025, 11, 22, 12)
    account_ids = np.repeat(np.arange(1500), rng.poisson(rng.gamma(1.5, 6, 1500)))
    day_offsets = rng.integers(-275, 91, len(account_ids)).tolist()
    entries_df = frame(
        ENTRY_SCHEMA,
        [
            (str(i), str(account_ids[i]), cutoff_noon + timedelta(offset))
            for i, offset in enumerate(day_offsets)
        ],
    )
    accounts_df = frame("account_id string", [(str(i),) for i in range(1500)])

    def run_model(df, run_name):
        report = model_dormancy(accounts_df, df, f"{tmp_path}/{run_name}", CUTOFF)
        return (
            report,
            read_dataset(spark, f"{tmp_path}/{run_name}/{classifiers.SCORES_FILE}")
            .orderBy("account_id")
            .toPandas(),
        )

    report, scores = run_model(entries_df, "all")
    assert report["areaUnderRoc"] == pytest.approx(
        reference_roc_auc(scores.probability, scores.went_quiet)
    )
    assert (
        report["areaUnderRoc"]
        > reference_roc_auc(-scores.prior_entries, scores.went_quiet) - 0.02
    )
    report, history_only_scores = run_model(
        entries_df.where("date(posted_timestamp) <= '2025-11-22'"), "past"
    )
    assert (
        np.allclose(scores.probability, history_only_scores.probability)
        and report["areaUnderRoc"] is None
    )


def test_probability_defaults_to_half_without_training_period(spark, frame, tmp_path):
    entries_df = frame(
        ENTRY_SCHEMA,
        [("1", "A", datetime(2025, 11, 22, 23, 59))] * 2
        + [("2", "A", datetime(2026, 2, 21))],
    )
    model_dormancy(
        frame("account_id string", [("A",), ("B",)]), entries_df, str(tmp_path), CUTOFF
    )
    assert collect_sorted(
        read_dataset(spark, f"{tmp_path}/{classifiers.SCORES_FILE}")
    ) == [("A", 1, 1, 0.5)]
