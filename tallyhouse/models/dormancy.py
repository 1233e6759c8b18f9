"""Predict account dormancy from ledger activity up to a cutoff date.

The model is trained on earlier cutoffs whose outcomes are known by the scoring cutoff. Entries after the scoring
cutoff are used only for evaluation.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, explode, lit, try_divide, when

from tallyhouse.functions.numbers import or_zero
from tallyhouse.models import classifiers
from tallyhouse.sources.datasets import materialize
from tallyhouse.sources.storage import Report, write_document

log = logging.getLogger(__name__)

DORMANCY_DAYS = 90
# Training cutoffs, in days before the scoring cutoff. Each must be at least ``DORMANCY_DAYS`` to avoid leakage.
TRAINING_LEAD_DAYS = (90, 120, 150)
ACTIVITY_FEATURES = ("entries_per_period", "recent_share", "idle_share")
REG_PARAM = 0.001


def _build_activity_features(entries: DataFrame, cutoff: date) -> DataFrame:
    """Build features and a label per account and ``lead`` (days before ``cutoff``), for accounts with entries by then."""
    lead, age = col("lead"), col("age")
    postings = entries.select(
        "entry_id",
        "account_id",
        date_diff(lit(cutoff), "posted_timestamp").alias("age"),
    )
    max_age = postings.agg(F.max(age)).first()[0]
    daily_counts = postings.distinct().groupBy("account_id", "age").count()

    def count_entries_if(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("count"))))

    # Normalize by the length of the ledger history so that features are comparable across cutoffs.
    prior_entries = count_entries_if(age >= lead)
    history_days = lit(max_age) - lead + 1
    return (
        daily_counts.withColumn("lead", explode(lit([0, *TRAINING_LEAD_DAYS])))
        .groupBy("account_id", "lead")
        .agg(
            prior_entries.alias("prior_entries"),
            try_divide(prior_entries * DORMANCY_DAYS, history_days).alias(
                "entries_per_period"
            ),
            try_divide(
                count_entries_if(age.between(lead, lead + history_days / 3)),
                prior_entries,
            ).alias("recent_share"),
            try_divide(F.min(when(age >= lead, age - lead)), history_days).alias(
                "idle_share"
            ),
            (count_entries_if(age.between(lead - DORMANCY_DAYS, lead - 1)) == 0)
            .cast("int")
            .alias("label"),
        )
        .filter(col("prior_entries") > 0)
    )


def model_dormancy(
    accounts: DataFrame, entries: DataFrame, model_folder: str, cutoff: date
) -> Report:
    """For each account with entries by the cutoff, predict the probability of no entries in the next 90 days.

    If the ledger history is too short to provide training data, every probability defaults to 0.5.
    """
    features_df = _build_activity_features(entries, cutoff).join(
        accounts.select("account_id"), "account_id"
    )
    activity = materialize(features_df, f"{model_folder}/activity.parquet")
    train_df = activity.filter(col("lead") > 0)
    scoring_df = activity.filter(col("lead") == 0)
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("probability", lit(0.5))
    else:
        predictions = classifiers.fit_and_predict(
            train_df, scoring_df, ACTIVITY_FEATURES, (), REG_PARAM, model_folder
        )
    scores = predictions.select(
        "account_id", "prior_entries", col("label").alias("went_quiet"), "probability"
    )
    scores = materialize(scores, f"{model_folder}/{classifiers.SCORES_FILE}")
    report = {
        "accounts": scores.count(),
        "areaUnderRoc": classifiers.area_under_roc(scores, "went_quiet"),
    }
    write_document(
        accounts.sparkSession, f"{model_folder}/{classifiers.MODEL_CARD_FILE}", report
    )
    log.info("Modelled dormancy: %s", report)
    return report
