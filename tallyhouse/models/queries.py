"""Model jobs that run on a data directory. Each trains any models it needs and writes its output to a new run folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import create_small_dataframe
from tallyhouse.models import classifiers, features, segments, trials
from tallyhouse.models.attribution import attribution_summary, explain_predictions
from tallyhouse.models.dormancy import model_dormancy
from tallyhouse.models.features import FEATURES, TEST, TRAIN, VALIDATION
from tallyhouse.models.fraud import compute_fraud_scores
from tallyhouse.operators.histograms import compute_histograms
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.deliveries import read_feed
from tallyhouse.sources.storage import exists, new_run_folder
from tallyhouse.sources.tables import load_table, table_path

ORDERS_FEED = "trade_orders"
RESIDUAL_BINS = 30
TOP_FEATURES = 10


def price_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated priced orders with their split, time features and category codes."""
    return features.prepare_features(
        load_table(spark, data_dir, ORDERS_FEED),
        new_run_folder(spark, "price-features"),
    ).rows


def price_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features and the order price by absolute correlation with the execution price."""
    orders = load_table(spark, data_dir, ORDERS_FEED)
    encoder = features.FeatureEncoder.fit(
        orders.filter(features.has_price()), new_run_folder(spark, "price-leaks")
    )
    results = features.screen_for_leakage(
        encoder.encode(features.get_labelled_orders(orders)), (*FEATURES, "order_price")
    )
    rows = [
        (*result, rank, rank <= TOP_FEATURES)
        for rank, result in enumerate(results, start=1)
    ]
    schema = "feature string, pair_count bigint, abs_correlation double, is_leak boolean, rank int, in_top_ten boolean"
    return create_small_dataframe(spark, rows, schema)


def loan_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted approval probability for each loan application."""
    folder = new_run_folder(spark, "loan-model")
    classifiers.model_loan_approval(
        load_table(spark, data_dir, "loan_applications"), folder
    )
    return read_dataset(spark, f"{folder}/{classifiers.SCORES_FILE}")


def audit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a high-risk rating for each audit."""
    folder = new_run_folder(spark, "audit-model")
    classifiers.model_audit_risk(load_table(spark, data_dir, "audit_findings"), folder)
    return read_dataset(spark, f"{folder}/{classifiers.SCORES_FILE}")


def account_dormancy_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 11, 22)
) -> DataFrame:
    """Return each account's predicted probability of no entries in the 90 days after ``cutoff``, and the actual outcome."""
    folder = new_run_folder(spark, "dormancy-model")
    accounts, entries = (
        load_table(spark, data_dir, name) for name in ("accounts", "ledger_entries")
    )
    model_dormancy(accounts, entries, folder, cutoff)
    return read_dataset(spark, f"{folder}/{classifiers.SCORES_FILE}")


def kyc_customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 2, 20)
) -> DataFrame:
    """Return each customer's segment, based on income, age on ``as_of``, credit score and balance."""
    folder = new_run_folder(spark, "customer-segments")
    segments.segment_customers(
        load_table(spark, data_dir, "kyc_customers"), folder, as_of
    )
    return read_dataset(spark, f"{folder}/{segments.ASSIGNMENTS_FILE}")


def bank_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank transaction's anomaly score relative to its account's history."""
    return compute_fraud_scores(load_table(spark, data_dir, "bank_transactions"))


def bank_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored transaction's fraud probability, from a model trained on the fraud team's labels."""
    folder = new_run_folder(spark, "fraud-model")
    classifiers.model_fraud(
        load_table(spark, data_dir, "reviewed_transactions"), folder
    )
    return read_dataset(spark, f"{folder}/{classifiers.SCORES_FILE}")
