"""Price model features: deduplicated priced orders, encoded numerically and split into train, validation and test."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, hour, month, pmod, weekday, when

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.columns import LINE_NO
from tallyhouse.functions.numbers import exceeds
from tallyhouse.functions.text import tidy_label
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.cleaning import clean_text_columns
from tallyhouse.operators.correlation import correlate
from tallyhouse.operators.counting import value_counts
from tallyhouse.operators.dedupe import drop_duplicate_rows
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.scaling import min_max_scale, round_scaled_columns
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.operators.statistics import summarize
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.storage import (
    checkpoint_dataframe,
    read_document,
    write_document,
)

log = logging.getLogger(__name__)

TARGET = "execution_price"
AMOUNT_COLUMNS = ("quantity", "executed_quantity", "volume")
TIMESTAMP_COLUMNS = ("order_timestamp", "order_time", "execution_time")
TIME_PARTS = {"hour": hour, "day": weekday, "month": month}
CATEGORICAL_COLUMNS = ("exchange_code", "order_status", "order_type", "side", "symbol")
SYMBOL_CODE = "symbol_encoded"

# The order price is excluded because it leaks the execution price.
FEATURES = (
    *AMOUNT_COLUMNS,
    *(f"{name}_minmax" for name in AMOUNT_COLUMNS),
    *(f"{name}_{part}" for name in TIMESTAMP_COLUMNS for part in TIME_PARTS),
    *(f"{name}_encoded" for name in CATEGORICAL_COLUMNS),
)
FEATURE_VERSION = "1.0"
LEAKAGE_CORRELATION_THRESHOLD = 0.95

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

FEATURES_FILE = "features.parquet"
FEATURE_REGISTRY_FILE = "feature_registry.json"
CATEGORY_CODES_FILE = "category_codes.parquet"
AMOUNT_RANGES_FILE = "amount_ranges.json"


def has_price() -> Column:
    return exceeds(col(TARGET), 0)


def split_by_line_number() -> Column:
    """Assign a 70/15/15 split by line number, so that it is reproducible across runs."""
    bucket = pmod(col(LINE_NO), 20)
    return when(bucket < 14, TRAIN).when(bucket < 17, VALIDATION).otherwise(TEST)


def get_labelled_orders(orders: DataFrame) -> DataFrame:
    """Return the deduplicated orders that have an execution price, with a split column."""
    return drop_duplicate_rows(orders.filter(has_price())).withColumn(
        SPLIT, split_by_line_number()
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes orders, including unseen ones, using fitted category codes and amount ranges."""

    codes: Lookup
    ranges: dict[str, list[float | None]]

    @classmethod
    def fit(cls, orders: DataFrame, folder: str) -> "FeatureEncoder":
        """Fit codes and ranges and save them in ``folder``. Each column's categories are indexed from 0 in sorted order."""

        def save_codes() -> None:
            categories = checkpoint_dataframe(
                value_counts(
                    clean_text_columns(orders, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS
                ).drop("row_count")
            )
            indexed = with_row_number(categories, "code", ["column_name"], ["value"])
            write_dataset(
                indexed.withColumn("code", (col("code") - 1).cast("int")),
                f"{folder}/{CATEGORY_CODES_FILE}",
            )

        spark = orders.sparkSession
        _, summaries = run_concurrently(
            spark, save_codes, lambda: summarize(orders, AMOUNT_COLUMNS)
        )
        ranges = {
            name: [summary.minimum, summary.maximum]
            for name, summary in summaries.items()
        }
        write_document(spark, f"{folder}/{AMOUNT_RANGES_FILE}", ranges)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoder":
        codes = Lookup.measured(read_dataset(spark, f"{folder}/{CATEGORY_CODES_FILE}"))
        return cls(codes, read_document(spark, f"{folder}/{AMOUNT_RANGES_FILE}"))

    def _codes_of(self, name: str) -> Lookup:
        codes = self.codes.rows.filter(col("column_name") == name).select(
            "value", "code"
        )
        codes = codes.toDF("_label", f"{name}_encoded")
        return (
            Lookup(codes, is_small=True)
            if self.codes.is_small
            else Lookup.measured(codes)
        )

    def encode(self, orders: DataFrame, id_column: str = LINE_NO) -> DataFrame:
        """Parse timestamps and add the ``FEATURES``. Missing amounts, invalid times and unseen categories yield nulls."""
        orders = orders.withColumns(
            {name: parse_time(col(name)) for name in TIMESTAMP_COLUMNS}
        )
        for name in CATEGORICAL_COLUMNS:
            keyed = orders.withColumn("_label", tidy_label(col(name)))
            orders = (
                self._codes_of(name)
                .attach(keyed, ["_label"], spread_by=id_column)
                .drop("_label")
            )
        scaled = {
            f"{name}_minmax": min_max_scale(col(name), *self.ranges[name])
            for name in AMOUNT_COLUMNS
        }
        time_parts = {
            f"{name}_{part}": extract(name)
            for name in TIMESTAMP_COLUMNS
            for part, extract in TIME_PARTS.items()
        }
        return round_scaled_columns(orders.withColumns(scaled | time_parts), scaled)


@dataclass(frozen=True)
class FeatureSet:
    """A saved feature dataset and its row count per split."""

    rows: DataFrame
    sizes: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSet":
        registry = read_document(spark, f"{folder}/{FEATURE_REGISTRY_FILE}")
        return cls(
            read_dataset(spark, f"{folder}/{FEATURES_FILE}"), registry["splitSizes"]
        )

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(col(SPLIT) == name)


def prepare_features(orders: DataFrame, folder: str) -> FeatureSet:
    """Write the feature dataset, encoder and feature registry to ``folder``."""
    spark = orders.sparkSession
    # Duplicates affect neither the ranges nor the categories, so the encoder can be fitted before deduplication.
    encoder = FeatureEncoder.fit(orders.filter(has_price()), folder)
    features_df = encoder.encode(get_labelled_orders(orders)).select(
        LINE_NO, SPLIT, TARGET, *FEATURES
    )
    count_exprs = {
        name: count_if(col(SPLIT) == name) for name in (TRAIN, VALIDATION, TEST)
    }
    write_metrics = write_dataset(
        features_df, f"{folder}/{FEATURES_FILE}", totals=count_exprs
    )
    split_sizes = {name: write_metrics[name] for name in count_exprs}
    registry = [
        {
            "name": name,
            "type": dict(features_df.dtypes)[name],
            "version": FEATURE_VERSION,
        }
        for name in FEATURES
    ]
    write_document(
        spark,
        f"{folder}/{FEATURE_REGISTRY_FILE}",
        {"features": registry, "splitSizes": split_sizes},
    )
    log.info("Prepared features: %s", split_sizes)
    return FeatureSet.load(spark, folder)


class Screened(NamedTuple):
    feature: str
    pair_count: int
    abs_correlation: float | None
    is_leak: bool


def screen_for_leakage(df: DataFrame, candidates: tuple[str, ...]) -> list[Screened]:
    """Rank candidates by descending absolute correlation with the target, flagging those above the leakage threshold."""
    results = []
    for (name, _), (pair_count, coefficient) in correlate(
        df, [(name, TARGET) for name in candidates]
    ).items():
        abs_correlation = None if coefficient is None else abs(coefficient)
        results.append(
            Screened(
                name,
                pair_count,
                abs_correlation,
                (abs_correlation or 0) > LEAKAGE_CORRELATION_THRESHOLD,
            )
        )
    return sorted(
        results,
        key=lambda r: (
            1 if r.abs_correlation is None else -round(r.abs_correlation, 6),
            r.feature,
        ),
    )
