import math

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import dedupe
from tests.support.frames import dataframes_equal, collect_sorted


@pytest.fixture
def look_alikes(frame):
    """Return rows where lines 7-9 duplicate lines 1, 2 and 5. The rest differ only in null or character placement."""
    rows = [
        (9, None, "ab", 0.0),
        (1, "ab", None, math.nan),
        (2, "ab", None, None),
        (3, "ab", "", None),
        (4, "a", "b", None),
        (5, None, "ab", -0.0),
        (6, None, "ab", None),
        (7, "ab", None, math.nan),
        (8, "ab", None, None),
    ]
    return frame("line_no bigint, `a.b` string, c string, x double", rows).repartition(
        3
    )


def test_deduplication_keeps_first_occurrence(look_alikes):
    deduplicated_df = dedupe.drop_duplicate_rows(look_alikes)
    assert collect_sorted(deduplicated_df.select("line_no")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert dataframes_equal(
        dedupe.drop_duplicate_rows(deduplicated_df), deduplicated_df
    )


def test_fingerprint_deduplication_matches_row_equality(look_alikes):
    counts_df = dedupe.deduplicate_with_counts(look_alikes).select(
        "line_no", dedupe.COPY_COUNT_COLUMN
    )
    assert collect_sorted(counts_df) == [(1, 2), (2, 2), (3, 1), (4, 1), (5, 2), (6, 1)]


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_deduplication_by_key_keeps_whole_row_including_nulls(frame, value_type):
    df = frame(
        "line_no bigint, key string, value int",
        [(2, "a", 5), (1, "a", None), (4, None, 7), (3, None, 6)],
    )
    df = df.withColumn("value", col("value").cast(value_type))
    assert dataframes_equal(
        dedupe.keep_first_row_per_key(df, ["key"]), df.filter("line_no IN (1, 3)")
    )
    assert dataframes_equal(
        dedupe.latest_per_key(df, ["key"], "line_no"), df.filter("line_no IN (2, 4)")
    )


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_versions(frame):
    rows = [
        (1, "a", None),
        (2, "a", "FILLED"),
        (3, "a", "FILLED"),
        (4, None, "X"),
        (5, None, "X"),
        (6, "b", "X"),
    ]
    duplicate_keys_df = dedupe.find_duplicate_keys(
        frame("line_no bigint, key string, status string", rows), ["key"], "status"
    )
    assert collect_sorted(duplicate_keys_df) == [
        (None, 2, 1, 4, "X"),
        ("a", 3, 2, 1, None),
    ]
