import json
import math

import pytest

from tallyhouse.operators.cleaning import cast_to_numbers_or_zero, fill_with_medians
from tallyhouse.operators.pii import mask_columns
from tallyhouse.operators.profiling import (
    Profile,
    profile_string_table,
    profile_typed_table,
)
from tallyhouse.operators.scaling import with_scaled_columns
from tallyhouse.operators.statistics import Summary
from tallyhouse.plans.recommendations import (
    recommend_order_steps,
    recommend_price_steps,
)
from tests.support.frames import collect_sorted


@pytest.fixture
def typed_profile(frame):
    rows = [
        (1, "BUY", "ok", 0, math.nan, True),
        (2, "BUY", "ok", 0, math.nan, True),
        (3, " ", "", None, 2.0, False),
        (4, "SELL", "a made-up remark of some length", None, 4.0, None),
        (5, "SELL", "ok", None, math.inf, False),
    ]
    return profile_typed_table(
        frame(
            "line_no bigint, side string, note string, lots int, price double, late boolean",
            rows,
        )
    )


def test_string_columns_infer_most_common_type_with_first_seen_tiebreak(frame):
    rows = [
        (2, "1", "x", None),
        (1, "1.0", " 7 ", ""),
        (3, "2", "nan", "5"),
        (4, "2e0", "-3", None),
    ]
    profile = profile_string_table(
        frame("line_no bigint, `1. open` string, user_no string, sparse string", rows)
    )
    assert [
        (c.data_type, c.value_type, c.null_count, c.is_pii) for c in profile.columns
    ] == [
        ("double", "double", 0, False),
        ("integer", "integer", 0, True),
        ("null", "integer", 3, False),
    ]
    assert profile.columns[1].numbers == Summary(2, -3.0, 7.0, 2.0, 5.0)


def test_typed_columns_are_profiled(typed_profile):
    assert (typed_profile.row_count, typed_profile.duplicate_count) == (5, 1)
    assert [(c.data_type, c.null_count) for c in typed_profile.columns] == [
        ("string", 0),
        ("string", 1),
        ("null", 3),
        ("double", 3),
        ("boolean", 1),
    ]
    assert typed_profile.pii_columns == ["side", "note"]
    assert typed_profile.summaries["price"] == Summary(
        2, 2.0, 4.0, 3.0, 1.0, 2.5, 3.0, 3.5
    )


def test_profile_round_trips_through_json(typed_profile):
    assert (
        Profile.from_document(json.loads(json.dumps(typed_profile.to_document())))
        == typed_profile
    )


def test_recommends_steps_from_profile(frame, typed_profile):
    assert [
        (step.process, step.finding) for step in recommend_order_steps(typed_profile)
    ][1:-2] == [
        ("DEDUPLICATION", 1),
        ("ETL_CLEAN", 4),
        ("PII_MASKING", 2),
    ]
    clean_profile = profile_typed_table(
        frame("line_no bigint, price double", [(1, 1.0), (2, 2.0)])
    )
    assert [step.required for step in recommend_order_steps(clean_profile)] == [
        True,
        False,
        True,
        True,
    ]
    assert [step.required for step in recommend_price_steps(clean_profile)] == [
        True,
        False,
        True,
        False,
        True,
        True,
    ]


def test_masking_ignores_missing_columns(frame):
    assert collect_sorted(
        mask_columns(frame("a string, b string", [("abcd", "abcd")]), ["b", "c"])
    ) == [("abcd", "ab**")]


def test_casts_count_columns_to_integers_and_invalid_values_to_zero(frame):
    df = frame("price string, `Trade Count` string", [("1.9", "-1.9"), ("n/a", None)])
    assert collect_sorted(cast_to_numbers_or_zero(df, df.columns)) == [
        (0.0, 0),
        (1.9, -1),
    ]


def test_imputes_median_with_fallback_to_mean_then_zero(frame):
    summaries = {
        "a": Summary(mean=5.0, median=0.0),
        "b": Summary(mean=5.0),
        "c": Summary(),
    }
    df = frame("a double, b string, c int", [(math.nan, "many", None)])
    assert collect_sorted(fill_with_medians(df, summaries)) == [(0.0, 5.0, 0.0)]


def test_constant_column_has_size_class_but_null_scaled_values(frame):
    df = frame("x double", [(4.0,), (None,)])
    scaled_df = with_scaled_columns(df, {"x": Summary(1, 4.0, 4.0, 4.0, 0.0)})
    assert collect_sorted(scaled_df) == [
        (None, None, None, None),
        (4.0, None, None, "MEDIUM"),
    ]
