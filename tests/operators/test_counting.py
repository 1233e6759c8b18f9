import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators import counting
from tallyhouse.operators.counting import RowCounts
from tallyhouse.sources.datasets import materialize
from tests.support.frames import collect_sorted


@pytest.mark.parametrize(
    "values", [[], [None, None, *range(70), *range(0, 70, 3)]], ids=["empty", "repeats"]
)
def test_counts_many_conditions_with_and_without_duplicate_count(frame, values):
    df = frame("line_no bigint, x int", enumerate(values))
    conditions = {limit: col("x") < limit for limit in range(70)}
    expected_counts = {
        limit: sum(value is not None and value < limit for value in values)
        for limit in conditions
    }
    assert counting.tally(df, conditions) == RowCounts(
        len(values), None, expected_counts
    )
    duplicate_count = len(values) - len(set(values))
    assert counting.tally_with_duplicates(df, conditions) == RowCounts(
        len(values), duplicate_count, expected_counts
    )


@pytest.mark.parametrize("values", [[], [None, None, 1, 1, 5]], ids=["empty", "odd"])
def test_observed_counts_need_no_extra_scan_unless_input_is_empty(
    frame, tmp_path, passes_over, values
):
    df = materialize(
        frame("line_no bigint, x int", enumerate(values)), f"{tmp_path}/rows.parquet"
    )
    conditions = {
        "small": col("x") < 3,
        ("null", "x"): col("x").isNull(),
        "never": lit(False),
    }
    observed = counting.ObservedRowCounts(df, conditions)
    assert observed.rows.select("x").distinct().count() == len(set(values))
    counts = observed.result(len(values))
    assert passes_over(f"{tmp_path}/rows.parquet") == (1 if values else 2)
    assert counts == counting.tally(df, conditions)


def test_rows_scanned_twice_are_counted_once(spark):
    observed = counting.ObservedRowCounts(
        spark.range(0, 100, 1, 4), {"small": col("id") < 30}
    )
    # A global sort scans its input twice: the first scan samples the range partition boundaries.
    observed.rows.orderBy(col("id") % 7).collect()
    assert observed.result(100) == RowCounts(100, None, {"small": 30})


def test_value_is_dominant_only_above_80_percent(frame):
    df = frame("a string, b string", [("x", None)] * 8 + [("", None), (None, "y")])
    assert collect_sorted(counting.value_shares(df, ["a", "b"])) == [
        ("a", None, 1, 10.0, False),
        ("a", "", 1, 10.0, False),
        ("a", "x", 8, 80.0, False),
        ("b", None, 9, 90.0, True),
        ("b", "y", 1, 10.0, False),
    ]
    assert counting.most_frequent_values(df, ["a", "b"]) == {
        "a": ("x", 8),
        "b": (None, 9),
    }
