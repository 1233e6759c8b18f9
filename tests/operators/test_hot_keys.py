"""Test that windows and joins stay correct and balanced across tasks when one hot key holds half of the rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, repeat

from tallyhouse.operators import sequences
from tallyhouse.operators.joins import Lookup, salted_join
from tests.support.frames import (
    largest_task_share,
    get_query_plan,
    dataframes_equal,
    collect_sorted,
)

SCHEMA = "line_no bigint, key string, day int, value bigint"


@pytest.fixture
def eight_tasks(as_if_large, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_skewed_rows(hot_key):
    rng = random.Random(1)
    keys = [hot_key] * 100 + [None, "", *(f"key {i}" for i in range(98))]
    days = [None, *range(30)]
    values = [None, *range(-3, 4)]
    line_numbers = rng.sample(range(-5000, 50_000), 4000)
    return [
        (line_no, rng.choice(keys), rng.choice(days), rng.choice(values))
        for line_no in line_numbers
    ]


def walk(rows):
    """Yield each line number with its expected lag, running total and row number, computed sequentially per key."""
    values_by_key = defaultdict(list)
    for line_no, key, _, value in sorted(
        rows, key=lambda row: (-1 if row[2] is None else row[2], row[0])
    ):
        previous = values_by_key[key][-1] if values_by_key[key] else None
        values_by_key[key].append(value)
        yield line_no, previous, sum(filter(None, values_by_key[key])), len(
            values_by_key[key]
        )


@pytest.mark.parametrize("hot_key", ['the "hot" \U0001d518 key', None])
def test_window_results_are_correct_across_hot_key_segments(
    frame, eight_tasks, hot_key
):
    rows = make_skewed_rows(hot_key)
    df = frame(SCHEMA, rows).repartition(4)
    window_args = (["key"], ["day", "line_no"])
    results = (
        sequences.with_lag(df, "result", col("value"), *window_args),
        sequences.with_running_totals(df, {"result": col("value")}, *window_args),
        sequences.with_row_number(df, "result", *window_args),
    )
    for index, result_df in enumerate(results, start=1):
        assert collect_sorted(result_df.select("line_no", "result")) == sorted(
            (row[0], row[index]) for row in walk(rows)
        )
        assert largest_task_share(result_df) < 0.3


def test_inaccurate_skew_hint_does_not_change_results(frame, eight_tasks):
    rows = make_skewed_rows("hot")
    df = frame(SCHEMA, rows).repartition(4)
    skew_hint_df = frame(SCHEMA, make_skewed_rows("key 7"))
    numbered_df = sequences.with_row_number(
        df, "result", ["key"], ["day", "line_no"], skew_hint_df
    )
    assert collect_sorted(numbered_df.select("line_no", "result")) == sorted(
        (row[0], row[3]) for row in walk(rows)
    )


@pytest.mark.parametrize("step", [1, 7], ids=["without gaps", "with gaps"])
def test_line_rank_is_distributed_across_tasks(spark, eight_tasks, step):
    line_numbers = range(-10, 3000 * step, step)
    ranked_df = sequences.with_line_rank(
        spark.range(-10, 3000 * step, step, 8).toDF("line_no"), "rank"
    )
    assert collect_sorted(ranked_df) == [
        (line_no, rank) for rank, line_no in enumerate(line_numbers, start=1)
    ]
    assert largest_task_share(ranked_df) < 0.3
    assert ("Exchange" in get_query_plan(ranked_df)) == (step > 1)


@pytest.mark.parametrize(
    "line_numbers", [[], [None, None, -4, 7, 7, *range(10, 900, 3), 10**15]]
)
def test_line_rank_handles_null_duplicate_and_outlier_line_numbers(
    frame, eight_tasks, line_numbers
):
    df = frame("line_no bigint", [(line_no,) for line_no in reversed(line_numbers)])
    ranked_df = sequences.with_line_rank(df, "rank")
    assert collect_sorted(ranked_df) == [
        (line_no, rank) for rank, line_no in enumerate(line_numbers, start=1)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(frame, eight_tasks, how):
    facts_df = frame(SCHEMA, make_skewed_rows("hot"))
    lookup_df = frame(
        "key string, label int",
        [("hot", -1), (None, -2), *((f"key {i}", i) for i in range(5, 120))],
    )
    joined_df = salted_join(
        facts_df, lookup_df, ["key"], spread_by="line_no", keep_unmatched=how == "left"
    )
    assert dataframes_equal(joined_df, facts_df.join(lookup_df, "key", how))
    assert (
        largest_task_share(joined_df)
        < 0.3
        < largest_task_share(facts_df.join(lookup_df, "key", how))
    )


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    labels_df = spark.range(1000).withColumn("label", col("id").cast("string"))
    long_labels_df = labels_df.withColumn("label", repeat("label", 20_000))
    assert "Broadcast" in get_query_plan(
        Lookup.measured(labels_df).attach(spark.range(10), ["id"], "id")
    )
    assert "Broadcast" not in get_query_plan(
        Lookup.measured(long_labels_df).attach(spark.range(10), ["id"], "id")
    )
