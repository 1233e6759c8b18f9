import math
from dataclasses import astuple

import pytest

from tallyhouse.operators.statistics import Summary, complete_summaries, summarize
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.statistics import (
    DatasetStatistics,
    read_statistics,
    write_with_statistics,
)
from tests.support.frames import dataframes_equal

SCHEMA = "line_no bigint, `1. open` double, rows int, same double, never double"
COLUMN_NAMES = ["1. open", "rows", "same", "never"]
EDGE_CASE_ROWS = [
    (4, 2.5, None, 0.1, None),
    (4, 2.5, None, 0.1, None),
    (None, math.nan, 7, 0.1, math.nan),
    (-2, -math.inf, None, 0.1, math.inf),
    (9, -40.0, None, None, None),
]


@pytest.mark.parametrize(
    "rows, lines",
    [(EDGE_CASE_ROWS, (5, -2, 9)), ([], (0, None, None))],
    ids=["odd", "empty"],
)
def test_write_time_statistics_match_full_scan(spark, frame, tmp_path, rows, lines):
    df = frame(SCHEMA, rows).repartition(3)
    path = f"{tmp_path}/rows.parquet"
    assert write_with_statistics(df, path, COLUMN_NAMES) == {"rows": len(rows)}
    assert dataframes_equal(read_dataset(spark, path), df)
    stored_stats = read_statistics(spark, path)
    assert stored_stats.lines == lines
    for name, expected_summary in summarize(df, COLUMN_NAMES).items():
        assert astuple(stored_stats.summaries[name]) == pytest.approx(
            astuple(expected_summary), abs=1e-12
        )


def test_statistics_are_invalidated_by_append_or_overwrite(spark, frame, tmp_path):
    df = frame(SCHEMA, EDGE_CASE_ROWS)
    append_path = f"{tmp_path}/added.parquet"
    overwrite_path = f"{tmp_path}/replaced.parquet"
    for path in (append_path, overwrite_path):
        write_with_statistics(df, path, COLUMN_NAMES)
    df.write.parquet(append_path, mode="append")
    write_dataset(df.limit(1), overwrite_path)
    assert (
        read_statistics(spark, append_path)
        == read_statistics(spark, overwrite_path)
        == DatasetStatistics()
    )


def test_computes_only_missing_summaries(frame):
    cached_summaries = {"same": Summary(99), "unwanted": Summary(1)}
    summaries = complete_summaries(
        frame(SCHEMA, EDGE_CASE_ROWS), ["rows", "same"], cached_summaries
    )
    assert list(summaries.items()) == [
        ("rows", Summary(1, 7.0, 7.0, 7.0, 0.0)),
        ("same", Summary(99)),
    ]
