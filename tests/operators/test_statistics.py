import math

import numpy as np
import pytest
from tallyhouse.operators.histograms import compute_histograms
from tallyhouse.operators.statistics import (
    QUARTILES,
    Summary,
    summarize,
    summarize_approx,
)
from tests.support.frames import collect_sorted

ROW_COUNT = 60_002


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(1)
    return {
        "signed": rng.normal(0, 1e3, ROW_COUNT),
        "long_tail": rng.lognormal(0, 20, ROW_COUNT),
        "crowded": 1e9 + rng.normal(0, 1e-3, ROW_COUNT),
        "one_hot_value": np.where(
            rng.random(ROW_COUNT) < 0.4, 0.0, rng.normal(1, 1, ROW_COUNT)
        ),
        "few_values": rng.integers(-2, 3, ROW_COUNT).astype(float),
        "nested_clusters": 1
        + 10.0 ** -rng.integers(1, 15, ROW_COUNT) * rng.random(ROW_COUNT),
    }


@pytest.fixture
def table(frame, columns):
    missing_rows = [
        (missing,) * len(columns) for missing in (None, math.nan, math.inf, -math.inf)
    ]
    return frame(
        ", ".join(f"{name} double" for name in columns),
        [*zip(*columns.values()), *missing_rows],
    )


def test_summaries_and_quartiles_are_exact(table, columns):
    for name, summary in summarize(table, list(columns), quartiles=True).items():
        values = columns[name]
        assert (summary.count, summary.minimum, summary.maximum) == (
            ROW_COUNT,
            values.min(),
            values.max(),
        )
        assert [summary.q1, summary.median, summary.q3] == pytest.approx(
            np.quantile(values, QUARTILES), 1e-15, 0
        )
        assert summary.mean == pytest.approx(values.mean(), rel=1e-9)
        assert [summary.stddev, summary.sample_stddev] == pytest.approx(
            [values.std(), values.std(ddof=1)], rel=1e-4
        )


def test_approx_quartiles_are_input_values_within_rank_error_bound(table, columns):
    for name, summary in summarize_approx(table, list(columns)).items():
        sorted_values = np.sort(columns[name])
        for quantile, estimate in zip(
            QUARTILES, (summary.q1, summary.median, summary.q3)
        ):
            assert (
                estimate
                in sorted_values[
                    round((quantile - 0.001) * ROW_COUNT) : round(
                        (quantile + 0.001) * ROW_COUNT
                    )
                ]
            )


def test_summarizes_constant_single_value_and_empty_columns(frame):
    df = frame(
        "same double, once double, never double",
        [(0.1, 7.0, None)] + [(0.1, None, math.nan)] * 9,
    )
    constant, single_value, empty = summarize(df, df.columns, quartiles=True).values()
    assert constant == Summary(10, 0.1, 0.1, 0.1, 0.0, 0.1, 0.1, 0.1)
    assert (
        single_value.median,
        single_value.sample_stddev,
        single_value.sigma_bounds(sample=True),
    ) == (7.0, None, None)
    assert empty == Summary() == summarize_approx(df, ["never"])["never"]


def test_histograms_keep_empty_bins_and_include_maximum_in_last_bin(frame):
    df = frame(
        "x double, same int, never int",
        [(x, 3, None) for x in (0.0, 1.0, 4.0, math.inf)],
    )
    assert collect_sorted(compute_histograms(df, df.columns, bins=2)) == [
        ("same", 0, 2.5, 3.0, 0),
        ("same", 1, 3.0, 3.5, 4),
        ("x", 0, 0.0, 2.0, 2),
        ("x", 1, 2.0, 4.0, 1),
    ]
