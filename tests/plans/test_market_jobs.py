import json
import re
from datetime import date

import pytest

from tallyhouse.plans.market import corrections, expected, job, quotes
from tallyhouse.plans.market.quality import check_bars
from tallyhouse.plans.market.repair import deduplicate_dated_bars
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.tables import load_table, table_path
from tests.support.compare import assert_matches_sql
from tests.support.frames import get_query_plan, dataframes_equal, collect_sorted

# Synthetic data with one issue per line: a duplicate, swapped high/low, a correction, an invalid date, a bad number.
PRICES_CSV = """\
Ticker,Date,Open,High,Low,Close,Volume,Analyst Name
A,2024-01-02,10,12,9,11,500,Maria
A,2024-01-02,10,12,9,11,500,Maria
A,2024-01-03,11,9,12,8.8,2000000.7,Maria
A,2024-1-3,11,12,9,10,2000000,Maria
A,2024-02-30,10,12,9,11,500,Maria
B,2024-01-02,n/a,21,19,20,10000000,Jo
"""


@pytest.fixture
def price_file(tmp_path):
    (tmp_path / "prices.csv").write_text(PRICES_CSV)
    return f"{tmp_path}/prices.csv"


def test_market_job_processes_vendor_file_end_to_end(spark, price_file, tmp_path):
    reports = job.run_market_job(spark, price_file, f"{tmp_path}/out")
    final_df = read_dataset(spark, f"{tmp_path}/out/6_repair/{job.FINAL_BARS_PARQUET}")
    columns = [
        "Ticker",
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        "Analyst Name",
        "neg_value_daily_return",
    ]
    assert collect_sorted(final_df.select(*columns, "volume_category")) == [
        ("A", date(2024, 1, 2), 10.0, 12.0, 9.0, 11.0, "Ma***", 0.0, "LOW"),
        ("A", date(2024, 1, 3), 11.0, 12.0, 9.0, 9.0, "Ma***", 20.0, "MEDIUM"),
        ("B", date(2024, 1, 2), 0.0, 21.0, 19.0, 20.0, "J*", 0.0, "HIGH"),
    ]
    assert dataframes_equal(
        read_dataset(spark, f"{tmp_path}/out/6_repair/{job.FINAL_BARS_JSON}"), final_df
    )
    assert reports["dedupe"] == {"originalRows": 6, "removedRows": 1, "finalRows": 5}
    assert reports["check"]["checks"]["Business Rules"]["examples"][0].startswith(
        "Line 3: high below low"
    )
    report = json.loads((tmp_path / "out/6_repair/processing_report.json").read_text())
    assert (
        report["recordsRemoved"] == 2
        and "Split off 2 negative values of 'price_change'" in report["fixes"]
    )
    assert (
        "Column 'Open': 1 missing values (20.0%)"
        in reports["check"]["checks"]["Completeness"]["issues"]
    )
    assert (report["originalQualityScore"], report["finalQualityScore"]) == (
        "57.1%",
        "100.0%",
    )
    assert {
        row.status_after for row in job.summarize_job(spark, reports).collect()
    } == {"PASS"}


def test_stages_reuse_metrics_from_earlier_writes(spark, tmp_path, passes_over):
    # Synthetic data: valid bars, one bar with no ticker and an outlier volume, and two rows of empty fields.
    valid_lines = [f"C,2024-01-{day:02},10,12,9,11,500,Jo" for day in range(1, 29)]
    edge_case_lines = [",2024-01-02,10,12,9,11,900000000000,Jo", ",,,,,,,", ",,,,,,,"]
    (tmp_path / "prices.csv").write_text(
        PRICES_CSV + "\n".join(valid_lines + edge_case_lines)
    )
    reports = job.run_market_job(spark, f"{tmp_path}/prices.csv", f"{tmp_path}/out")
    etl_path = f"{tmp_path}/out/4_etl/bars.parquet"
    final_path = f"{tmp_path}/out/6_repair/{job.FINAL_BARS_PARQUET}"
    assert [
        passes_over(folder)
        for folder in (f"{tmp_path}/out/3_mask", etl_path, final_path)
    ] == [1, 5, 3]
    assert reports["etl"] == {"rowsRead": 35, "rowsWritten": 35}
    for stage, path in (("check", etl_path), ("rescore", final_path)):
        recomputed_report = check_bars(
            read_dataset(spark, path), zero_is_missing=stage == "check"
        )
        assert recomputed_report["Statistical Outliers"].findings["Volume"] == 1
        assert reports[stage]["checks"] == recomputed_report.to_document()["checks"]


@pytest.mark.parametrize(
    "day, invalid, repeated", [("2024-01-02", 2, 30), ("2024-02-30", 34, 0)]
)
def test_fix_counts_include_dropped_bars(
    spark, frame, tmp_path, day, invalid, repeated
):
    base_rows = [(symbol, day, 12.0, 9.0, 11.0, 1.0) for symbol in ["A", None] * 15]
    bad_rows = [
        ("A", day, 9.0, 12.0, 20.0, 1.0),
        ("A", day, 12.0, 9.0, 11.0, -1.0),
        ("A", None, 9.0, 900.0, 11.0, 0.0),
    ]
    rows = [
        (line_no, *row)
        for line_no, row in enumerate([*base_rows, *bad_rows, (None,) * 6])
    ]
    schema = "line_no bigint, symbol string, date string, high double, low double, close double, price_change double"
    bars_path = f"{tmp_path}/bars.parquet"
    quality_path = f"{tmp_path}/quality.json"
    write_dataset(frame(schema, rows), bars_path)
    assert (
        job.check_stage(spark, bars_path, quality_path)["checks"]["Duplicates"][
            "issueCount"
        ]
        == 30
    )
    report = job.repair_stage(spark, quality_path, bars_path, str(tmp_path))
    assert report["recordsRemoved"] == invalid + repeated
    assert [
        (fix["fix"], fix["column_name"], fix["row_count"]) for fix in report["fixLog"]
    ] == [
        ("swap", "high", 2),
        ("clamp", "close", 1),
        ("split_positive", "price_change", 32),
        ("split_negative", "price_change", 1),
        ("cap", "high", 1),
        ("cap", "low", 0),
        ("cap", "close", 1),
        ("cap", "positive_value_price_change", 3),
        ("cap", "neg_value_price_change", 1),
        ("drop_invalid", "date", invalid),
        ("drop_duplicate", "date", repeated),
    ]


@pytest.mark.parametrize(
    "broken_lines, read_up_to",
    [
        ([None, -3, 7, 7, 99, 100, 101], 100),
        ([1, 2, 3, 4, 101, 10**7], 1_000),
        ([5, 20_000], 100_000),
        ([None, 5, 10**12], None),
    ],
)
def test_example_lookup_pushes_down_line_number_bound(
    spark, frame, tmp_path, monkeypatch, broken_lines, read_up_to
):
    rows = [
        *((n, 1.0) for n in range(10, 30)),
        (30, None),
        *((n, -1.0) for n in reversed(broken_lines)),
    ]
    write_dataset(
        frame("line_no bigint, close double", rows), f"{tmp_path}/bars.parquet"
    )
    bars = read_dataset(spark, f"{tmp_path}/bars.parquet")
    plans = []
    original_collect = type(bars).collect
    monkeypatch.setattr(
        type(bars),
        "collect",
        lambda df: plans.append(get_query_plan(df)) or original_collect(df),
    )
    examples = check_bars(bars)["Business Rules"].examples
    assert examples == tuple(f"Line {n}: negative close" for n in broken_lines[:5])
    pushed_bounds = re.findall(
        r"PushedFilters: .*LessThanOrEqual\(line_no,(\d+)\)", "".join(plans)
    )
    assert pushed_bounds == ([str(read_up_to)] if read_up_to else [])


def test_unclosed_quote_rejects_only_the_affected_line(spark, tmp_path):
    lines = [f"A,2024-01-02,{i}" for i in range(1000)]
    lines[10] = 'A,"2024-01-02,10'
    (tmp_path / "prices.csv").write_text("\n".join(["symbol,date,close", *lines]))
    landing_report = job.run_market_job(
        spark, f"{tmp_path}/prices.csv", f"{tmp_path}/out", stop_after="land"
    )["land"]
    assert (landing_report["rows"], landing_report["rejectedLines"]) == (999, 1)
    assert (
        read_dataset(spark, f"{tmp_path}/out/0_landed/rejected.parquet").first().line
        == lines[10]
    )


def test_job_resumes_after_stop_and_restarts_on_new_input(spark, awkward_dir, tmp_path):
    bars = load_table(spark, awkward_dir, "market_bars")
    source = f"{tmp_path}/prices.csv"
    output = f"{tmp_path}/out"
    write_dataset(bars.limit(5), source)
    assert list(job.run_market_job(spark, source, output, stop_after="profile")) == [
        "land",
        "profile",
    ]

    write_dataset(bars, source)
    partial_reports = job.run_market_job(spark, source, output, stop_after="etl")
    resumed_reports = job.run_market_job(spark, source, output)
    assert (
        resumed_reports["profile"]["timestamp"]
        == partial_reports["profile"]["timestamp"]
    )
    assert_matches_sql(
        read_dataset(spark, f"{output}/6_repair/{job.FINAL_BARS_PARQUET}"),
        expected.FINAL_BARS,
        awkward_dir,
    )


def test_repair_casts_numeric_strings_and_drops_exact_duplicates_without_key_columns(
    spark, tmp_path
):
    (tmp_path / "bars.csv").write_text("close,volume\n5,1.9\n5,1.9\nn/a,2\n")
    quality_report = job.check_stage(
        spark, f"{tmp_path}/bars.csv", f"{tmp_path}/quality.json"
    )
    assert quality_report["checks"]["Data Types"]["findings"] == {
        "close": 1,
        "volume": 1,
    }
    job.repair_stage(
        spark, f"{tmp_path}/quality.json", f"{tmp_path}/bars.csv", str(tmp_path)
    )
    assert collect_sorted(
        read_dataset(spark, f"{tmp_path}/{job.FINAL_BARS_PARQUET}")
    ) == [(1, 5.0, 1.0), (3, 0.0, 2.0)]


def test_deduplication_key_includes_time_column_when_present(frame):
    rows = [
        (1, "A", "2024-01-02", "09:15"),
        (2, "A", "2024-01-02", "09:16"),
        (3, "A", "2024-1-2", "09:16"),
    ]
    bars = frame("line_no bigint, Symbol string, Date string, Time string", rows)
    assert collect_sorted(deduplicate_dated_bars(bars).select("line_no")) == [
        (1,),
        (2,),
    ]


def test_date_repair_is_idempotent(spark, frame, tmp_path):
    raw, once, twice = (
        f"{tmp_path}/{name}.parquet" for name in ("raw", "once", "twice")
    )
    write_dataset(
        frame(
            "trading_date string",
            [("2024-01-05",), ("2024/1/6",), ("7.1.2024",), (None,)],
        ),
        raw,
    )
    assert corrections.repair_dates(spark, raw, once) == {
        "finalRows": 2,
        "changedRows": 1,
        "removedRows": 2,
    }
    assert corrections.repair_dates(spark, once, twice) == {
        "finalRows": 2,
        "changedRows": 0,
        "removedRows": 0,
    }


def test_ingested_quotes_are_counted_and_copied(spark, tiny_dir, tmp_path):
    responses_path = table_path(tiny_dir, "chart_responses")
    report = quotes.ingest_daily_quotes(spark, responses_path, str(tmp_path))
    bars = read_dataset(spark, f"{tmp_path}/{quotes.BARS}")
    assert report["bars"] == bars.count()
    assert collect_sorted(
        read_dataset(spark, report["barsPerSymbol"])
    ) == collect_sorted(bars.groupBy("symbol").count())

    assert (
        quotes.ingest_minute_quotes(spark, responses_path, str(tmp_path))["ticks"] > 0
    )
    assert dataframes_equal(
        *(
            read_dataset(spark, f"{tmp_path}/{name}")
            for name in (quotes.TICKS, quotes.TICKS_COPY)
        )
    )
