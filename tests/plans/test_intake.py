import json
from datetime import date

import pytest

from tallyhouse.plans.warehouse.intake import RawFiles, build_lake, take_in
from tallyhouse.plans.warehouse.registration import order_status_summary
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.deliveries import ControlTotalError
from tests.support.frames import collect_sorted

# Synthetic data with intentionally malformed lines.
STATEMENTS_JSONL = """\
truncated
{"Account No": "007", "DATE": 1767225600000, "VALUE DATE": 86400000, "DEPOSIT AMT": 100.5}
{"Account No": "007", "DATE": "2026-01-02", "DEPOSIT AMT": "900.00", "CHQ.NO.": ""}
{"Account No": "007", "DEPOSIT AMT": 5
"""
WATCHLIST_CSV = 'Symbol,Company\nA,"Ä, Ltd."\n"B,cut off\nC,\nC,\n'


def test_ingestion_registers_tables_and_reports_control_totals(
    spark, tmp_path, schema_name
):
    (tmp_path / "bank").write_text(STATEMENTS_JSONL)
    (tmp_path / "symbols").write_text(WATCHLIST_CSV)
    sources = [RawFiles(f"{tmp_path}/bank", "json", "bank_transactions")]
    sources += [RawFiles(f"{tmp_path}/symbols", "csv", "watchlist")]
    (tmp_path / "list.json").write_text(
        json.dumps([source._asdict() for source in sources])
    )

    first_run, second_run = (
        collect_sorted(
            take_in(spark, f"{tmp_path}/list.json", f"{tmp_path}/lake", schema_name)
        )
        for _ in range(2)
    )
    totals = {row[1]: row[2:] for row in first_run}
    assert first_run == second_run and len(first_run) == 10
    assert totals["deposit_amt"] == (2, 2, 0, 0.0, 1000.5) and totals["value_date"] == (
        2,
        2,
        1,
        50.0,
        1.0,
    )
    assert totals["company"] == (3, 1, 2, pytest.approx(200 / 3), 7.0)
    stored_df = spark.table(f"{schema_name}.bank_transactions").select(
        "account_no", "txn_date", "chq_no"
    )
    assert collect_sorted(stored_df) == [
        ("007", date(2026, 1, 1), None),
        ("007", date(2026, 1, 2), ""),
    ]
    rejected_df = read_dataset(spark, f"{tmp_path}/lake/rejected/watchlist.parquet")
    assert collect_sorted(rejected_df.select("line")) == [('"B,cut off',)]


@pytest.mark.parametrize(
    "content",
    ['{"DEPOSIT AMT": "1,000"}\n', '{}\n[{"DEPOSIT AMT": 1}, {"DEPOSIT AMT": 2}]\n'],
)
def test_ingestion_fails_on_deposit_total_or_record_count_mismatch(
    spark, tmp_path, schema_name, content
):
    (tmp_path / "bank").write_text(content)
    with pytest.raises(ControlTotalError):
        build_lake(
            spark,
            [RawFiles(f"{tmp_path}/bank", "json", "bank_transactions")],
            f"{tmp_path}/lake",
            schema_name,
        )


def test_status_summary_treats_empty_strings_as_null_and_skips_invalid_prices(frame):
    orders = [
        ("FILLED", "10"),
        ("FILLED", "10.25"),
        ("FILLED", "NaN"),
        ("", "3"),
        (None, None),
        ("filled", "n/a"),
    ]
    summary = order_status_summary(
        frame("order_status string, order_price string", orders)
    )
    assert collect_sorted(summary) == [
        (None, 2, 3.0),
        ("FILLED", 3, 10.13),
        ("filled", 1, None),
    ]
