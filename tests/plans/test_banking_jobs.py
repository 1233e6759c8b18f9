import json
import math
from datetime import date

import pandas as pd
import pytest

from tallyhouse.plans.banking import audits, customers, ledger, loans, statements
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.tables import SOURCE_COLUMN_NAMES, load_table, table_path
from tests.support.frames import dataframes_equal, collect_sorted

ENTRY_SCHEMA = "entry_id string, account_id string, debit_amount double, credit_amount double, balance double"


def test_missing_entry_causes_mismatch_in_all_later_balances(frame):
    entries = [
        ("E1", "A", 0.1, 0.3, 100.2),
        ("E2", "A", 50.0, None, math.nan),
        ("E3", "A", 0.0, 0.005, 50.21),
    ]
    entries += [
        ("E5", "A", 0.0, 1.0, 41.21),
        ("E6", "A", 0.0, 1.0, 42.21),
        ("E7", "unknown", 1.0, 0.0, 0.0),
    ]
    accounts = frame("account_id string, current_balance double", [("A", 100.0)])
    mismatches = ledger.balance_mismatches(frame(ENTRY_SCHEMA, entries * 2), accounts)
    assert collect_sorted(mismatches) == [
        ("E5", "A", 4121, 5121, -1000),
        ("E6", "A", 4221, 5221, -1000),
    ]


def test_double_entry_totals_include_balanced_postings(frame, tmp_path):
    legs = [
        ("E1", "R1", 0.3, 0.0),
        ("E2", "R1", 0.0, 0.1),
        ("E3", "R1", 0.0, 0.2),
        ("E4", None, 5.0, None),
    ]
    entries = frame(
        "entry_id string, reference_number string, debit_amount double, credit_amount double",
        legs * 2,
    )
    report = ledger.check_double_entry(entries, f"{tmp_path}/unbalanced.parquet")
    assert report == {
        "debit_paise": 530,
        "credit_paise": 30,
        "difference_paise": 500,
        "unbalanced_postings": 1,
    }


def test_ledger_export_writes_parquet_orc_and_control_totals(
    spark, awkward_dir, tmp_path
):
    accounts, entries = (
        load_table(spark, awkward_dir, name) for name in ("accounts", "ledger_entries")
    )
    totals = ledger.export_ledger(accounts, entries, str(tmp_path))
    assert json.loads((tmp_path / ledger.CONTROL_TOTALS_FILE).read_text()) == totals
    for suffix in ("parquet", "orc"):
        assert dataframes_equal(
            read_dataset(spark, f"{tmp_path}/accounts.{suffix}"), accounts
        )
        assert dataframes_equal(
            read_dataset(spark, f"{tmp_path}/ledger_entries.{suffix}"),
            entries.distinct(),
        )


def test_velocity_window_spans_seven_days_and_includes_same_day_rows(frame):
    rows = [
        (i, "A", date(2026, 1, day), 10.0**i, None)
        for i, day in enumerate([8, 1, 7, 8])
    ]
    schema = "line_no bigint, account_no string, txn_date date, withdrawal_amt double, deposit_amt double"
    velocity = statements.transaction_velocity(frame(schema, rows)).select(
        "line_no", "count_7d", "withdrawn_7d"
    )
    assert collect_sorted(velocity) == [
        (0, 3, 1101.0),
        (1, 1, 10.0),
        (2, 2, 110.0),
        (3, 3, 1101.0),
    ]


@pytest.fixture
def bank_files(spark, awkward_dir, tmp_path):
    df = load_table(spark, awkward_dir, "bank_transactions")
    df.withColumnsRenamed(SOURCE_COLUMN_NAMES["bank_transactions"]).write.json(
        f"{tmp_path}/statements.jsonl"
    )
    return f"{tmp_path}/statements.jsonl"


def test_statement_conversion_preserves_all_values(
    spark, awkward_dir, bank_files, tmp_path
):
    statements.convert_statements(spark, bank_files, f"{tmp_path}/table.parquet")
    converted_df = read_dataset(spark, f"{tmp_path}/table.parquet")
    assert dataframes_equal(
        converted_df.drop("txn_month"),
        load_table(spark, awkward_dir, "bank_transactions"),
    )
    assert all(
        row.txn_month == (row.txn_date and row.txn_date.isoformat()[:7])
        for row in converted_df.collect()
    )


def test_statement_conversion_raises_on_dropped_row(
    spark, bank_files, tmp_path, monkeypatch
):
    def write_without_first_row(df, *args):
        write_dataset(df.where("line_no != 1"), *args)

    monkeypatch.setattr(statements, "write_dataset", write_without_first_row)
    with pytest.raises(statements.ControlTotalError):
        statements.convert_statements(spark, bank_files, f"{tmp_path}/table.parquet")


def test_epoch_dates_and_quoted_amounts_are_converted(spark, tmp_path):
    (tmp_path / "bank.jsonl").write_text(
        '{"DATE": 1767225600000, "DEPOSIT AMT": 100}\n{"DEPOSIT AMT": "900.00"}\n'
    )
    totals = statements.convert_statements(
        spark, f"{tmp_path}/bank.jsonl", f"{tmp_path}/table.parquet"
    )
    converted_df = read_dataset(spark, f"{tmp_path}/table.parquet").select(
        "line_no", "txn_date", "txn_month"
    )
    assert totals == {"rows": 2, "deposit_paise": 100_000}
    assert collect_sorted(converted_df) == [
        (1, date(2026, 1, 1), "2026-01"),
        (2, None, None),
    ]


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    ['{"DEPOSIT AMT": "9 lakh"}', '{"DEPOSIT AMT": 500, "BAL', '{"DATE": 20260101}'],
)
def test_statement_conversion_aborts_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "bank.jsonl").write_text('{"DEPOSIT AMT": 100}\n' + line)
    with pytest.raises(statements.ControlTotalError):
        statements.convert_statements(
            spark, f"{tmp_path}/bank.jsonl", f"{tmp_path}/table.parquet"
        )
    assert not (tmp_path / "table.parquet").exists()


def test_screening_reports_customer_count_per_flag(frame, tmp_path):
    schema = """
        customer_id string, first_name string, kyc_status string, annual_income bigint, credit_score int,
        credit_default string"""
    rows = [
        ("1", "", "VERIFIED", 1_000_001, None, "yes"),
        ("2", "", "verified", 1_000_000, 650, None),
    ]
    rows += [("3", "", None, None, 649, None)]
    counts = customers.screen_customers(
        frame(schema, rows), f"{tmp_path}/screened.parquet"
    )
    assert counts == {"rows": 2, "is_verified": 1, "is_high_value": 1, "is_risky": 2}


def test_missing_loan_values_are_imputed_with_medians_of_distinct_applications(
    spark, tmp_path
):
    (tmp_path / "loans.csv").write_text(
        "Loan_ID,Gender,Married,Dependents,Education,Self_Employed,ApplicantIncome,CoapplicantIncome,"
        "LoanAmount,Loan_Amount_Term,Credit_History,Property_Area,Loan_Status\n"
        + "001, Male ,Yes,0,Graduate,No,1000,0,100,360,,Urban,Y\n" * 3
        + "002,,Yes,1,Graduate,No,2001,0,NaN,360,,Urban,N\n"
        + "003, ,Yes,2,Graduate,No,,0,120.5,360,,Urban,\n004,cut off for the test\n"
    )
    assert (
        loans.load_applications(
            spark, f"{tmp_path}/loans.csv", f"{tmp_path}/loans.parquet"
        )["rejectedLines"]
        == 1
    )
    columns = [
        "loan_id",
        "gender",
        "dependents",
        "applicant_income",
        "loan_amount",
        "credit_history",
    ]
    assert collect_sorted(
        read_dataset(spark, f"{tmp_path}/loans.parquet").select(*columns)
    ) == [
        ("001", "Male", "0", 1000.0, 100.0, 0.0),
        ("002", "UNKNOWN", "1", 2001.0, 110.25, 0.0),
        ("003", "UNKNOWN", "2", 1500.5, 120.5, 0.0),
    ]


def test_audit_archive_is_idempotent_and_append_only(spark, tiny_dir, tmp_path):
    findings = pd.read_parquet(
        table_path(tiny_dir, "audit_findings"), dtype_backend="pyarrow"
    )
    findings = findings.rename(columns=SOURCE_COLUMN_NAMES["audit_findings"])
    findings[:100].to_csv(tmp_path / "first.csv", index=False)
    findings[findings.columns[::-1]][50:].to_csv(
        tmp_path / "overlapping.csv", index=False
    )
    archive = tmp_path / "archive"

    def load(name):
        return audits.archive_findings(spark, f"{tmp_path}/{name}.csv", str(archive))[
            "appendedRows"
        ]

    assert load("first") == 100
    initial_files = {path: path.read_bytes() for path in archive.glob("part-*")}
    assert [load("overlapping"), load("first")] == [len(findings) - 100, 0]
    assert all(path.read_bytes() == content for path, content in initial_files.items())
    assert dataframes_equal(
        audits.read_archive(spark, str(archive)),
        load_table(spark, tiny_dir, "audit_findings"),
    )


def test_unnumbered_audit_files_get_consecutive_line_numbers_and_are_archived_once(
    spark, tiny_dir, tmp_path
):
    findings = pd.read_parquet(
        table_path(tiny_dir, "audit_findings"), dtype_backend="pyarrow"
    ).sort_values("line_no")
    findings = findings.drop(columns="line_no").rename(
        columns=SOURCE_COLUMN_NAMES["audit_findings"]
    )

    def load(batch):
        batch.to_csv(tmp_path / "audits.csv", index=False)
        return audits.archive_findings(
            spark, f"{tmp_path}/audits.csv", f"{tmp_path}/archive"
        )["appendedRows"]

    assert [load(findings[:100]), load(findings[100:]), load(findings[:100])] == [
        100,
        len(findings) - 100,
        0,
    ]
    with pytest.raises(ValueError, match="has faults"):
        load(findings.assign(risk="high"))
    assert dataframes_equal(
        audits.read_archive(spark, f"{tmp_path}/archive"),
        load_table(spark, tiny_dir, "audit_findings"),
    )
