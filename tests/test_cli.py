import json
import re
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.commands import JOBS, QUERIES
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming import expected
from tallyhouse.streaming.monitoring import read_audit_alerts
from tests.support.compare import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for group, jobs in {**JOBS, "query": QUERIES}.items():
        for command in ([], *([name] for name in jobs)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([group, *command, "--help"])
            assert capsys.readouterr().out.startswith(f"usage: tallyhouse {group}")


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == set(QUERIES)


def test_stage_accepts_paths_and_flags_and_prints_report(run, tmp_path):
    (tmp_path / "prices.csv").write_text("close\n1.5\n1.5\n")
    stdout = run(
        "market",
        "profile",
        tmp_path / "prices.csv",
        tmp_path / "report.json",
        "--no-duplicates",
    )
    assert json.loads(stdout) == json.loads((tmp_path / "report.json").read_text())
    assert json.loads(stdout)["dataProfile"]["duplicateCount"] is None


def test_feed_job_accepts_input_path(run, tiny_dir, tmp_path):
    stdout = run(
        "bank",
        "check-double-entry",
        table_path(tiny_dir, "ledger_entries"),
        tmp_path / "unbalanced.csv",
    )
    assert json.loads(stdout)["debit_paise"] > 0


def test_stream_processes_available_files_and_terminates(
    spark, run, awkward_dir, tmp_path
):
    run("stream", "audit-alerts", table_path(awkward_dir, "audit_findings"), tmp_path)
    assert_matches_sql(
        read_audit_alerts(spark, str(tmp_path)), expected.HIGH_RISK_ALERTS, awkward_dir
    )


def test_query_result_is_printed_or_saved(spark, run, tiny_dir, tmp_path):
    assert "avg_audit_risk" in run("query", "audit_risk_summary", tiny_dir)
    options = [
        "--choice",
        "1",
        "--run-date",
        "1900-01-01",
        "--save-as",
        tmp_path / "accounts.csv",
    ]
    run("query", "share_recent_accounts", tiny_dir, *options)
    assert read_dataset(spark, f"{tmp_path}/accounts.csv").columns == ["account_id"]
