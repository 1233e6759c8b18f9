"""Test that streaming results are unaffected by out-of-order rows across micro-batches or by restarts after failure."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources import batches
from tallyhouse.sources.tables import SCHEMAS, load_table, table_path
from tallyhouse.streaming import expected, ingest, monitoring, orders
from tallyhouse.streaming.files import read_file_stream
from tests.support.compare import assert_matches_sql
from tests.support.frames import dataframes_equal


@pytest.fixture
def run_with_two_crashes(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a job runner that reads one file per micro-batch and restarts after two injected crashes.

    The job fails just before writing a receipt (commit marker) for batch 1, and just after writing one for batch 2.
    """
    write_receipt = batches.write_document
    pending_crashes = [("before", 1), ("after", 2)]

    def crash_if_scheduled(*crash_point):
        if pending_crashes and pending_crashes[0] == crash_point:
            raise OSError(f"Crash {pending_crashes.pop(0)}, made up for the test")

    def write_or_crash(session, path, receipt):
        crash_if_scheduled("before", receipt[batches.BATCH])
        write_receipt(session, path, receipt)
        crash_if_scheduled("after", receipt[batches.BATCH])

    def run_job(job, feed):
        stream_df = read_file_stream(
            spark, table_path(awkward_dir, feed), SCHEMAS[feed], files_per_batch=1
        )
        while pending_crashes:
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                job(stream_df, str(tmp_path))
        job(stream_df, str(tmp_path))
        return str(tmp_path)

    monkeypatch.setattr(batches, "write_document", write_or_crash)
    return run_job


def test_each_message_is_landed_or_rejected_exactly_once(
    spark, awkward_dir, run_with_two_crashes
):
    output_dir = run_with_two_crashes(orders.consume_orders, "order_messages")
    landed_df = orders.get_landed_orders_log(spark, output_dir).read()
    assert_matches_sql(landed_df, expected.ACCEPTED_ORDERS, awkward_dir)
    unmatched_df = load_table(spark, awkward_dir, "order_messages").join(
        landed_df, "message_no", "left_anti"
    )
    assert dataframes_equal(
        orders.get_rejected_messages_log(spark, output_dir).read(),
        unmatched_df.drop("message_key").distinct(),
    )


def test_per_batch_violation_counts_sum_to_totals(
    spark, awkward_dir, run_with_two_crashes
):
    checked_log = orders.get_checked_orders_log(
        spark, run_with_two_crashes(orders.check_live_orders, "order_messages")
    )
    assert_matches_sql(checked_log.read(), expected.CHECKED_ORDERS, awkward_dir)
    receipts = list(map(checked_log.receipt, checked_log.finished()))
    for violation in orders.VIOLATION_COLUMNS:
        assert (
            sum(receipt[violation] for receipt in receipts)
            == checked_log.read().filter(violation).count()
        )


def test_order_state_uses_highest_message_number_regardless_of_arrival_order(
    spark, awkward_dir, run_with_two_crashes
):
    output_dir = run_with_two_crashes(orders.track_order_states, "order_messages")
    assert_matches_sql(
        orders.get_order_states_table(spark, output_dir).read(),
        expected.ORDER_STATES,
        awkward_dir,
    )


def test_late_messages_are_counted_once_in_their_minute_window(
    spark, awkward_dir, run_with_two_crashes
):
    output_dir = run_with_two_crashes(orders.track_minute_stats, "order_messages")
    assert_matches_sql(
        orders.read_minute_stats(spark, output_dir),
        expected.MINUTE_STATISTICS,
        awkward_dir,
    )


def test_large_transactions_are_counted_exactly_once(
    spark, awkward_dir, run_with_two_crashes
):
    output_dir = run_with_two_crashes(
        monitoring.watch_large_transactions, "bank_transactions"
    )
    records_df = monitoring.get_large_transactions_table(spark, output_dir).read()
    assert_matches_sql(records_df, expected.LARGE_TRANSACTION_RECORDS, awkward_dir)


def copy_files_incrementally(table_dir, landing_dir):
    """Copy files to ``landing_dir`` one at a time, yielding its path after each copy and once more with no new file."""
    landing_dir.mkdir()
    for path in sorted(Path(table_dir).iterdir()):
        shutil.copy(path, landing_dir)
        yield str(landing_dir)
    yield str(landing_dir)


def test_audit_alerts_are_not_duplicated_across_runs(spark, awkward_dir, tmp_path):
    for landing_dir in copy_files_incrementally(
        table_path(awkward_dir, "audit_findings"), tmp_path / "landing"
    ):
        monitoring.raise_audit_alerts(
            read_file_stream(spark, landing_dir, SCHEMAS["audit_findings"]),
            str(tmp_path),
        )
    assert_matches_sql(
        monitoring.read_audit_alerts(spark, str(tmp_path)),
        expected.HIGH_RISK_ALERTS,
        awkward_dir,
    )


def test_incremental_ingestion_loads_each_file_once_despite_failed_run(
    spark, awkward_dir, tmp_path, schema_name
):
    landing_dir = tmp_path / "landing"
    table_name = f"{schema_name}.ledger"
    first_file, *remaining_files = sorted(
        Path(table_path(awkward_dir, "ledger_entries")).iterdir()
    )

    def run_ingestion():
        return ingest.ingest_new_files(
            spark,
            str(landing_dir),
            SCHEMAS["ledger_entries"],
            table_name,
            f"{tmp_path}/checkpoint",
        )

    landing_dir.mkdir()
    shutil.copy(first_file, landing_dir)
    run_ingestion()
    shutil.copy(remaining_files[0], landing_dir)
    (landing_dir / remaining_files[1].name).write_text("corrupted for the test")
    with pytest.raises(StreamingQueryException):
        run_ingestion()
    shutil.copy(remaining_files[1], landing_dir)
    assert run_ingestion() == run_ingestion()
    assert dataframes_equal(
        spark.table(table_name), load_table(spark, awkward_dir, "ledger_entries")
    )


def test_csv_ingestion_rejects_only_the_line_with_an_unclosed_quote(
    spark, tmp_path, schema_name
):
    lines = [f"{i},plain" for i in range(1000)]
    lines[10] = '"10,plain'
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/rows.csv").write_text("\n".join(["no,remark", *lines]))
    schema = "no int, remark string"
    table_name = f"{schema_name}.rows"
    report = ingest.ingest_new_files(
        spark,
        f"{tmp_path}/landing",
        schema,
        table_name,
        f"{tmp_path}/checkpoint",
        "csv",
    )
    assert (report["rowCount"], report["rejectedLines"]) == (999, 1)
