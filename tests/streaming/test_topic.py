import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources import batches
from tallyhouse.streaming import repeats, topic
from tests.support.frames import collect_sorted


def make_order_payload(order_id, day):
    """Return the JSON payload for a synthetic order."""
    return json.dumps(
        {"order_id": order_id, "symbol": "A", "timestamp": f"2026-02-{day} 09:15:00"}
    )


def test_records_are_stored_exactly_once_despite_late_duplicates_and_crash(
    spark, frame, tmp_path, schema_name, monkeypatch
):
    table_name = f"{schema_name}.orders"
    write_receipt = batches.write_document
    malformed_record = (1, 1, "broken for the test")
    first_batch = [
        (0, 0, make_order_payload("1", 18)),
        (1, 0, make_order_payload("1", 18)),
        (0, 3, make_order_payload("2", 18)),
        malformed_record,
    ]
    second_batch = [
        *first_batch,
        (0, 2, make_order_payload("2", 18)),
        (2, 0, make_order_payload("4", 30)),
        *[(0, 4, make_order_payload("3", 19))] * 2,
    ]

    def publish_and_load(records):
        frame(topic.RECORD_SCHEMA, records).write.parquet(
            f"{tmp_path}/topic", mode="append"
        )
        topic.load_topic_files(
            spark, f"{tmp_path}/topic", table_name, f"{tmp_path}/load"
        )

    def crash_on_rejected_log_commit(session, path, receipt):
        if "/rejected/" in path:
            raise OSError("Crash, made up for the test")
        write_receipt(session, path, receipt)

    publish_and_load(first_batch)
    assert spark.table(table_name).count() == 3
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(batches, "write_document", crash_on_rejected_log_commit)
        publish_and_load(second_batch)
    publish_and_load(first_batch)
    assert collect_sorted(topic.stored_offsets(spark, table_name)) == [
        (0, date(2026, 2, 18), 3, 2, 0, 3),
        (0, date(2026, 2, 19), 1, 1, 4, 4),
        (1, date(2026, 2, 18), 1, 1, 0, 0),
        (2, None, 1, 1, 0, 0),
    ]
    assert collect_sorted(
        topic.get_rejected_records_log(spark, f"{tmp_path}/load").read()
    ) == [malformed_record]


def test_late_message_deduplication_reads_only_matching_number_range(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(repeats, "RANGE_BITS", 4)
    for batch_id in range(8):
        in_order_df = spark.range(80 * batch_id, 80 * batch_id + 80, 2, 1).toDF(
            "message_no"
        )
        batch = repeats.MessageBatch(str(tmp_path), in_order_df, batch_id)
        batch.file_numbers()
        assert batch.seen.inputFiles() == []

    receipt_lookups = []
    find_receipt = batches.find_document
    monkeypatch.setattr(
        batches,
        "find_document",
        lambda *args: receipt_lookups.append(args) or find_receipt(*args),
    )
    late_batch = repeats.MessageBatch(
        str(tmp_path), frame("message_no bigint", [(2,), (3,), (640,), (640,)]), 8
    )
    assert collect_sorted(late_batch.first_deliveries(late_batch.messages)) == [
        (3,),
        (640,),
    ]
    assert len(late_batch.seen.inputFiles()) == len(receipt_lookups) == 1
