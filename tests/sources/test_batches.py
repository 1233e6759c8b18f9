import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyhouse.sources.batches import BatchLog, KeyedTable, CommitLog
from tests.support.frames import get_query_plan, collect_sorted

SCHEMA = "key string, amount bigint"


def test_batch_is_visible_only_after_commit_and_never_rewritten(spark, frame, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(log.read()) == []
    commit = log.append(0, frame(SCHEMA, [("a", 1)]), total=F.sum("amount"))
    assert (
        log.append(0, frame(SCHEMA, [("replayed", 9)]))
        == commit
        == {"batch": 0, "rows": 1, "total": 1}
    )

    frame(SCHEMA, [("stopped halfway", 9)]).write.parquet(f"{tmp_path}/batch=1")
    assert collect_sorted(log.read()) == [("a", 1)]
    log.append(1, frame(SCHEMA, [("b", 2)]))
    assert collect_sorted(log.read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 64, 1000])
def test_committed_batches_are_found_in_logarithmic_lookups(
    spark, tmp_path, monkeypatch, count
):
    lookups = []
    monkeypatch.setattr(
        CommitLog,
        "receipt",
        lambda _, batch_no: lookups.append(batch_no) or batch_no < count or None,
    )
    assert CommitLog(spark, str(tmp_path)).finished() == range(count)
    assert len(lookups) <= 2 * count.bit_length() + 1


@pytest.fixture
def table(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return KeyedTable(
        spark, str(tmp_path), SCHEMA, coalesce(F.ascii("key"), lit(0)), sum_by_key
    )


def test_upserts_accumulate_correctly_across_replays_and_empty_batches(frame, table):
    assert collect_sorted(table.read()) == []
    for batch_no, changes in enumerate(
        [[("a", 1), (None, 1)], [], [("a", 2)], [("b", 4)], [(None, 8)], [("a", 16)]]
    ):
        assert table.next_batch_no() == batch_no
        table.upsert(batch_no, frame(SCHEMA, changes))
        table.upsert(batch_no, frame(SCHEMA, changes))
    assert collect_sorted(table.read()) == [(None, 9), ("a", 19), ("b", 4)]
    assert "Exchange" not in get_query_plan(table.read())


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(frame, table, tmp_path):
    table.upsert(0, frame(SCHEMA, [("a", 1), ("b", 1)]))
    (unaffected_file,) = (tmp_path / "rows/part=98").glob("part-*")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_text("corrupted for the test")
    table.upsert(1, frame(SCHEMA, [("a", 2)]))
    unaffected_file.write_bytes(original_bytes)
    assert (
        collect_sorted(table.read()) == [("a", 3), ("b", 1)]
        and len(table.read().inputFiles()) == 2
    )


@pytest.mark.parametrize("step", ["staged", "applied"])
def test_interrupted_upsert_is_applied_exactly_once(frame, table, monkeypatch, step):
    def commit_or_fail(commit_log, batch_no, original_commit=CommitLog.sign):
        if commit_log.folder.endswith(step):
            raise OSError("Crash, made up for the test")
        return original_commit(commit_log, batch_no)

    table.upsert(0, frame(SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "sign", commit_or_fail)
        table.upsert(1, frame(SCHEMA, [("a", 2)]))
    for batch_no in range(table.next_batch_no(), 3):
        table.upsert(batch_no, frame(SCHEMA, [("a", 2**batch_no)]))
    assert collect_sorted(table.read()) == [("a", 7)]
