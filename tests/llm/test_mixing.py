from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tallyhouse.llm import mixing, queries
from tests.llm.support import by_id, with_conflicting_columns
from tests.support.frames import largest_task_share, dataframes_equal

SOURCE_SCHEMA = "doc_id bigint, source string"


def make_documents(frame, source_sizes):
    return frame(SOURCE_SCHEMA, enumerate(Counter(source_sizes).elements()))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 30), max_size=12))
def test_pfair_schedule_keeps_lag_below_one_block(shares):
    period = sum(shares)
    block_counts = [0] * len(shares)
    for entry in mixing.schedule_pfair_period(shares):
        assert (
            entry.release <= entry.slot < entry.deadline
            and entry.turn == block_counts[entry.lane]
        )
        block_counts[entry.lane] += 1
        assert all(
            abs(count * period - share * (entry.slot + 1)) < period
            for count, share in zip(block_counts, shares)
        )
    assert block_counts == shares


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 30), max_size=12))
def test_pfair_schedule_can_start_at_any_slot(shares):
    full_schedule = list(mixing.schedule_pfair_period(shares))
    for start in range(len(full_schedule) + 2):
        assert (
            list(mixing.schedule_pfair_period(shares, start)) == full_schedule[start:]
        )


def test_quotas_are_exact_for_long_periods(frame, as_if_large):
    source_sizes = {"a": 70_001, "b": 50_021, "c": 30_011, "d": 5, "e": 2}
    period = sum(source_sizes.values())
    sources = list(source_sizes)
    assert period > max(mixing.MAX_PERIOD, 2 * mixing.BATCH_SLOTS)
    mixed_df = mixing.mix_sources(
        make_documents(frame, source_sizes),
        frame(mixing.QUOTA_SCHEMA, source_sizes.items()),
        block_rows=1,
    )
    rows = mixed_df.filter("selected").orderBy("slot").collect()
    assert Counter(row.source for row in rows) == source_sizes
    assert {(row.source, row.weight) for row in rows} == {
        (source, size / period) for source, size in source_sizes.items()
    }
    actual = [
        (sources.index(row.source), row.block, row.release, row.deadline, row.slot)
        for row in rows
    ]
    assert actual == list(mixing.schedule_pfair_period(list(source_sizes.values())))


def test_weights_convert_to_small_integer_shares():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert mixing.to_integer_shares([1, 1e-12]) == [mixing.MAX_PERIOD, 1]
    with pytest.raises(ValueError, match="not negative"):
        mixing.to_integer_shares([1, -1])


def test_mix_is_earliest_deadline_first_until_source_is_exhausted(frame):
    shares = {"books": 2, "code": 3, "web": 5}
    documents_df = make_documents(frame, {"books": 40, "code": 100, "web": 400})
    rows = mixing.mix_sources(
        documents_df,
        {source: share / 10 for source, share in shares.items()},
        block_rows=4,
    ).collect()

    block_counts = dict.fromkeys(shares, 0)
    expected_order = []
    while block_counts["books"] <= 10:
        released = [
            source
            for source in shares
            if block_counts[source] * 10 // shares[source] <= len(expected_order)
        ]
        source = min(
            released,
            key=lambda source: -(-(block_counts[source] + 1) * 10 // shares[source]),
        )
        expected_order.append((source, block_counts[source]))
        block_counts[source] += 1
    selected = sorted(
        (row.slot, row.source, row.block, row.place) for row in rows if row.selected
    )
    assert selected == [
        (slot, *block, offset)
        for slot, block in enumerate(expected_order[:-1])
        for offset in range(4)
    ]
    assert len({(row.slot, row.place) for row in rows}) == 540
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_skewed_source_is_spread_across_tasks_without_changing_result(frame, set_conf):
    documents_df = make_documents(frame, {"hot": 3000, "cold": 100})
    weights = {"hot": 3, "cold": 1}
    baseline_df = mixing.mix_sources(documents_df, weights).checkpoint()
    set_conf("spark.sql.shuffle.partitions", "13")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_df = mixing.mix_sources(documents_df, weights)
    assert (
        dataframes_equal(baseline_df, repartitioned_df)
        and largest_task_share(repartitioned_df) < 0.3
    )
    assert not dataframes_equal(
        baseline_df, mixing.mix_sources(documents_df, weights, seed=1)
    )


def test_quotas_downsample_large_sources_and_give_tiny_sources_one_block_each(frame):
    documents_df = make_documents(
        frame, {"hot": 3600, "a": 390, "b": 390, "c": 116, "tiny": 3, None: 1}
    )
    quotas = dict(mixing.compute_damped_quotas(documents_df, block_rows=10).collect())
    assert quotas == {"hot": 165, "a": 39, "b": 39, "c": 12, "tiny": 1, None: 1}


def test_long_tail_sources_are_not_downsampled(spark, frame, tmp_path, as_if_large):
    tail_sizes = {f"site{i}": 9 for i in range(1500)} | {None: 9}
    documents_df = make_documents(frame, {"hot": 6000, **tail_sizes})
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    # The mean source size is 12.99, so the hot source is downsampled to sqrt(12.99 * 6000) rows, or 35 blocks.
    expected_counts = {"hot": 35 * 8, **tail_sizes}
    num_slots = 35 + 2 * len(tail_sizes)

    rows = queries.source_mix(spark, str(tmp_path)).filter("selected").collect()
    assert Counter(row.source for row in rows) == expected_counts
    assert {row.slot for row in rows} == set(range(num_slots))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert {row.weight for row in rows if row.source != "hot"} == {2 / num_slots}
    first_slots = {row.source: row.slot for row in rows if row.block == 0}
    assert sorted(tail_sizes, key=first_slots.get) == [
        *sorted(tail_sizes.keys() - {None}),
        None,
    ]

    corpus_df = documents_df.selectExpr(
        "*", "'' AS text", "'en' AS lang", "0L AS n_chars"
    )
    assert (
        Counter(
            row.source
            for row in corpus_pipeline.mix(spark, corpus_df, str(tmp_path)).collect()
        )
        == expected_counts
    )


def test_handles_edge_case_rows(frame):
    df = frame(
        SOURCE_SCHEMA,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (3, "unlisted"),
            (4, ""),
            (5, "muted"),
            (None, "a"),
        ],
    )
    df = with_conflicting_columns(df, "slot", "lane", "block", "count")
    actual = by_id(
        mixing.mix_sources(
            df, {"a": 1, None: 1, "muted": 0, "absent": 1}, slots=6, block_rows=1
        )
    )
    assert (actual[1].slot, sorted(actual[doc_id].slot for doc_id in (2, 3, 4))) == (
        0,
        [2, 5, 8],
    )
    assert (
        actual[5].slot,
        actual[5].weight,
        sum(row.selected for row in actual.values()),
    ) == (None, 0, 3)
    assert not any(row.selected for row in mixing.mix_sources(df, {}).collect())


def test_handles_empty_input(frame):
    empty_df = frame(SOURCE_SCHEMA, [])
    assert (
        mixing.mix_sources(empty_df, mixing.compute_damped_quotas(empty_df)).collect()
        == []
    )


def test_query_schedules_and_selects_every_document_when_sources_are_balanced(
    spark, sample_dir
):
    rows = by_id(queries.source_mix(spark, sample_dir)).values()
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert len({(row.slot, row.place) for row in rows}) == documents_df.count()
    assert all(row.selected for row in rows)
