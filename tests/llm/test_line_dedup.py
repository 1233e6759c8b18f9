import random

import pytest

from tallyhouse.llm import expected, queries
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tests.llm.support import TEXT_SCHEMA, by_id, with_conflicting_columns
from tests.support.compare import run_sql
from tests.support.frames import get_query_plan


def assert_query_matches_sql(spark, data_dir):
    actual_table = queries.deduplicated_lines(spark, data_dir).toArrow()
    expected_table = run_sql(expected.DEDUPLICATED_LINES_SQL, data_dir)
    assert (
        actual_table.sort_by("doc_id").to_pylist()
        == expected_table.sort_by("doc_id").to_pylist()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, sample_dir)


def test_handles_overlapping_duplicates_and_hot_keys(
    spark, frame, as_if_large, tmp_path
):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefghijk", "", " ", "ab"], k=rng.randint(1, 25)))
        for _ in range(150)
    ]
    frame(TEXT_SCHEMA, enumerate(texts + ["x\ny\nz"] * 500)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_query_matches_sql(spark, str(tmp_path))


def test_handles_edge_case_rows(frame):
    long_text = "\n".join(map(str, range(50_000)))
    texts = [
        None,
        "",
        "a\nb",
        "a\nb",
        "a\nb\nc\nd",
        "a\nb\nc\nd",
        "x\nb\nc\nd\ny",
        "\n\n\n\n",
        f"{long_text}\n{long_text}\nend",
    ]
    df = frame(TEXT_SCHEMA, [*enumerate(texts), (4, "a\nb\nc\nd"), (None, "a\nb\nc")])
    df = with_conflicting_columns(df, "line", "lines", "n_lines", "repeats", "first")
    result_df = remove_repeated_lines(df, carry=("lines", "repeats"))
    assert {doc_id: tuple(row[1:5]) for doc_id, row in by_id(result_df).items()} == {
        0: (None, 0, 0, []),
        1: ("", 1, 0, []),
        2: ("a\nb", 2, 0, []),
        3: ("a\nb", 2, 0, []),
        4: ("a\nb\nc\nd", 4, 0, []),
        5: ("", 4, 4, [(0, 4)]),
        6: ("x\ny", 5, 3, [(1, 4)]),
        7: ("\n\n\n\n", 5, 0, []),
        8: (f"{long_text}\nend", 100_001, 50_000, [(50_000, 100_000)]),
    }
    assert result_df.columns[5:] == ["lines", "repeats"]
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("Python", "Pandas", "InArrow")
    )


def test_handles_empty_input(frame):
    assert remove_repeated_lines(frame(TEXT_SCHEMA, [])).collect() == []


def test_rejects_passthrough_column_that_conflicts_with_output(frame):
    with pytest.raises(ValueError, match="carry"):
        remove_repeated_lines(frame(TEXT_SCHEMA, []), carry=("n_lines",))
