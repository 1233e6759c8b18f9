import pytest

from tallyhouse.llm.frames import deduplicate_by_key
from tests.llm.support import TEXT_SCHEMA, by_id, count_shuffles

ROWS = [
    (1, "only"),
    (2, "b"),
    (2, "a"),
    (2, None),
    (3, None),
    (4, "same"),
    (4, "same"),
    (None, "no id"),
]


@pytest.mark.parametrize("many_repeats", [False, True])
def test_deduplicate_by_key_keeps_one_row_per_key(frame, request, many_repeats):
    if many_repeats:
        request.getfixturevalue("as_if_large")
    actual = by_id(deduplicate_by_key(frame(TEXT_SCHEMA, ROWS), "doc_id", "text"))
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        1: "only",
        2: "b",
        3: None,
        4: "same",
    }


def test_deduplicated_plan_has_no_shuffle_with_few_duplicate_keys(frame):
    assert not count_shuffles(
        deduplicate_by_key(frame(TEXT_SCHEMA, ROWS), "doc_id", "text")
    )
