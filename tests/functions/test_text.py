from tallyhouse.functions import text
from tests.support.frames import apply


def test_half_mask_counts_code_points_and_is_idempotent(spark):
    cases = {
        "BUY": "B**",
        "SELL": "SE**",
        "a": "*",
        "": "",
        None: None,
        "é": "e*",
        " a\nb": " a**",
    }
    cases["\U0001d518\U0001d519\U0001d51a"] = "\U0001d518**"
    assert apply(spark, text.half_mask, "string", cases) == list(cases.values())
    assert apply(spark, text.half_mask, "string", cases.values()) == list(
        cases.values()
    )


def test_half_mask_masks_numbers_as_strings(spark):
    assert apply(spark, text.half_mask, "bigint", [12345]) == ["12***"]


def test_label_normalization_trims_only_spaces(spark):
    labels = apply(spark, text.tidy_label, "string", [" buy ", "\tbuy", "  ", "", None])
    assert labels == ["buy", "\tbuy", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_is_free_text_requires_min_length_and_a_letter(spark):
    texts = ["a" * 21, "1" * 20 + "ж", "a" * 20, "1" * 21, "\U0001d518" * 20]
    assert apply(spark, text.is_free_text, "string", texts) == [
        True,
        True,
        False,
        False,
        False,
    ]
