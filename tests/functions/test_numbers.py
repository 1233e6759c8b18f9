import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.functions import numbers
from tests.support.frames import apply

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def reference_round_half_up(value, digits):
    return Decimal(repr(value)).quantize(Decimal(10) ** -digits, ROUND_HALF_UP)


def make_amounts_with_rounding_ties():
    rng = random.Random(1)
    return [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 12), rng.randint(0, 6))
        for _ in range(5000)
    ]


def test_parse_number_accepts_decimal_strings(spark):
    cases = {
        "12": 12.0,
        " -3.5 ": -3.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2e+06": 1.2e6,
        "007": 7.0,
        "1e308": 1e308,
    }
    assert apply(spark, numbers.parse_number, "string", cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid_inputs = [None, "", " ", "nan", "Infinity", "1e400", "1,5", "n/a"]
    invalid_inputs += ["0x1p3", "1d", "1f", "\t5", "5\n", "٣", ".", "1 2"]
    assert apply(spark, numbers.parse_number, "string", invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_truncate_rounds_toward_zero_and_returns_null_on_overflow(spark):
    values = [1.9, -1.9, -(2.0**63), 2.0**63, 1e19, *NON_FINITE_VALUES]
    assert (
        apply(spark, numbers.truncate, "double", values)
        == [1, -1, -(2**63)] + [None] * 6
    )


@pytest.mark.parametrize("digits", [2, 4])
def test_round_half_up_rounds_decimal_ties_away_from_zero(spark, digits):
    values = [1.005, -2.675, 0.00005, *make_amounts_with_rounding_ties()]
    rounded = apply(
        spark, lambda col: numbers.round_half_up(col, digits), "double", values
    )
    assert rounded == [
        float(reference_round_half_up(value, digits)) for value in values
    ]


def test_to_paise_matches_exact_decimal_arithmetic(spark):
    values = [1.005, -0.005, 0.1 + 0.2, *make_amounts_with_rounding_ties()]
    assert apply(spark, numbers.to_paise, "double", values) == [
        int(reference_round_half_up(value, 2) * 100) for value in values
    ]
    assert apply(spark, numbers.to_paise, "double", NON_FINITE_VALUES) == [None] * 4


def test_only_finite_values_exceed_threshold(spark):
    actual = apply(
        spark,
        lambda col: numbers.holds(numbers.exceeds(col, 100)),
        "double",
        [100.01, 100.0, *NON_FINITE_VALUES],
    )
    assert actual == [True] + [False] * 5


def test_clamp_preserves_nulls_and_ignores_missing_bound(spark):
    values = [-5.0, 0.5, 5.0, None]
    assert apply(spark, lambda col: numbers.clamp(col, 0.0, 1.0), "double", values) == [
        0.0,
        0.5,
        1.0,
        None,
    ]
    assert apply(
        spark, lambda col: numbers.clamp(col, None, 1.0), "double", values
    ) == [-5.0, 0.5, 1.0, None]


def test_percentage_rounds_half_up():
    assert numbers.percentage(3, 7, 1) == 42.9
    assert numbers.percentage(1, 800, 2) == 0.13
    assert numbers.percentage(0, 0, 2) is None
