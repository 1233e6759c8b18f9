"""Repair transformed bars: fix price ranges, split signed columns, cap outliers, drop invalid dates and deduplicate."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from tallyhouse.functions.columns import column, numeric_columns, text_columns
from tallyhouse.functions.numbers import clamp
from tallyhouse.operators.cleaning import cast_to_doubles, cast_to_numbers_or_zero
from tallyhouse.operators.counting import ObservedRowCounts, RowCounts
from tallyhouse.operators.dedupe import keep_first_row_per_key
from tallyhouse.operators.outliers import cap_columns, outlier_conditions, sigma_bounds
from tallyhouse.operators.statistics import Bounds, Summary, summarize
from tallyhouse.plans.market.roles import Roles, day_in, key_columns
from tallyhouse.plans.market.transform import (
    DATE_PARTS,
    DERIVED_MEASURES,
    SIGNED_MEASURES,
)

SIGN_FLAG_PREFIX = "is_positive_"
UNCAPPED_PREFIX = "_uncapped_"
SWAP = "swap"
CLAMP = "clamp"
SPLIT_POSITIVE = "split_positive"
SPLIT_NEGATIVE = "split_negative"
CAP = "cap"
DROP_INVALID = "drop_invalid"
DROP_DUPLICATE = "drop_duplicate"


def find_numeric_string_columns(bars: DataFrame) -> list[str]:
    expected_numeric = {*Roles.of(bars).measures, *DERIVED_MEASURES, *DATE_PARTS}
    return [name for name in text_columns(bars) if name in expected_numeric]


def cast_numeric_strings(bars: DataFrame) -> DataFrame:
    """Cast numeric columns that were read as strings, e.g. from a CSV file."""
    names = find_numeric_string_columns(bars)
    typed_bars = cast_to_numbers_or_zero(
        bars, [name for name in names if name not in DATE_PARTS]
    )
    return typed_bars.withColumns(
        {name: column(name).try_cast("int") for name in names if name in DATE_PARTS}
    )


def _corrected_prices(roles: Roles) -> dict[str, Column]:
    if not (roles.high and roles.low):
        return {}
    prices = {name: column(name) for name in roles.prices}
    high, low = prices[roles.high], prices[roles.low]
    prices |= {roles.high: clamp(high, low, None), roles.low: clamp(low, None, high)}
    if roles.close:
        prices[roles.close] = clamp(
            prices[roles.close], prices[roles.low], prices[roles.high]
        )
    return prices


def repair_price_ranges(bars: DataFrame) -> DataFrame:
    """Swap inverted high and low prices, then clamp the close to that range."""
    return bars.withColumns(_corrected_prices(Roles.of(bars)))


def signed_columns(bars: DataFrame) -> list[str]:
    """List the return and price change columns, plus any extra numeric column that contains a negative value."""
    known_cols = {*Roles.of(bars).measures, *DERIVED_MEASURES, *DATE_PARTS}
    extra_summaries = summarize(
        bars, [name for name in numeric_columns(bars) if name not in known_cols]
    )
    extra_signed_cols = [
        name
        for name, summary in extra_summaries.items()
        if summary.count and summary.minimum < 0
    ]
    return [
        name for name in SIGNED_MEASURES if name in bars.columns
    ] + extra_signed_cols


def _sign_split_columns(names: list[str]) -> dict[str, Column]:
    exprs = {}
    for name in names:
        value = column(name).cast("double")
        exprs[f"{SIGN_FLAG_PREFIX}{name}"] = when(value >= 0, 1).otherwise(0)
        exprs[f"positive_value_{name}"] = when(value > 0, value).otherwise(0.0)
        exprs[f"neg_value_{name}"] = when(value < 0, -value).otherwise(0.0)
    return exprs


def split_by_sign(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace each named column X with non-negative ``is_positive_X``, ``positive_value_X`` and ``neg_value_X``."""
    return df.withColumns(_sign_split_columns(names)).drop(*names)


def deduplicate_dated_bars(bars: DataFrame) -> DataFrame:
    """Parse the date column, drop bars with invalid dates and keep the first row per key."""
    if date_col := Roles.of(bars).date:
        bars = bars.withColumn(date_col, day_in(bars, date_col)).filter(
            column(date_col).isNotNull()
        )
    return keep_first_row_per_key(bars, key_columns(bars))


class FixLogEntry(NamedTuple):
    """The number of rows affected by one fix in one column. Caps also record the statistics used for their bounds."""

    fix: str
    column_name: str | None
    row_count: int
    mean: float | None = None
    stddev: float | None = None


@dataclass(frozen=True)
class BarRepair:
    """A repair plan: the typed bars, the ``signed`` columns to split, and precomputed statistics and cap bounds."""

    bars: DataFrame
    signed: list[str]
    summaries: dict[str, Summary]
    bounds: dict[str, Bounds]

    @classmethod
    def plan(cls, bars: DataFrame, cap_outliers: bool) -> "BarRepair":
        typed_bars = cast_to_doubles(
            cast_numeric_strings(bars), Roles.of(bars).measures
        )
        signed_cols = signed_columns(typed_bars)
        split_bars = split_by_sign(repair_price_ranges(typed_bars), signed_cols)
        measure_cols = [
            name
            for name in numeric_columns(split_bars)
            if name not in DATE_PARTS and not name.startswith(SIGN_FLAG_PREFIX)
        ]
        summaries = summarize(split_bars, measure_cols)
        return cls(
            typed_bars,
            signed_cols,
            summaries,
            sigma_bounds(summaries, sample=True) if cap_outliers else {},
        )

    def final_bars(self, observation: ObservedRowCounts | None = None) -> DataFrame:
        """Return the repaired bars. Bounds are computed from all bars, but only retained bars need repairing.

        If ``observation`` is given, writing the result also collects its counts.
        """
        bars = (
            observation.rows.select(*map(column, self.bars.columns))
            if observation
            else self.bars
        )
        valid_bars = repair_price_ranges(deduplicate_dated_bars(bars))
        return cap_columns(split_by_sign(valid_bars, self.signed), self.bounds)

    def count_changes(self) -> ObservedRowCounts:
        """Return an observation that counts affected rows by fix and column, for every fix except deduplication."""
        roles, conditions = Roles.of(self.bars), {}
        repaired = _corrected_prices(roles) | _sign_split_columns(self.signed)
        if roles.high and roles.low:
            conditions[SWAP, roles.high] = column(roles.high) < column(roles.low)
            if roles.close:
                conditions[CLAMP, roles.close] = ~column(roles.close).between(
                    repaired[roles.low], repaired[roles.high]
                )
        for name in self.signed:
            conditions |= {
                (SPLIT_POSITIVE, name): column(name) >= 0,
                (SPLIT_NEGATIVE, name): column(name) < 0,
            }
        uncapped = {
            UNCAPPED_PREFIX + name: repaired.get(name, column(name))
            for name in self.bounds
        }
        outliers = outlier_conditions(
            {UNCAPPED_PREFIX + name: bounds for name, bounds in self.bounds.items()}
        )
        conditions |= {
            (CAP, name): outliers.get(UNCAPPED_PREFIX + name, lit(False))
            for name in self.summaries
        }
        if roles.date:
            conditions[DROP_INVALID, roles.date] = day_in(
                self.bars, roles.date
            ).isNull()
        return ObservedRowCounts(self.bars.withColumns(uncapped), conditions)

    def log_of(self, changes: RowCounts, output_count: int) -> list[FixLogEntry]:
        """Build the fix log, in repair order, from the counts in ``changes`` and the output row count."""
        date_col, fixes = Roles.of(self.bars).date, []
        for (fix, name), count in changes.counts.items():
            statistics = (
                (self.summaries[name].mean, self.summaries[name].sample_stddev)
                if fix == CAP
                else ()
            )
            fixes.append(FixLogEntry(fix, name, count, *statistics))
        return [
            *fixes,
            FixLogEntry(
                DROP_DUPLICATE,
                date_col,
                changes.rows
                - changes.counts.get((DROP_INVALID, date_col), 0)
                - output_count,
            ),
        ]
