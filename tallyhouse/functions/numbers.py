"""Column expressions for parsing, rounding and clamping numbers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, nullif, rint, when
from pyspark.sql.types import IntegralType, NumericType

from tallyhouse.functions.columns import column

# These patterns are stricter than Spark's cast, which also accepts 'nan', '1d' and hexadecimal.
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

MAX_BIGINT = 2**63 - 1


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def or_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def finite_sum(value: Column) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return or_zero(F.sum(finite_or_null(value)))


def exceeds(value: Column, threshold: float) -> Column:
    """Check that ``value`` is finite and above ``threshold``. Uses a range to allow Parquet predicate pushdown."""
    return (value > threshold) & (value < math.inf)


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces. Return null for invalid input."""
    number = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # Like ``finite_or_null``, but parses the string only once: x % inf is NaN for infinite x, and x otherwise.
    return nanvl(number % math.inf, lit(None))


def parse_bigint(text: Column) -> Column:
    """Parse a string such as 12, 12.0 or 1.2e1 as a bigint. Return null for fractional or invalid input."""
    number = parse_number(text)
    is_exact = (number == rint(number)) & (F.abs(number) < 2**53)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_exact, number.try_cast("bigint")
    )


def to_finite_double(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string column of ``df`` to double. Invalid and non-finite values become null."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return column(name).cast("double")
    if isinstance(data_type, NumericType):
        return finite_or_null(column(name).cast("double"))
    return parse_number(column(name).cast("string"))


def truncate(value: Column) -> Column:
    """Truncate a double toward zero to a bigint, returning null on overflow."""
    # No double equals MAX_BIGINT, but casting 2**63 saturates to it.
    return nullif(value.try_cast("bigint"), lit(MAX_BIGINT))


def _is_far_from_rounding_tie(scaled: Column) -> Column:
    """Check that floating-point error cannot change which integer is nearest."""
    return (F.abs(scaled - rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)


def round_half_up(value: Column, digits: int) -> Column:
    """Return the same result as ``F.round``, using its slow decimal string conversion only near rounding ties."""
    scaled = value * 10.0**digits
    return when(
        _is_far_from_rounding_tie(scaled), rint(scaled) / 10.0**digits + 0.0
    ).otherwise(F.round(value, digits))


def to_paise(rupees: Column) -> Column:
    """Convert rupees to integer paise so sums are exact. Ties round away from zero; non-finite values become null."""
    scaled = rupees * 100.0
    decimal_fallback = (rupees.try_cast("decimal(20,2)") * 100).try_cast("bigint")
    return when(
        _is_far_from_rounding_tie(scaled), rint(scaled).try_cast("bigint")
    ).otherwise(decimal_fallback)


def clamp(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clamp ``value`` to [lower, upper]. Nulls are preserved, and a null bound is ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def classify_size(value: Column, low_cutoff: float, medium_cutoff: float) -> Column:
    """Bucket ``value`` as LOW, MEDIUM or HIGH, using the cutoffs as exclusive upper bounds. Nulls are preserved."""
    return (
        when(value < low_cutoff, "LOW")
        .when(value < medium_cutoff, "MEDIUM")
        .when(value.isNotNull(), "HIGH")
    )


def percentage(count: int, total: int, digits: int) -> float | None:
    """Return ``count`` as a percentage of ``total``, using integer arithmetic so that ties always round up."""
    if total == 0:
        return None
    scale = 10**digits
    return (200 * scale * count + total) // (2 * total) / scale
