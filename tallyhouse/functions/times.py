"""Date and timestamp expressions. Timestamps are TIMESTAMP_NTZ in UTC, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    replace,
    substring_index,
    timestamp_add,
    when,
)

from tallyhouse.functions.numbers import INTEGER_PATTERN

# These patterns validate the format only. The subsequent cast rejects dates and times that do not exist.
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATE_PATTERN = rf"\A{YEAR_PATTERN}-[0-9][0-9]?-[0-9][0-9]?\z"
TIMESTAMP_PATTERN = (
    rf"\A{YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]\z"
)
YEAR_FIRST_PATTERN = (
    rf"\A *{YEAR_PATTERN}([-/])[0-9][0-9]?\1[0-9][0-9]?(?: {TIME_OF_DAY_PATTERN})? *\z"
)

# Epoch seconds at the start of year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
MILLIS_PER_DAY = 86_400_000


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-M-d format, with optional zero padding. Return null for invalid input."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_year_first_date(text: Column) -> Column:
    """Parse a date like ``parse_date``, but also accept slashes, surrounding spaces and a time component."""
    return when(
        text.rlike(YEAR_FIRST_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("date"),
    )


def parse_iso_or_epoch_date(text: Column) -> Column:
    """Parse a date from an ISO string (time optional) or UTC epoch milliseconds, as emitted by JSON writers.

    Returns null for invalid input. Small integers such as 20240105 are implausible epoch timestamps and are accepted
    only if they fall exactly on midnight.
    """
    millis = when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    is_plausible_epoch = (millis % MILLIS_PER_DAY == 0) | ~millis.between(
        -(10**8), 10**8
    )
    epoch_date = when(is_plausible_epoch, from_epoch(floor(millis / 1000)).cast("date"))
    return when(millis.isNotNull(), epoch_date).otherwise(text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format. Return null for invalid input."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp. Return null outside years 1 to 9999."""
    valid_seconds = when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    return timestamp_add(
        "SECOND", valid_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def year_month(date_col: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring_index(date_col.cast("date").cast("string"), "-", 2)
