"""Column expressions for normalizing and masking strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, left, lit, rpad, shiftright, trim, when

UNKNOWN = "UNKNOWN"

# Codes and ids are short. Longer strings that contain letters may be names, addresses or comments.
MAX_CODE_LENGTH = 20


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def tidy_label(text: Column) -> Column:
    """Trim surrounding spaces and replace null or empty results with UNKNOWN."""
    return coalesce(empty_to_null(trim(text)), lit(UNKNOWN))


def half_mask(value: Column) -> Column:
    """Cast to string and mask the second half with asterisks, preserving the length: BUY becomes B**."""
    text = value.cast("string")
    length = F.length(text)
    return rpad(left(text, shiftright(length, 1)), length, "*")


def is_free_text(text: Column) -> Column:
    """Check whether the string is longer than ``MAX_CODE_LENGTH`` and contains a Unicode letter."""
    return (F.length(text) > MAX_CODE_LENGTH) & text.rlike(r"\p{L}")
