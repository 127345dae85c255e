"""Column expressions for splitting delimited lines and parsing their fields.

Spark's casts accept padding, ``NaN`` and suffixes such as ``1d``. These parsers are stricter: anything
other than a plain number becomes null, so callers can reject the line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, split, when

MISSING = "?"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# For strings containing only these characters, Spark's cast accepts exactly what NUMBER_PATTERN matches.
NUMERIC_CHAR_PATTERN = r"[-+.0-9eE?]"


def drop_trailing_fields(line: Column, separator: str) -> Column:
    """Remove trailing empty fields from a line."""
    trailing_pattern = rf"(?<!\{separator})\{separator}++\z"
    return when(
        line.endswith(separator), regexp_replace(line, trailing_pattern, "")
    ).otherwise(line)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on every occurrence of the separator character, even inside quotes."""
    return split(line, "\\" + separator)


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes, including embedded ones."""
    return replace(text, lit('"'), lit(""))


def is_finite(number: Column) -> Column:
    """Check that a number is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or null if invalid."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, or null if invalid. May overflow to infinity."""
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def zero_if_missing(text: Column) -> Column:
    """Cast a field to double, returning zero for the missing-value marker and NaN for an invalid number.

    The field must contain only characters matching ``NUMERIC_CHAR_PATTERN``.
    """
    return when(text == MISSING, 0.0).otherwise(
        coalesce(text.try_cast("double"), lit(float("nan")))
    )
