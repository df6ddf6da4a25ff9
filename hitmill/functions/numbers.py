"""Lenient integer parsing, sums, percentages and label formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import byte_slice

# Matches the integer part of a decimal number, allowing surrounding spaces and tabs.
INTEGER_PART_PATTERN = r"^[ \t]*[+-]?[0-9]+(?=(?:\.[0-9]*)?[ \t]*\z)"


def parse_int_lenient(text: Column) -> Column:
    """Parse the text as a 32-bit integer, truncating any fraction; null if invalid or out of range.

    A direct cast handles the common case. Casting also trims control characters, so it is only
    applied to strings that start and end with a digit.
    """
    starts_with_digit, ends_with_digit = (
        byte_slice(text, position, 1).between("0", "9") for position in (1, -1)
    )
    direct_cast = F.when(starts_with_digit & ends_with_digit, text.try_cast("int"))
    return F.coalesce(
        direct_cast, F.regexp_substr(text, F.lit(INTEGER_PART_PATTERN)).try_cast("int")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def share_label(name: Column, pct: Column) -> Column:
    """A legend entry such as ``a.example.de - 12.50 %``. Exact halves go to the even digit."""
    return F.concat(name, F.lit(" - "), F.format_number(pct, 2), F.lit(" %"))
