"""Parsing of ``dd/Mon/yyyy:HH:mm:ss +hhmm`` log timestamps, and date helpers.

Instants are whole Unix epoch seconds. They are computed arithmetically, which is much cheaper
than a date parser and independent of the session time zone and time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.numbers import parse_int_lenient

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

TIMESTAMP_LENGTH = 26
MIN_YEAR = 1990

# Numeric timestamp fields as (1-based position, digit count, maximum value).
_NUMERIC_FIELDS = {
    "year": (8, 4, 2099),
    "day": (1, 2, 31),
    "hour": (13, 2, 23),
    "minute": (16, 2, 59),
    "second": (19, 2, 59),
    "offset_hours": (23, 2, 14),
    "offset_minutes": (25, 2, 59),
}


def day_of_month(ts_text: Column) -> Column:
    """Parse characters 1-2 of the timestamp as an integer, as logged and without validation."""
    return parse_int_lenient(F.substring(ts_text, 1, 2))


def hour_of_day(ts_text: Column) -> Column:
    """Parse characters 13-14 of the timestamp as an integer, as logged and without validation."""
    return parse_int_lenient(F.substring(ts_text, 13, 2))


def written_month(ts_text: Column) -> Column:
    """Parse the month as 1-12; 0 unless it is an English abbreviation between two slashes."""
    month_tokens = F.lit([f"/{month}/" for month in MONTHS])
    return F.array_position(month_tokens, _concat_byte_slices(ts_text, (3, 5))).cast(
        "int"
    )


def timestamp_digits(ts_text: Column) -> Column:
    """Pack the numeric fields into a bigint, year first; null if the length or separators are wrong.

    Whitespace or a sign in place of a digit shortens the number, which makes the year invalid.
    """
    separators = _concat_byte_slices(ts_text, (12, 1), (15, 1), (18, 1), (21, 2))
    has_valid_format = (F.octet_length(ts_text) == TIMESTAMP_LENGTH) & separators.isin(
        "::: +", "::: -"
    )
    digits = _concat_byte_slices(
        ts_text, *[field_spec[:2] for field_spec in _NUMERIC_FIELDS.values()]
    )
    return F.when(has_valid_format, digits.try_cast("bigint"))


def written_date(digits: Column, month: Column) -> Column:
    """Build the date from ``timestamp_digits`` and ``written_month``; null if a field is invalid."""
    year = _number(digits, "year")
    day = _number(digits, "day")
    in_range = (year >= MIN_YEAR) & (month > 0) & (day > 0)
    for field_name, (_, _, max_value) in _NUMERIC_FIELDS.items():
        in_range &= _number(digits, field_name) <= max_value
    is_valid_day = (day <= 28) | (
        day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    )
    return F.when(in_range, F.when(is_valid_day, F.make_date(year, month, day)))


def epoch_second(ts_text: Column, digits: Column, date: Column) -> Column:
    """Compute epoch seconds from ``timestamp_digits`` and ``written_date``; null if the date is null."""
    hour, minute, second, offset_hours, offset_minutes = (
        _number(digits, field_name)
        for field_name in ("hour", "minute", "second", "offset_hours", "offset_minutes")
    )
    local_seconds = (
        F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
        + hour * SECONDS_PER_HOUR
        + minute * SECONDS_PER_MINUTE
        + second
    )
    offset_sign = F.when(_concat_byte_slices(ts_text, (22, 1)) == "-", -1).otherwise(1)
    return local_seconds - offset_sign * (
        offset_hours * SECONDS_PER_HOUR + offset_minutes * SECONDS_PER_MINUTE
    )


def week_start(date: Column | str) -> Column:
    """Truncate the date to the Monday of its week."""
    return F.trunc(date, "week")


def _concat_byte_slices(text: Column, *spans: tuple[int, int]) -> Column:
    """Concatenate the byte slices at the given ``(position, length)`` spans."""
    text_bytes = text.cast("binary")
    return F.concat(*[F.substring(text_bytes, *span) for span in spans]).cast("string")


def _number(digits: Column, field_name: str) -> Column:
    field_names = list(_NUMERIC_FIELDS)
    trailing_digits = sum(
        _NUMERIC_FIELDS[name][1]
        for name in field_names[field_names.index(field_name) + 1 :]
    )
    shifted = F.call_function("div", digits, F.lit(10**trailing_digits))
    return (shifted % 10 ** _NUMERIC_FIELDS[field_name][1]).cast("int")
