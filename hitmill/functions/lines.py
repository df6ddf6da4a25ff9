"""Field extraction for Common Log Format lines: ``host - - [timestamp] "request" status bytes``.

Each field is extracted independently by searching from the end of the line, so a malformed line
still yields its intact fields. Extraction uses byte searches, which run in linear time on any
input and are much cheaper than matching a regular expression against the whole line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.numbers import parse_int_lenient
from hitmill.functions.text import substring_before_last, byte_slice

# Field delimiters.
HOST_END_MARKER = " - -"
TIMESTAMP_START_MARKER = " - - ["
TIMESTAMP_END_MARKER = "]"
QUOTE = '"'

# Response size, with enough digits for values that overflow 32 bits.
SIZE_PATTERN = r"^[0-9]{1,12}\z"


def extract_host(line: Column) -> Column:
    """Extract the text before the last `` - -``; empty if the marker is missing."""
    return substring_before_last(line, HOST_END_MARKER)


def extract_timestamp(line: Column) -> Column:
    """Extract the text between the last ``]`` and the last `` - - [`` before it, else empty."""
    prefix = substring_before_last(line, TIMESTAMP_END_MARKER)
    timestamp = F.substring_index(prefix, TIMESTAMP_START_MARKER, -1)
    return F.when(
        F.octet_length(timestamp) < F.octet_length(prefix), timestamp
    ).otherwise("")


def extract_request(line: Column) -> Column:
    """Extract the text between the last two double quotes; empty if there are fewer than two."""
    after_opening_quote = F.nullif(F.substring_index(line, QUOTE, -2), line)
    return F.coalesce(F.substring_index(after_opening_quote, QUOTE, 1), F.lit(""))


def extract_status(line: Column) -> Column:
    """Parse the second-to-last space-separated token as an integer."""
    last_two_tokens = F.substring_index(line, " ", -2)
    return parse_int_lenient(substring_before_last(last_two_tokens, " "))


def extract_last_token(line: Column) -> Column:
    """Extract the text after the last space: the byte count, or ``-`` if nothing was sent."""
    return F.substring_index(line, " ", -1)


def extract_bytes(line: Column) -> Column:
    """Parse the last token as a 32-bit integer; ``-`` yields null, not 0."""
    return parse_int_lenient(extract_last_token(line))


def extract_size(line: Column) -> Column:
    """Parse a digits-only last token as a bigint, preserving sizes that overflow 32 bits."""
    token = extract_last_token(line)
    return F.when(token.rlike(SIZE_PATTERN), token.try_cast("bigint"))


def request_method(request: Column) -> Column:
    """Extract the HTTP method (the request's first token), such as ``GET``."""
    return F.substring_index(request, " ", 1)


def request_target(request: Column) -> Column:
    """Extract the request target (the second token); empty if there is only one token."""
    after_method = byte_slice(request, F.octet_length(request_method(request)) + 2)
    return F.substring_index(after_method, " ", 1)


def target_path(target: Column) -> Column:
    """Strip the query string from the target; null unless the target starts with a slash."""
    path = F.when(target.contains("?"), F.substring_index(target, "?", 1)).otherwise(
        target
    )
    return F.when(target.startswith("/"), path)
