"""On-demand field parsing: each analysis requests the fields it needs, and only those are parsed.

A *log* is any DataFrame that has raw lines in ``value`` or already has the required fields as
columns, such as a cached or loaded request table. The available fields are:

``host``, ``ts_text``, ``request``
    Raw substrings of the line; empty when missing.
``status``, ``bytes``, ``size``
    Response fields; null when missing. ``size`` is the 64-bit, digits-only form of ``bytes``.
``day``, ``hour``
    Server-local day and hour as logged, even if the timestamp is invalid.
``log_date``, ``second``
    The date as logged and the UTC epoch second. Only set for *timed lines*, i.e. lines with a
    valid timestamp.
``method``, ``path``
    The HTTP method, and the request target without its query string.
``page``
    The path of a *page view*: a successful ``GET`` of a page, with a host and a valid timestamp.
    Null otherwise.
"""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import clock, lines
from hitmill.functions.paths import is_page
from hitmill.operators.reuse import add_optimizer_barrier

HAS_HOST = "host != ''"
VALID_HOUR = "hour BETWEEN 0 AND 23"
SERVER_ERROR = "status BETWEEN 500 AND 599"

# 304 counts as a success because the client already has the content cached.
SUCCESS_STATUSES = (200, 304)


def _viewed_page(
    host: Column, log_date: Column, method: Column, status: Column, path: Column
) -> Column:
    is_successful_get = (method == "GET") & status.isin(*SUCCESS_STATUSES)
    return F.when(
        is_page(path) & is_successful_get & (host != "") & log_date.isNotNull(), path
    )


# Maps each field to the function that computes it and that function's input fields.
_FIELD_DEFINITIONS: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "host": (lines.extract_host, ("value",)),
    "ts_text": (lines.extract_timestamp, ("value",)),
    "request": (lines.extract_request, ("value",)),
    "status": (lines.extract_status, ("value",)),
    "bytes": (lines.extract_bytes, ("value",)),
    "size": (lines.extract_size, ("value",)),
    "day": (clock.day_of_month, ("ts_text",)),
    "hour": (clock.hour_of_day, ("ts_text",)),
    "ts_month": (clock.written_month, ("ts_text",)),
    "ts_digits": (clock.timestamp_digits, ("ts_text",)),
    "log_date": (clock.written_date, ("ts_digits", "ts_month")),
    "second": (clock.epoch_second, ("ts_text", "ts_digits", "log_date")),
    "method": (lines.request_method, ("request",)),
    "target": (lines.request_target, ("request",)),
    "path": (lines.target_path, ("target",)),
    "page": (_viewed_page, ("host", "log_date", "method", "status", "path")),
}


def derive_fields(log: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the requested fields and their dependencies as plain projections."""
    missing = [name for name in names if name not in log.columns]
    if not missing:
        return log
    unknown = [name for name in missing if name not in _FIELD_DEFINITIONS]
    if unknown:
        raise ValueError(f"The log lacks {unknown}; its columns are {log.columns}")
    log = derive_fields(
        log, sorted({dep for name in missing for dep in _FIELD_DEFINITIONS[name][1]})
    )
    return log.select(
        "*", *[_build_field_expr(name) for name in missing if name not in log.columns]
    )


def with_fields(log: DataFrame, *names: str) -> DataFrame:
    """Add any missing requested fields, parsed once per line regardless of downstream filters."""
    # Parse the timestamp in a separate step: a single generated method for all fields would be too
    # large for the JVM to compile.
    timestamp_fields = {"log_date" if name == "page" else name for name in names} & {
        "log_date",
        "second",
    }
    return _parse_missing_fields(
        _parse_missing_fields(log, timestamp_fields), set(names)
    )


def timed_lines(log: DataFrame, *names: str) -> DataFrame:
    """Return the lines that have a valid timestamp, with ``log_date`` and the requested fields."""
    return with_fields(log, "log_date", *names).filter("log_date IS NOT NULL")


def page_views(log: DataFrame, *names: str) -> DataFrame:
    """Return the page views, with ``host``, ``page`` and the requested fields.

    Most lines are image or download requests, so they are filtered out before timestamp parsing.
    """
    page_requests = with_fields(log, "method", "path").filter(is_page(F.col("path")))
    return with_fields(page_requests, "host", "page", *names).filter("page IS NOT NULL")


def _parse_missing_fields(log: DataFrame, names: set[str]) -> DataFrame:
    missing = sorted(names.difference(log.columns))
    if not missing:
        return log
    return add_optimizer_barrier(
        derive_fields(log, missing).select(*log.columns, *missing), *missing
    )


@cache
def _build_field_expr(name: str) -> Column:
    func, input_fields = _FIELD_DEFINITIONS[name]
    return func(*map(F.col, input_fields)).alias(name)
