"""Compute a fixed set of behavioural features for each host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from hitmill.functions.paths import is_embedded
from hitmill.operators.fields import HAS_HOST, with_fields

# Each request type produces one feature: its share of the host's requests.
_REQUEST_TYPE_CONDITIONS = {
    "page": "page IS NOT NULL",
    "embedded": "is_embedded",
    "cached": "status = 304",
    "refused": "status BETWEEN 400 AND 499",
    "failed": "status BETWEEN 500 AND 599",
    "head": "method = 'HEAD'",
    "post": "method = 'POST'",
    "malformed": "path IS NULL OR second IS NULL",
}

# The remaining features, computed from per-path (``by_path``) and per-hour aggregates.
_AGGREGATE_FEATURE_EXPRS = {
    "volume": "least(log10(sum(lines) FILTER (WHERE by_path)) / 6, 1)",
    "hourly_peak": "least(log10(max(lines) FILTER (WHERE NOT by_path)) / 4, 1)",
    "breadth": "count(path) / sum(lines) FILTER (WHERE by_path)",
    "repetition": "(max(lines) FILTER (WHERE by_path) - 1) / sum(lines) FILTER (WHERE by_path)",
    "hours_covered": "bit_count(coalesce(bit_or(shiftleft(1L, INT(utc_hour % 24))), 0)) / 24",
    "clockwork": "greatest(hypot(sum(IF(by_path, east, 0)), sum(IF(by_path, north, 0))) - 3, 0)"
    " / sum(lines) FILTER (WHERE by_path)",
    "reads_robots_txt": "DOUBLE(count_if(path = '/robots.txt'))",
}

FEATURE_COLUMNS = [
    *(f"{request_type}_share" for request_type in _REQUEST_TYPE_CONDITIONS),
    *_AGGREGATE_FEATURE_EXPRS,
]


def compute_host_features(log: DataFrame) -> DataFrame:
    """Return ``host, requests`` and the ``FEATURE_COLUMNS``, each in [0, 1], for every host.

    In addition to the request type shares, ``volume`` and ``hourly_peak`` are log-scaled counts,
    ``breadth`` is distinct paths per request, and ``repetition`` is the share of the most requested
    path. ``clockwork`` measures periodicity: it approaches 1 when a host's requests always arrive
    at the same second of the minute.
    """
    phase_angle = f"2 * pi() * (second % {SECONDS_PER_MINUTE}) / {SECONDS_PER_MINUTE}"
    aggregates = (
        with_fields(log, "host", "status", "method", "path", "page", "second")
        .filter(HAS_HOST)
        .withColumns(
            {
                "utc_hour": F.expr(f"second DIV {SECONDS_PER_HOUR}"),
                "is_embedded": is_embedded(F.col("path")),
            }
        )
        .groupingSets(
            [["host", "path"], ["host", "utc_hour"]], "host", "path", "utc_hour"
        )
        .agg(
            F.expr("grouping(path) = 0 AS by_path"),
            F.count("*").alias("lines"),
            F.expr(f"sum(sin({phase_angle})) AS east"),
            F.expr(f"sum(cos({phase_angle})) AS north"),
            *[
                F.expr(f"count_if({condition}) AS {request_type}_lines")
                for request_type, condition in _REQUEST_TYPE_CONDITIONS.items()
            ],
        )
    )
    return aggregates.groupBy("host").agg(
        F.expr("sum(lines) FILTER (WHERE by_path) AS requests"),
        *[
            F.expr(f"sum({request_type}_lines) / sum(lines) AS {request_type}_share")
            for request_type in _REQUEST_TYPE_CONDITIONS
        ],
        *[
            F.expr(f"{expr} AS {name}")
            for name, expr in _AGGREGATE_FEATURE_EXPRS.items()
        ],
    )
