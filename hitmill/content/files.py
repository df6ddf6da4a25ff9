"""Queries that join requests to the version history of the site's files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.numbers import percent
from hitmill.operators.fields import HAS_HOST, timed_lines, with_fields
from hitmill.operators.ranges import range_join
from hitmill.operators.reuse import add_optimizer_barrier

# Statuses indicating that the client received all or part of a file, or already had it cached.
FETCHED_CONDITION = "status IN (200, 206, 304)"

# Upper bound in epoch seconds, later than any valid timestamp.
_MAX_EPOCH_SECONDS = 2**32


def with_file_version(lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """Add ``published_at`` and ``size_bytes`` of each line's ``path`` as of its ``second``.

    The size is null if the file was removed, and lines that predate its first publication are
    dropped. Ties on ``published_at`` resolve to the largest size. The history is converted to
    validity intervals for a range join, so the lines are not shuffled as long as the history is
    small enough to broadcast.
    """
    path_window = Window.partitionBy("path").orderBy("low")
    valid_from_second = F.expr("(unix_micros(published_at) + 999999) DIV 1000000")
    versions = (
        site_files.groupBy("path", valid_from_second.alias("low"))
        .agg(F.expr("max(struct(published_at, size_bytes)) AS version"))
        .select("path", "low", "version.*")
        .withColumn("high", F.lead("low", 1, _MAX_EPOCH_SECONDS).over(path_window) - 1)
    )
    return range_join(lines, "second", add_optimizer_barrier(versions), ["path"])


def incomplete_downloads(log: DataFrame, site_files: DataFrame) -> DataFrame:
    """Count status 200 transfers per path that sent less than the file's size at request time."""
    return (
        _get_file_transfers(log, site_files)
        .groupBy("path")
        .agg(
            F.count("*").alias("transfers"),
            F.expr("count_if(size < size_bytes) AS incomplete"),
            F.expr("sum(IF(size < size_bytes, size_bytes - size, 0)) AS missing_bytes"),
        )
        .withColumn("incomplete_pct", percent("incomplete", "transfers"))
    )


def repeat_downloads(log: DataFrame, site_files: DataFrame) -> DataFrame:
    """Count complete transfers per path of a version the same host had already fully downloaded.

    ``wasted_bytes`` is the bandwidth that better caching could have saved.
    """
    return (
        _get_file_transfers(log, site_files, "host")
        .filter(f"{HAS_HOST} AND size >= size_bytes")
        .groupBy("path", "published_at", "size_bytes", "host")
        .count()
        .groupBy("path")
        .agg(
            F.sum("count").alias("downloads"),
            F.expr("sum(count - 1) AS repeats"),
            F.expr("sum((count - 1) * size_bytes) AS wasted_bytes"),
        )
        .withColumn("repeat_pct", percent("repeats", "downloads"))
    )


def missing_paths(log: DataFrame, site_files: DataFrame) -> DataFrame:
    """Count 404s per path, split by whether the file was unpublished, removed or present."""
    not_found = with_fields(log, "status").filter("status = 404")
    not_found_counts = add_optimizer_barrier(
        timed_lines(not_found, "host", "path", "second")
        .filter("path IS NOT NULL")
        .groupBy("path", "host", "second")
        .agg(F.count("*").alias("lines"))
    )
    path_stats = not_found_counts.groupBy("path").agg(
        F.sum("lines").alias("requests"),
        F.expr("count(DISTINCT nullif(host, '')) AS hosts"),
        F.expr("timestamp_seconds(min(second)) AS first_seen"),
        F.expr("timestamp_seconds(max(second)) AS last_seen"),
    )
    file_state_counts = (
        with_file_version(not_found_counts, site_files)
        .groupBy("path")
        .agg(
            F.expr("sum(IF(size_bytes IS NULL, lines, 0)) AS while_removed"),
            F.expr("sum(IF(size_bytes IS NULL, 0, lines)) AS while_present"),
        )
    )
    return (
        path_stats.join(file_state_counts, "path", "left")
        .fillna(0, ["while_removed", "while_present"])
        .selectExpr(
            *path_stats.columns,
            "requests - while_removed - while_present AS while_unpublished",
            "while_removed",
            "while_present",
        )
    )


def unrequested_files(log: DataFrame, site_files: DataFrame) -> DataFrame:
    """Find currently published files that were never fetched, with their failed request counts."""
    published = (
        site_files.groupBy("path")
        .agg(F.expr("max(struct(published_at, size_bytes, media_type)) AS current"))
        .select("path", "current.*")
        .filter("size_bytes IS NOT NULL")
    )
    request_counts = (
        with_fields(log, "path", "status")
        .groupBy("path")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"count_if({FETCHED_CONDITION}) AS fetches"),
        )
    )
    return (
        published.join(request_counts, "path", "left")
        .filter("coalesce(fetches, 0) = 0")
        .selectExpr(*published.columns, "coalesce(requests, 0) AS other_requests")
    )


def _get_file_transfers(
    log: DataFrame, site_files: DataFrame, *fields: str
) -> DataFrame:
    """Return status 200 ``GET`` requests for files that existed at the time, with their version."""
    ok_responses = timed_lines(
        with_fields(log, "status").filter("status = 200"), "second"
    )
    transfers = (
        with_fields(ok_responses, "method", "path", "size", *fields)
        .filter("method = 'GET' AND size IS NOT NULL")
        .select("path", "second", "size", *fields)
    )
    return with_file_version(transfers, site_files).filter("size_bytes IS NOT NULL")
