"""Per-host summary statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from hitmill.functions.numbers import total
from hitmill.operators.fields import HAS_HOST, VALID_HOUR, timed_lines, with_fields


def host_profiles(log: DataFrame) -> DataFrame:
    """Return each host's traffic, errors, distinct paths, active days, time range and top page.

    Grouping sets pre-aggregate by (host, path) and (host, date) in a single shuffle. Distinct
    counts then become plain row counts, and a high-traffic host is partitioned across its paths.
    """
    lines = with_fields(
        log, "host", "status", "size", "path", "page", "log_date", "second"
    )
    pre_aggregated = (
        lines.filter(HAS_HOST)
        .groupingSets(
            [["host", "path"], ["host", "log_date"]], "host", "path", "log_date"
        )
        .agg(
            F.expr("grouping(path) = 1 AS by_date"),
            F.count("*").alias("requests"),
            F.expr("count_if(status BETWEEN 400 AND 599) AS errors"),
            F.sum("size").alias("size"),
            F.count("page").alias("views"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
    )
    return pre_aggregated.groupBy("host").agg(
        F.expr("sum(requests) FILTER (WHERE by_date) AS requests"),
        F.expr("sum(errors) FILTER (WHERE by_date) AS errors"),
        total(F.expr("IF(by_date, size, NULL)")).alias("total_size"),
        F.count("path").alias("paths"),
        F.count("log_date").alias("active_days"),
        F.expr("timestamp_seconds(min(first)) AS first_seen"),
        F.expr("timestamp_seconds(max(last)) AS last_seen"),
        F.expr(
            "min_by(path, struct(-views, path)) FILTER (WHERE views > 0 AND NOT by_date)"
        ).alias("top_page"),
    )


def host_hour_profiles(log: DataFrame) -> DataFrame:
    """Return each host's request counts by logged hour of day, peak hour and active hour count."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        with_fields(log, "host", "hour")
        .filter(f"{HAS_HOST} AND {VALID_HOUR}")
        .groupBy("host")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .selectExpr(
            "*",
            "INT(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "size(array_remove(counts, 0L)) AS active_hours",
        )
    )


def host_peak_rates(log: DataFrame, seconds: int = SECONDS_PER_MINUTE) -> DataFrame:
    """Return each host's peak request count in any ``seconds`` window and its earliest start.

    Lines with a valid timestamp are counted per host and second, and the sliding window is
    partitioned by host and day. Rows at the start of a day are replicated to the previous day's
    partition so that windows crossing the boundary are complete.
    """
    block_seconds = max(SECONDS_PER_DAY, seconds)
    per_second = (
        timed_lines(log, "host", "second")
        .filter(HAS_HOST)
        .groupBy("host", "second")
        .agg(F.count("*").alias("requests"))
    )
    blocks_sql = f"sequence((second - {seconds - 1}) DIV {block_seconds}, second DIV {block_seconds})"
    rate_window = (
        Window.partitionBy("host", "block")
        .orderBy("second")
        .rangeBetween(0, seconds - 1)
    )
    return (
        per_second.selectExpr("*", f"explode({blocks_sql}) AS block")
        .withColumn("rate", F.sum("requests").over(rate_window))
        .filter(f"block = second DIV {block_seconds}")
        .groupBy("host")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("rate").alias("peak_requests"),
            F.expr(
                "timestamp_seconds(min_by(second, struct(-rate, second))) AS peak_start"
            ),
        )
    )
