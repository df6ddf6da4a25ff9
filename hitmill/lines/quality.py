"""Data quality reports for the log files and the feed. Review them before relying on results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.operators.fields import timed_lines, with_fields
from hitmill.operators.quantiles import add_cumulative_counts, percentile
from hitmill.operators.running import (
    add_prefix_max,
    assign_quantile_blocks,
    estimate_num_partitions,
)

LATE_THRESHOLD_SECONDS = 300

# A line is treated as a hot key if it occurs at least this many times in a 0.1% sample.
_PROBED_SHARE, _FREQUENT_HITS = 0.001, 50

_DEFECT_CONDITIONS = {
    "empty_lines": "value = ''",
    "no_host": "host = ''",
    "no_status": "status IS NULL",
    "no_bytes": "bytes IS NULL",
}


def log_quality_report(
    log: DataFrame, late_seconds: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Report malformed, duplicate and late line counts and the time range for each ``log_file``.

    A line can count toward several defects. It is late if a line with a smaller ``line_id`` in the
    same file has a timestamp more than ``late_seconds`` later.
    """
    tasks = estimate_num_partitions(log.sparkSession, log.count())
    return (
        _compute_content_metrics(log, tasks)
        .join(_compute_timing_metrics(log, late_seconds, tasks), "log_file", "left")
        .selectExpr(
            "log_file",
            "lines",
            "empty_lines",
            "no_host",
            "lines - coalesce(timed, 0) AS untimed",
            "no_status",
            "no_bytes",
            "lines - distinct_lines AS repeated_lines",
            "coalesce(late_lines, 0) AS late_lines",
            "timestamp_seconds(first_second) AS first_instant",
            "timestamp_seconds(last_second) AS last_instant",
        )
    )


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Report the log shipper's completeness, duplication and lag for each UTC arrival date.

    Lag is the number of whole seconds from a line's event time to its delivery, clamped at 0.
    Percentiles are exact, and null for dates on which no line has a valid timestamp.
    """
    deliveries = with_fields(feed, "second").selectExpr(
        f"date_from_unix_date(INT(floor(unix_seconds(received_at) / {SECONDS_PER_DAY}))) AS arrival_date",
        "line_id",
        "value IS NULL AS is_blank",
        "IF(second IS NULL, NULL, greatest(unix_seconds(received_at) - second, 0)) AS lag",
    )
    daily_counts = deliveries.groupBy("arrival_date").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("line_id").alias("lines"),
        F.count_if("is_blank").alias("without_value"),
    )
    histogram = (
        deliveries.filter("lag IS NOT NULL").groupBy("arrival_date", "lag").count()
    )
    lag_stats = (
        add_cumulative_counts(histogram, ["arrival_date"], "lag", "count")
        .groupBy("arrival_date")
        .agg(
            *[percentile("lag", pct).alias(f"p{pct}_lag_seconds") for pct in (50, 99)],
            F.max("lag").alias("max_lag_seconds"),
        )
    )
    return daily_counts.join(lag_stats, "arrival_date", "left")


def _count_line_copies(log: DataFrame, tasks: int) -> DataFrame:
    """Count exact occurrences of each line and return ``log_file, value, copies``.

    Nearly all lines are unique, so map-side aggregation would only buffer a whole input split in
    memory. Lines are therefore repartitioned first. Hot keys would skew that shuffle, so only they
    are pre-aggregated map-side. The choice of hot keys affects performance but not the result.
    """
    key_cols = ["log_file", "value"]
    key_hash = F.xxhash64(*key_cols)
    sample_counts = log.sample(_PROBED_SHARE, seed=0).groupBy(key_hash).count()
    hot_hashes = [
        row[0] for row in sample_counts.filter(f"count >= {_FREQUENT_HITS}").collect()
    ]
    copies = F.count("*").alias("copies")
    non_hot_counts = (
        log.filter(~key_hash.isin(hot_hashes))
        .repartition(tasks, *key_cols)
        .groupBy(*key_cols)
        .agg(copies)
    )
    return non_hot_counts.union(
        log.filter(key_hash.isin(hot_hashes)).groupBy(*key_cols).agg(copies)
    )


def _compute_content_metrics(log: DataFrame, tasks: int) -> DataFrame:
    return (
        with_fields(_count_line_copies(log, tasks), "host", "status", "bytes")
        .groupBy("log_file")
        .agg(
            F.sum("copies").alias("lines"),
            F.count("*").alias("distinct_lines"),
            *[
                F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
                for name, condition in _DEFECT_CONDITIONS.items()
            ],
        )
    )


def _compute_timing_metrics(log: DataFrame, late_seconds: int, tasks: int) -> DataFrame:
    timestamped_lines = timed_lines(
        assign_quantile_blocks(log, "line_id", tasks), "second"
    )
    event_times = timestamped_lines.select("log_file", "block", "line_id", "second")
    return (
        add_prefix_max(event_times, ["log_file"], ["line_id"], "second", tasks)
        .groupBy("log_file")
        .agg(
            F.count("*").alias("timed"),
            F.expr(f"count_if(before - second > {late_seconds}) AS late_lines"),
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
        )
    )
