"""Detect outages, server error episodes and hourly anomalies in lines with a valid timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from hitmill.operators.countries import Countries
from hitmill.operators.fields import HAS_HOST, SERVER_ERROR, timed_lines
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.operators.running import add_prefix_max, add_prefix_sum
from hitmill.operators.salting import salted_join
from hitmill.traffic.trends import build_hourly_series


def log_gaps(log: DataFrame, min_seconds: int = 10 * SECONDS_PER_MINUTE) -> DataFrame:
    """Return gaps longer than ``min_seconds`` between consecutive requests across all hosts.

    Such a gap cannot fit inside a time slot of that length, so only each slot's first and last
    timestamps are shuffled.
    """
    slots = (
        timed_lines(log, "second")
        .groupBy(F.expr(f"second DIV {min_seconds} AS slot"))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .selectExpr("first", "last", f"first DIV {SECONDS_PER_DAY} AS block")
    )
    return (
        add_prefix_max(slots, [], ["first"], "last")
        .filter(f"first - before > {min_seconds}")
        .selectExpr(
            "timestamp_seconds(before) AS gap_start",
            "timestamp_seconds(first) AS gap_end",
            "first - before AS seconds",
        )
    )


def error_episodes(
    log: DataFrame,
    window_seconds: int = 10 * SECONDS_PER_MINUTE,
    min_failures: int = 3,
    min_failure_pct: int = 20,
) -> DataFrame:
    """Return runs of consecutive failing windows, with request, failure and affected host counts.

    A failure is a 5xx status. A window is failing if it meets both ``min_failures`` and
    ``min_failure_pct``.
    """
    slot_host_counts = add_optimizer_barrier(
        timed_lines(log, "host", "second", "status")
        .groupBy(
            F.expr(f"second DIV {window_seconds} AS slot"),
            F.expr(f"IF({SERVER_ERROR} AND {HAS_HOST}, host, NULL) AS victim"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"count_if({SERVER_ERROR}) AS failures"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("requests", "failures")]
    failing_slots = (
        slot_host_counts.groupBy("slot")
        .agg(*sums)
        .filter(
            f"failures >= {min_failures} AND 100 * failures >= {min_failure_pct} * requests"
        )
        .selectExpr("slot", f"slot * {window_seconds} DIV {SECONDS_PER_DAY} AS block")
    )
    # Gaps and islands: the slot minus the number of earlier failing slots is constant within a run.
    runs = add_prefix_sum(failing_slots, [], ["slot"], "1").selectExpr(
        "slot", "slot - before AS run"
    )
    return (
        salted_join(slot_host_counts, runs, ["slot"], "victim")
        .groupBy("run")
        .agg(
            F.expr(f"timestamp_seconds(min(slot) * {window_seconds}) AS episode_start"),
            F.expr(
                f"timestamp_seconds((max(slot) + 1) * {window_seconds}) AS episode_end"
            ),
            *sums,
            F.count_distinct("victim").alias("hosts_hit"),
        )
        .drop("run")
    )


def hourly_traffic_anomalies(
    log: DataFrame, countries: Countries, spike_score: float = 5, drop_score: float = -3
) -> DataFrame:
    """Score every UTC hour of each country with traffic against its hour-of-day baseline.

    ``usual`` is the median for the hour of day and ``spread`` the median absolute deviation, so
    the baseline is robust to the anomalies themselves. Each median covers one row per day.
    """
    baseline_window = Window.partitionBy("country", "hour_of_day")
    score = F.col("score")
    flag = (
        F.when(score > spike_score, "spike")
        .when(score < drop_score, "drop")
        .otherwise("normal")
    )
    return (
        build_hourly_series(log, countries)
        .withColumn("hour_of_day", F.col("utc_hour") % 24)
        .withColumn("usual", F.median("requests").over(baseline_window))
        .withColumn(
            "spread", F.median(F.expr("abs(requests - usual)")).over(baseline_window)
        )
        .withColumn("score", F.expr("(requests - usual) / greatest(spread, 1)"))
        .select(
            "country",
            "hour_start",
            "requests",
            "usual",
            "spread",
            "score",
            flag.alias("flag"),
        )
    )
