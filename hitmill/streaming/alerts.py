"""Streaming alerts for hosts with high request rates, and for failed requests and their retries."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hitmill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)
from hitmill.operators.fields import SERVER_ERROR, SUCCESS_STATUSES
from hitmill.sources.scratch import temporary_table
from hitmill.sources.store import Transaction
from hitmill.streaming.runner import StreamJob
from hitmill.streaming.tables import AppendOnlyTable, KeyedTable
from hitmill.visits.cutting import select_visit_lines

RATE_ALERTS = KeyedTable(
    "rate_alerts",
    ("host", "window_start"),
    f"unix_seconds(window_start) DIV {SECONDS_PER_DAY}",
)
WINDOWS_PER_ROW = 15

OUTCOMES = KeyedTable(
    "failure_outcomes", ("line_id",), f"unix_seconds(failed_at) DIV {SECONDS_PER_DAY}"
)
SUCCESSES = AppendOnlyTable("successes")


def rate_alerts(
    lines: DataFrame,
    min_requests: int = 50,
    window_minutes: int = 5,
    max_late_minutes: int | None = None,
) -> StreamJob:
    """Maintain ``host, window_start, requests`` for hosts that reach ``min_requests`` in a window.

    Windows slide by one minute. An alert is emitted in the batch where its count reaches the
    threshold, and is updated as more lines arrive. Each row in Spark's state store holds the counts
    of several adjacent windows. Setting ``max_late_minutes`` adds a watermark that evicts older
    windows, so lines that arrive later than that may be dropped.
    """
    first_window = f"minute - {window_minutes - 1}"
    state_row_ids = f"sequence(({first_window}) DIV {WINDOWS_PER_ROW}, minute DIV {WINDOWS_PER_ROW})"
    bucketed = (
        select_visit_lines(lines)
        .selectExpr("host", f"second DIV {SECONDS_PER_MINUTE} AS minute")
        .selectExpr("*", f"explode({state_row_ids}) AS row")
        .selectExpr(
            "host",
            f"timestamp_seconds(row * {WINDOWS_PER_ROW * SECONDS_PER_MINUTE}) AS row_start",
            f"minute - row * {WINDOWS_PER_ROW} AS offset",
        )
    )
    if max_late_minutes is not None:
        watermark_minutes = max_late_minutes + WINDOWS_PER_ROW + window_minutes
        bucketed = bucketed.withWatermark("row_start", f"{watermark_minutes} minutes")
    count_exprs = ", ".join(
        f"count_if(offset >= {start} AND offset < {start + window_minutes})"
        for start in range(WINDOWS_PER_ROW)
    )
    updates = (
        bucketed.groupBy("host", "row_start")
        .agg(F.expr(f"array({count_exprs}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (start, requests)")
        .filter(f"requests >= {min_requests}")
        .selectExpr(
            "host",
            f"timestamp_seconds(unix_seconds(row_start) + start * {SECONDS_PER_MINUTE}) AS window_start",
            "requests",
        )
    )
    return StreamJob(
        updates,
        lambda alerts, txn: RATE_ALERTS.upsert(txn, alerts),
        lambda store: store.read(RATE_ALERTS.name),
    )


def error_retries(
    lines: DataFrame, within_seconds: int = 10 * SECONDS_PER_MINUTE
) -> StreamJob:
    """Maintain ``line_id, host, path, failed_at, recovered_at`` for every server error.

    ``recovered_at`` is the time of the host's first successful request for the same path within
    ``within_seconds`` after the failure, or null. The two events may arrive in either order.

    Each batch is matched in one pass. Its failures, plus stored failures close in time to its
    successes, are joined with its successes, plus stored successes close in time to its failures.
    Only stored data for hours near those in the batch is read.
    """
    is_success = F.col("status").isin(*SUCCESS_STATUSES)
    updates = (
        select_visit_lines(lines, "path", "status")
        .filter(F.col("path").isNotNull() & (F.expr(SERVER_ERROR) | is_success))
        .select(
            "host",
            "path",
            "second",
            F.when(~is_success, F.col("line_id")).alias("line_id"),
        )
        .withColumn("utc_hour", F.expr(f"second DIV {SECONDS_PER_HOUR}"))
    )

    def sort_batch(batch: DataFrame) -> DataFrame:
        """Sort failures first, then successes by hour, to enable data skipping in later scans."""
        return batch.sortWithinPartitions(F.expr("IF(line_id IS NULL, utc_hour, NULL)"))

    def process_batch(events: DataFrame, txn: Transaction) -> None:
        stored_successes = SUCCESSES.read(txn) if SUCCESSES.name in txn else None
        successes = events.filter("line_id IS NULL").drop("line_id")
        observation = Observation()
        SUCCESSES.add(
            txn,
            successes.observe(observation, F.collect_set("utc_hour").alias("hours")),
        )

        candidates = events.filter("line_id IS NOT NULL").withColumns(
            {"is_new": F.lit(True), "known_retry": F.lit(None).cast("timestamp")}
        )
        if OUTCOMES.name in txn and (hours := observation.get["hours"]):
            candidates = candidates.unionByName(
                read_candidate_failures(txn, hours).join(candidates, "line_id", "anti")
            )

        with temporary_table(candidates) as failures:
            if stored_successes is not None:
                hour_filter = _build_hour_filter(
                    failures.filter("is_new"), 0, within_seconds
                )
                successes = successes.unionByName(stored_successes.filter(hour_filter))
            outcomes = _find_first_retries(failures, successes, within_seconds).filter(
                "is_new OR least(recovered_at, known_retry) IS DISTINCT FROM known_retry"
            )
            with temporary_table(
                outcomes.drop("is_new", "known_retry")
            ) as changed_outcomes:
                OUTCOMES.upsert(txn, changed_outcomes)

    def read_candidate_failures(txn: Transaction, hours: list[int]) -> DataFrame:
        """Read the stored failures whose retry could be a success in one of the given hours."""
        lookback_hours = math.ceil(within_seconds / SECONDS_PER_HOUR)
        hours_sql = ", ".join(
            {
                str(hour - offset)
                for hour in hours
                for offset in range(lookback_hours + 1)
            }
        )
        hours_df = lines.sparkSession.sql(
            f"SELECT explode(array({hours_sql})) AS utc_hour"
        )
        return (
            OUTCOMES.near(
                txn,
                hours_df,
                f"array(utc_hour DIV {SECONDS_PER_DAY // SECONDS_PER_HOUR})",
            )
            .selectExpr(
                "*", "unix_seconds(failed_at) AS second", "recovered_at AS known_retry"
            )
            .selectExpr(
                "*", f"second DIV {SECONDS_PER_HOUR} AS utc_hour", "false AS is_new"
            )
            .filter(f"utc_hour IN ({hours_sql})")
            .drop("failed_at", "recovered_at")
        )

    return StreamJob(
        updates, process_batch, lambda store: store.read(OUTCOMES.name), sort_batch
    )


def _build_hour_filter(
    events: DataFrame, seconds_before: int, seconds_after: int
) -> str:
    """Build a SQL predicate on ``utc_hour`` that covers the given interval around each event.

    The collected list is bounded by the number of distinct hours, not the number of events.
    """
    hour_range = f"sequence((second - {seconds_before}) DIV {SECONDS_PER_HOUR}, (second + {seconds_after}) DIV {SECONDS_PER_HOUR})"
    hours = (
        events.selectExpr(f"explode({hour_range}) AS hour")
        .agg(F.collect_set("hour"))
        .first()[0]
    )
    return f"utc_hour IN ({', '.join(map(str, hours))})" if hours else "false"


def _find_first_retries(
    failures: DataFrame, successes: DataFrame, within_seconds: int
) -> DataFrame:
    """Find each failure's first retry in ``successes``, keeping ``is_new`` and ``known_retry``.

    Successes are bucketed into time slots of ``within_seconds``, so a slot holds at most that many
    distinct seconds. Each failure is joined to its own slot and the next. A semi join first drops
    successes that no failure can match, using hashed join keys to keep the build side small.
    """
    join_keys = ["host", "path", "slot"]
    slot_expr = f"second DIV {within_seconds}"
    probes = failures.selectExpr(
        "*", f"explode(array({slot_expr}, {slot_expr} + 1)) AS slot"
    )
    key_hashes = probes.select(F.xxhash64(*join_keys).alias("wanted"))
    retries = (
        successes.selectExpr("*", f"{slot_expr} AS slot")
        .join(key_hashes, F.xxhash64(*join_keys) == F.col("wanted"), "semi")
        .groupBy(*join_keys)
        .agg(F.collect_set("second").alias("seconds"))
    )
    retries_in_window = (
        f"filter(seconds, retry -> retry - second BETWEEN 1 AND {within_seconds})"
    )
    return (
        probes.join(retries, join_keys, "left")
        .withColumn("failed_at", F.timestamp_seconds("second"))
        .groupBy("line_id", "host", "path", "failed_at", "is_new", "known_retry")
        .agg(
            F.expr(
                f"timestamp_seconds(min(array_min({retries_in_window}))) AS recovered_at"
            )
        )
    )
