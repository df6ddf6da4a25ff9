"""Streaming jobs for the log shipper's feed, which has at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.totals import tag_country
from hitmill.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from hitmill.lines.parsing import parse_log
from hitmill.operators.countries import Countries
from hitmill.operators.deliveries import get_latest_deliveries
from hitmill.operators.fields import timed_lines
from hitmill.sources.scratch import temporary_table
from hitmill.sources.store import Transaction
from hitmill.streaming.runner import StreamJob
from hitmill.streaming.tables import (
    AppendOnlyTable,
    RangePartitionedTable,
    union_with_stored,
)

REQUESTS = RangePartitionedTable("requests", "line_id")
LATEST_DELIVERIES = RangePartitionedTable("winning_deliveries", "line_id")
QUARANTINE = AppendOnlyTable("quarantine")

HOURLY_TRAFFIC = "hourly_traffic"
COUNTED_LINES = AppendOnlyTable("counted_lines")
LATE_DELIVERIES = AppendOnlyTable("late_deliveries")


def load_requests(feed: DataFrame) -> StreamJob:
    """Upsert each line's latest delivery into a parsed table, and quarantine null values.

    The table is range-partitioned by ``line_id``. The raw text used to break ties between
    deliveries is stored in a separate table.
    """

    def apply_batch(deliveries: DataFrame, txn: Transaction) -> None:
        latest_df = get_latest_deliveries(deliveries).select(
            "line_id", "received_at", "value"
        )
        if LATEST_DELIVERIES.name in txn:
            stored_df = LATEST_DELIVERIES.near(txn, deliveries).join(
                deliveries, "line_id", "semi"
            )
            stored_df = stored_df.selectExpr(
                "line_id", "struct(received_at, value) AS held"
            )
            is_newer = "held IS NULL OR struct(received_at, value) > held"
            latest_df = (
                latest_df.join(stored_df, "line_id", "left")
                .filter(is_newer)
                .drop("held")
            )
        with temporary_table(latest_df) as upserts_df:
            LATEST_DELIVERIES.upsert(txn, upserts_df)
            REQUESTS.upsert(txn, parse_log(upserts_df))
        QUARANTINE.add(txn, deliveries.filter("value IS NULL"))

    return StreamJob(feed, apply_batch, lambda store: store.read(REQUESTS.name))


def window_traffic(
    feed: DataFrame, countries: Countries, late_seconds: int = 10 * SECONDS_PER_MINUTE
) -> StreamJob:
    """Maintain ``country, hour_start, requests, late_deliveries`` by UTC hour of event time.

    A delivery received more than ``late_seconds`` after its event time is late: it goes to a side
    table and does not count as a request. On-time deliveries are deduplicated by ``line_id``. Their
    event times are recent, so only the latest counted lines are read to detect redeliveries.
    """
    hour_keys = ["country", "hour_start"]
    line_keys = [*hour_keys, "line_id"]
    updates = timed_lines(tag_country(feed, countries), "second").selectExpr(
        *feed.columns,
        "country",
        f"timestamp_seconds(second - second % {SECONDS_PER_HOUR}) AS hour_start",
        f"unix_micros(received_at) > (second + {late_seconds}) * 1000000 AS is_late",
    )

    def apply_batch(deliveries: DataFrame, txn: Transaction) -> None:
        late_df = deliveries.filter("is_late").drop("is_late")
        on_time_df = deliveries.filter("NOT is_late").select(*line_keys)
        new_lines = on_time_df.distinct()
        if COUNTED_LINES.name in txn:
            min_hour_start = on_time_df.selectExpr(
                "unix_seconds(min(hour_start))"
            ).first()[0]
            is_recent = F.col("hour_start") >= F.timestamp_seconds(
                F.lit(min_hour_start).cast("bigint")
            )
            new_lines = new_lines.join(
                COUNTED_LINES.read(txn).filter(is_recent), line_keys, "anti"
            )
        increments = new_lines.selectExpr(
            *hour_keys, "1L AS requests", "0L AS late_deliveries"
        ).union(late_df.selectExpr(*hour_keys, "0L", "1L"))
        sums = [F.sum(name).alias(name) for name in ("requests", "late_deliveries")]
        hourly_df = (
            union_with_stored(increments, txn, HOURLY_TRAFFIC)
            .groupBy(*hour_keys)
            .agg(*sums)
        )
        txn.replace(HOURLY_TRAFFIC, hourly_df)
        COUNTED_LINES.add(txn, new_lines)
        LATE_DELIVERIES.add(txn, late_df)

    return StreamJob(updates, apply_batch, lambda store: store.read(HOURLY_TRAFFIC))
