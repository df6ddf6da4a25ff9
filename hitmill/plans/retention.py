"""Retain request-level detail for a limited period, and daily totals without hosts indefinitely."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.numbers import total
from hitmill.operators.fields import timed_lines
from hitmill.sources.store import TableStore

DETAIL = "detail"
SUMMARY = "summary"


def store_detail(log: DataFrame, store: TableStore) -> None:
    """Overwrite the detail table with timestamped lines, partitioned by date; clear the summary."""
    lines = timed_lines(log, "host", "path", "status", "size")
    with store.commit() as txn:
        txn.replace(
            DETAIL, lines.hint("rebalance", "log_date"), partition_by="log_date"
        )
        txn.replace(SUMMARY, _aggregate_daily_totals(lines).limit(0))


def apply_retention(store: TableStore, days: int) -> list[date]:
    """Roll up dates at least ``days`` older than the latest into the summary, and return them.

    Only expired partitions are read, and none is rewritten. They are dropped from the detail table
    in the same commit that appends their totals, so a failure or rerun neither loses nor
    double-counts lines. Their files then appear in the store's ``unused_folders``, which must be
    deleted to complete the purge.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    dates = sorted(map(date.fromisoformat, store.partitions(DETAIL)))
    expired = [day for day in dates if (dates[-1] - day).days >= days]
    if expired:
        with store.commit() as txn:
            txn.append(
                SUMMARY, _aggregate_daily_totals(txn.read_partitions(DETAIL, expired))
            )
            txn.drop_partitions(DETAIL, expired)
    return expired


def read_long_term_traffic(store: TableStore) -> DataFrame:
    """Return ``log_date, path, tier, requests, errors, total_size``; tier is the source table."""
    recent = _aggregate_daily_totals(store.read(DETAIL)).withColumn(
        "tier", F.lit(DETAIL)
    )
    combined = recent.unionByName(
        store.read(SUMMARY).withColumn("tier", F.lit(SUMMARY))
    )
    return combined.select(
        "log_date", "path", "tier", "requests", "errors", "total_size"
    )


def _aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("log_date", F.expr("coalesce(path, '') AS path")).agg(
        F.count("*").alias("requests"),
        F.expr("count_if(status BETWEEN 400 AND 599) AS errors"),
        total("size").alias("total_size"),
    )
