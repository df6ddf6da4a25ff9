"""Maintain a daily traffic table, restating it when late or corrected log lines arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators.countries import Countries
from hitmill.operators.deliveries import get_latest_deliveries
from hitmill.operators.fields import with_fields
from hitmill.operators.running import get_shuffle_partitions
from hitmill.plans.revisions import (
    apply_revision,
    build_date_filter,
    plan_revision,
    join_stored_lines,
)
from hitmill.sources.store import TableStore

DAILY = "daily_traffic"
INITIAL_COUNTS = "first_counts"

# Stores each line's host and date. Distinct host counts are not additive, so affected dates are
# recomputed from this table.
LINE_HOSTS = "line_hosts"


def store_daily_traffic(
    log: DataFrame, countries: Countries, store: TableStore
) -> None:
    """Write daily request and distinct host counts per country, partitioned by log date."""
    with store.commit() as txn:
        lines = _extract_line_hosts(log).hint("rebalance", "log_date")
        txn.replace(LINE_HOSTS, lines, partition_by="log_date")
        txn.replace(
            INITIAL_COUNTS, _aggregate_daily_traffic(txn.read(LINE_HOSTS), countries)
        )
        txn.replace(
            DAILY,
            _repartition_by_date(txn.read(INITIAL_COUNTS)),
            partition_by="log_date",
        )


def restate(
    feed: DataFrame, countries: Countries, store: TableStore
) -> set[date | None]:
    """Apply each line's latest delivery in ``feed`` and return the dates that were rewritten.

    A date is rewritten if it gains or loses a line, or if the host of one of its lines changes.
    """
    updates, dates = plan_revision(
        join_stored_lines(
            _extract_line_hosts(get_latest_deliveries(feed)), store.read(LINE_HOSTS)
        ).filter(
            "host IS DISTINCT FROM old.host OR log_date IS DISTINCT FROM old.log_date"
        )
    )
    if dates:
        with store.commit() as txn:
            apply_revision(txn, LINE_HOSTS, updates, dates)
            recomputed = _aggregate_daily_traffic(
                txn.read(LINE_HOSTS).filter(build_date_filter(dates)), countries
            )
            txn.replace_partitions(DAILY, _repartition_by_date(recomputed), dates)
    return dates


def read_restated_traffic(store: TableStore) -> DataFrame:
    """Return the daily table with ``requests_before``, the initial count (0 if there was none)."""
    initial_counts = store.read(INITIAL_COUNTS).selectExpr(
        "country", "log_date", "requests AS requests_before"
    )
    return (
        store.read(DAILY)
        .join(initial_counts, ["country", "log_date"], "left")
        .fillna(0)
    )


def _extract_line_hosts(log: DataFrame) -> DataFrame:
    return with_fields(log, "host", "log_date").select("line_id", "host", "log_date")


def _aggregate_daily_traffic(lines: DataFrame, countries: Countries) -> DataFrame:
    return (
        countries.tag(lines.filter("log_date IS NOT NULL"))
        .groupBy("country", "log_date")
        .agg(F.count("*").alias("requests"), F.count_distinct("host").alias("hosts"))
    )


def _repartition_by_date(daily: DataFrame) -> DataFrame:
    """Repartition by date so that tasks write in parallel and produce one file per date."""
    return daily.repartition(get_shuffle_partitions(daily.sparkSession), "log_date")
