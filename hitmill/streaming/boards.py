"""Streaming jobs for the country report.

Running counts live in Spark's state store. They are partially aggregated before the shuffle, so a
high-volume host adds only one row per task. Counts never decrease, so a leaderboard can be updated
from its previous version and the counts changed by the batch, without reading any other hosts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.activity import VALID_DAY_HOUR_CONDITION
from hitmill.country.leaders import TOP_HOSTS, busiest_host, top_hosts
from hitmill.country.totals import tag_country
from hitmill.functions.numbers import percent, total
from hitmill.operators.countries import Countries
from hitmill.operators.fields import with_fields
from hitmill.sources.store import Transaction
from hitmill.streaming.runner import StreamJob
from hitmill.streaming.tables import AppendOnlyTable, union_with_stored

COUNTRY_TOTALS = "country_totals"
TOP_HOST_LEADERBOARD = "top_hosts"
BUSIEST_HOSTS = "busiest_hosts"
BUSIEST_ACTIVITY = "busiest_host_activity"
HOST_HOURLY_COUNTS = AppendOnlyTable(
    "host_cells", ("country", "host", "day", "hour"), ("requests",)
)


def country_totals(lines: DataFrame, countries: Countries) -> StreamJob:
    """Maintain ``country, requests, hosts`` for every country, with exact distinct host counts.

    Stateful deduplication emits each host only once, so a batch reduces to one row per country:
    its cumulative request count and its number of new hosts.
    """

    def aggregate_by_country(df: DataFrame) -> DataFrame:
        requests = F.expr("coalesce(max(requests), 0) AS requests")
        return df.groupBy("country").agg(requests, total("hosts").alias("hosts"))

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        combined_df = union_with_stored(batch_df, txn, COUNTRY_TOTALS)
        txn.replace(COUNTRY_TOTALS, aggregate_by_country(countries.pad(combined_df)))

    updates = (
        _aggregate_running_counts(lines, countries)
        .selectExpr("country", "host", "IF(host IS NULL, requests, 0) AS requests")
        .dropDuplicates()
        .selectExpr("country", "requests", "BIGINT(host IS NOT NULL) AS hosts")
    )
    return StreamJob(
        updates,
        apply_batch,
        lambda store: store.read(COUNTRY_TOTALS),
        aggregate_by_country,
    )


def top_host_board(
    lines: DataFrame, countries: Countries, k: int = TOP_HOSTS
) -> StreamJob:
    """Maintain ``country, rank, host, requests, pct`` for each country's ``k`` busiest hosts."""

    def apply_batch(counts: DataFrame, txn: Transaction) -> None:
        updated_counts = counts.selectExpr(
            "country", "host", "requests", "IF(host IS NULL, requests, NULL) AS total"
        )
        combined_df = union_with_stored(updated_counts, txn, TOP_HOST_LEADERBOARD)
        totals = combined_df.groupBy("country").agg(F.max("total").alias("total"))
        leaderboard = top_hosts(_get_latest_counts(combined_df), k).join(
            countries.lookup(totals), "country"
        )
        txn.replace(
            TOP_HOST_LEADERBOARD,
            leaderboard.withColumn("pct", percent("requests", "total")),
        )

    updates = _aggregate_running_counts(lines, countries)
    return StreamJob(
        updates,
        apply_batch,
        lambda store: store.read(TOP_HOST_LEADERBOARD).drop("total"),
    )


def busiest_host_activity(lines: DataFrame, countries: Countries) -> StreamJob:
    """Maintain ``country, host, day, hour, requests`` for each country's busiest host.

    Hourly counts are stored for every host, so the full history is available when a different host
    becomes the busiest. That history is read only when the busiest host changes.
    """
    host_keys = ["country", "host"]
    hourly_keys = list(HOST_HOURLY_COUNTS.keys)
    updates = (
        with_fields(tag_country(lines, countries), "day", "hour")
        .groupingSets([host_keys, hourly_keys], *hourly_keys)
        .agg(F.count("*").alias("requests"), F.expr("grouping(day) = 1 AS is_total"))
    )

    def apply_batch(counts: DataFrame, txn: Transaction) -> None:
        totals = counts.filter("is_total").select(*host_keys, "requests")
        busiest_df = busiest_host(
            _get_latest_counts(union_with_stored(totals, txn, BUSIEST_HOSTS))
        )
        previous_busiest_df = txn.read(BUSIEST_HOSTS) if BUSIEST_HOSTS in txn else None
        txn.replace(BUSIEST_HOSTS, busiest_df)
        busiest_df = txn.read(BUSIEST_HOSTS)

        updated_counts = counts.filter(VALID_DAY_HOUR_CONDITION).drop("is_total")
        HOST_HOURLY_COUNTS.add(txn, updated_counts)
        if (
            previous_busiest_df is None
            or busiest_df.join(previous_busiest_df, host_keys, "anti").isEmpty()
        ):
            hourly_counts = union_with_stored(updated_counts, txn, BUSIEST_ACTIVITY)
        else:
            hourly_counts = txn.read(HOST_HOURLY_COUNTS.name)
        activity_df = hourly_counts.join(
            countries.lookup(busiest_df), host_keys, "semi"
        )
        txn.replace(BUSIEST_ACTIVITY, HOST_HOURLY_COUNTS.current(activity_df))

    return StreamJob(updates, apply_batch, lambda store: store.read(BUSIEST_ACTIVITY))


def _aggregate_running_counts(lines: DataFrame, countries: Countries) -> DataFrame:
    """Return cumulative ``country, host, requests``; a null host marks the country total."""
    return (
        tag_country(lines, countries)
        .groupingSets([["country", "host"], ["country"]], "country", "host")
        .agg(F.count("*").alias("requests"))
    )


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    by_host = counts.filter("host IS NOT NULL").groupBy("country", "host")
    return by_host.agg(F.max("requests").alias("requests"))
