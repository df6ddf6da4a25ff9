"""Queries that read a directory of input tables and write output tables.

Each query writes to ``out_dir`` if given, or to scratch space that lasts until the application
ends.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitmill.plans import export, load, merge, pseudonyms, report, restate, retention
from hitmill.sources.store import open_store
from hitmill.sources.tables import access_log, read_log_and_countries, log_feed

RETENTION_DAYS = (42, 28)

# This key is public. Use it only for demo runs whose output stays in scratch space.
DEMO_KEY = b"trial key, not a secret"


def write_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country report and return the stored host share breakdown."""
    store = open_store(spark, out_dir)
    report.write_report(*read_log_and_countries(spark, data_dir), store)
    return store.read(report.SHARES)


def load_request_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the typed request table and its quarantine table, and return each line's outcome."""
    store = open_store(spark, out_dir)
    load.load_request_table(access_log(spark, data_dir), store)
    return load.read_load_outcomes(store)


def export_country_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each country's log lines as gzip files and return a summary of the export."""
    store = open_store(spark, out_dir)
    export.export_country_logs(*read_log_and_countries(spark, data_dir), store)
    return export.summarize_export(store)


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored log, initialized from the archive, and return the result."""
    store = open_store(spark, out_dir)
    if merge.LOG not in store:
        merge.store_archive(access_log(spark, data_dir), store)
    merge.merge_feed(log_feed(spark, data_dir), store)
    return merge.read_merged_log(store)


def restate_daily_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the daily traffic table, initialized from the archive, and return it."""
    log, countries = read_log_and_countries(spark, data_dir)
    store = open_store(spark, out_dir)
    if restate.DAILY not in store:
        restate.store_daily_traffic(log, countries, store)
    restate.restate(log_feed(spark, data_dir), countries, store)
    return restate.read_restated_traffic(store)


def apply_log_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    periods: Sequence[int] = RETENTION_DAYS,
) -> DataFrame:
    """Store the requests, apply retention (42 then 28 days by default), and return daily totals."""
    store = open_store(spark, out_dir)
    if retention.DETAIL not in store:
        retention.store_detail(access_log(spark, data_dir), store)
    for days in periods:
        retention.apply_retention(store, days)
    return retention.read_long_term_traffic(store)


def publish_pseudonymous_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Write the requests with pseudonymized hosts and return the stored rows."""
    if out_dir and key is None:
        raise ValueError("A table that is kept needs a secret key")
    store = open_store(spark, out_dir)
    secret = DEMO_KEY if key is None else key
    pseudonyms.publish_pseudonymous_log(
        *read_log_and_countries(spark, data_dir), secret, store
    )
    return store.read(pseudonyms.PSEUDONYMOUS_LOG).drop("method")
