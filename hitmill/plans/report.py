"""Build the country report tables, used for bar charts, pie charts and heatmaps, from log files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.country.activity import activity_grid, build_activity_matrix, condensed_log
from hitmill.country.leaders import TOP_HOSTS, busiest_host, country_host_ranking
from hitmill.country.shares import host_share_breakdown
from hitmill.country.totals import requests_per_country, requests_per_host
from hitmill.operators.countries import Countries
from hitmill.sources.scratch import materialize
from hitmill.sources.store import TableStore
from hitmill.sources.text_logs import read_log

TOTALS = "requests_per_country"
RANKING = "country_host_ranking"
SHARES = "host_share_breakdown"
HEATMAPS = "busiest_host_heatmap"

# File formats that support the report's array columns.
FILE_FORMATS = ("parquet", "orc", "json")


def country_report(
    spark: SparkSession,
    paths: str | Sequence[str],
    countries: Countries,
    out_dir: str,
    k: int = TOP_HOSTS,
    file_format: str = "parquet",
) -> TableStore:
    """Read plain-text and gzip log files and write the report tables to ``out_dir``."""
    store = TableStore(spark, out_dir)
    write_report(read_log(spark, paths), countries, store, k, file_format)
    return store


def write_report(
    log: DataFrame,
    countries: Countries,
    store: TableStore,
    k: int = TOP_HOSTS,
    file_format: str = "parquet",
) -> None:
    """Write the four report tables from a single scan of the log, replacing any existing report."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    condensed = materialize(condensed_log(countries.blank_others(log)), "condensed")
    counts = materialize(requests_per_host(condensed, countries), "counts")
    tables = {
        TOTALS: requests_per_country(counts, countries),
        RANKING: country_host_ranking(counts, countries, k),
        SHARES: host_share_breakdown(counts, countries, k),
        HEATMAPS: build_activity_matrix(
            activity_grid(condensed, busiest_host(counts), countries)
        ),
    }
    with store.commit() as txn:
        txn.replace_all(tables, file_format)


def summarize_report(report: TableStore) -> DataFrame:
    """Return one row per country with the key metrics from all four report tables."""
    top_hosts = report.read(RANKING).selectExpr(
        "country", "hosts", "get(top_hosts, 0) AS busiest_host"
    )
    share_totals = (
        report.read(SHARES)
        .groupBy("country")
        .agg(
            F.expr("sum(IF(is_remainder, 0, requests)) AS top_requests"),
            F.expr("sum(IF(is_remainder, requests, 0)) AS remaining_requests"),
        )
    )
    heatmap_totals = (
        report.read(HEATMAPS)
        .selectExpr("country", "explode(counts) AS requests")
        .groupBy("country")
        .agg(F.sum("requests").alias("heatmap_requests"))
    )
    summary = (
        report.read(TOTALS).select("country", "requests").join(top_hosts, "country")
    )
    return (
        summary.join(share_totals, "country", "left")
        .join(heatmap_totals, "country", "left")
        .fillna(0)
    )
