"""Visit queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.sources.tables import access_log, read_log_and_countries
from hitmill.visits import cutting, funnel, proxies, summaries

CHECKOUT_PAGES = ("/", "/shop/", "/shop/basket.html", "/shop/thanks.html")


def host_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests into visits, splitting on gaps of more than 30 minutes."""
    return cutting.host_visits(access_log(spark, data_dir))


def visit_summary_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit duration, page depth and bounce rate per country."""
    return summaries.visit_summary_per_country(*read_log_and_countries(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry counts, exit counts and mean dwell time per page."""
    return summaries.page_engagement(access_log(spark, data_dir))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent visits per day."""
    return summaries.peak_concurrent_visits(access_log(spark, data_dir))


def page_funnel(
    spark: SparkSession, data_dir: str, pages: tuple[str, ...] = CHECKOUT_PAGES
) -> DataFrame:
    """Count the visits that reach each stage of the checkout funnel, per country."""
    return funnel.page_funnel(*read_log_and_countries(spark, data_dir), pages)


def proxy_visitor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each log line from a shared proxy to its most likely visitor."""
    return proxies.proxy_visitor_split(access_log(spark, data_dir))
