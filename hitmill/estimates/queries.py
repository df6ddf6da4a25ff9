"""Entry points that run the approximate queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.estimates import audiences, distributions
from hitmill.sources.store import open_store
from hitmill.sources.tables import access_log, read_log_and_countries


def approx_unique_hosts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the daily sketches and estimate each country's distinct hosts by day, week and overall."""
    store = open_store(spark, out_dir)
    audiences.store_host_sketches(*read_log_and_countries(spark, data_dir), store)
    return audiences.approx_unique_hosts(store)


def approx_section_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hosts shared by each pair of site sections."""
    return audiences.approx_section_overlap(access_log(spark, data_dir))


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which hosts account for at least 1% of a country's requests."""
    return distributions.approx_heavy_hosts(*read_log_and_countries(spark, data_dir))


def approx_reply_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per country and week."""
    return distributions.approx_reply_size_quantiles(
        *read_log_and_countries(spark, data_dir)
    )
