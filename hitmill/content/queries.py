"""Named content queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.content import caching, files, interest, links, usage
from hitmill.sources.tables import access_log, read_log_and_countries, site_files


def top_pages_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's nine most viewed pages and their relative popularity there."""
    return usage.top_pages_per_country(*read_log_and_countries(spark, data_dir))


def directory_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests and bytes along the site's directory tree."""
    return usage.directory_bandwidth(access_log(spark, data_dir))


def reply_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response size percentiles per file type."""
    return usage.reply_size_percentiles(access_log(spark, data_dir))


def missing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses per path, distinguishing removed files from unpublished ones."""
    return files.missing_paths(access_log(spark, data_dir), site_files(spark, data_dir))


def incomplete_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of incomplete downloads per file."""
    return files.incomplete_downloads(
        access_log(spark, data_dir), site_files(spark, data_dir)
    )


def repeat_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes wasted per file on repeat downloads by the same host."""
    return files.repeat_downloads(
        access_log(spark, data_dir), site_files(spark, data_dir)
    )


def unrequested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published files that were never fetched."""
    return files.unrequested_files(
        access_log(spark, data_dir), site_files(spark, data_dir)
    )


def broken_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that likely contain broken links."""
    return links.broken_link_sources(
        access_log(spark, data_dir), site_files(spark, data_dir)
    )


def page_load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's load size in bytes, including its assets."""
    return links.page_load_weights(access_log(spark, data_dir))


def cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's request and byte hit rates for four cache sizes."""
    return caching.cache_hit_curve(*read_log_and_countries(spark, data_dir))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's nine pages whose readership grew most relative to the whole site."""
    return interest.trending_pages(access_log(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, distinct hosts and distinct paths per search term."""
    return interest.search_terms(access_log(spark, data_dir))
