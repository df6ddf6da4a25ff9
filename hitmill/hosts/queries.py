"""Host-level queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.hosts import panel, probes, profiles, similarity
from hitmill.sources.tables import access_log, site_files


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's traffic, errors, distinct paths, top page and active time range."""
    return profiles.host_profiles(access_log(spark, data_dir))


def host_hour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's request counts by hour of day."""
    return profiles.host_hour_profiles(access_log(spark, data_dir))


def host_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's busiest 60-second window."""
    return profiles.host_peak_rates(access_log(spark, data_dir))


def host_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines for a deterministic 10 percent sample of hosts."""
    return panel.host_panel_sample(access_log(spark, data_dir)).select(
        "line_id", "host", "value"
    )


def similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of hosts that view nearly the same pages."""
    return similarity.similar_hosts(access_log(spark, data_dir))


def probing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts that request files that never existed on the site, and flag scanners."""
    return probes.probing_hosts(
        access_log(spark, data_dir), site_files(spark, data_dir)
    )
