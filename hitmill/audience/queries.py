"""Named audience queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.audience import presence, retention
from hitmill.sources.tables import access_log, read_log_and_countries


def daily_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new hosts per country and date, and distinct hosts over 7 and 28 days."""
    return presence.daily_active_hosts(*read_log_and_countries(spark, data_dir))


def weekly_host_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned hosts per country and week."""
    return presence.weekly_host_flows(*read_log_and_countries(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new hosts in each later week."""
    return retention.weekly_retention_cohorts(*read_log_and_countries(spark, data_dir))


def lapsed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's regular hosts that have churned."""
    return retention.lapsed_hosts(*read_log_and_countries(spark, data_dir))


def host_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's streaks of consecutive active days."""
    return retention.host_streaks(access_log(spark, data_dir))


def return_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how soon each country's hosts return after their first active day."""
    return retention.return_time_curve(*read_log_and_countries(spark, data_dir))


def return_after_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's host return rates after days with and without a server error."""
    return retention.return_after_errors(*read_log_and_countries(spark, data_dir))
