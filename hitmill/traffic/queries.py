"""Entry points that run the traffic queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.sources.tables import access_log, read_log_and_countries
from hitmill.traffic import bandwidth, incidents, trends


def daily_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily traffic, with a moving average and week-over-week change."""
    return trends.daily_country_traffic(*read_log_and_countries(spark, data_dir))


def local_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's traffic by weekday and hour in local time."""
    return trends.local_week_heatmap(*read_log_and_countries(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's traffic by month, method and status class, with all subtotals."""
    return trends.traffic_cube(*read_log_and_countries(spark, data_dir))


def weekly_top_host_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's nine busiest hosts per week, with their previous week's rank."""
    return trends.weekly_top_host_moves(*read_log_and_countries(spark, data_dir))


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of more than ten minutes with no requests."""
    return incidents.log_gaps(access_log(spark, data_dir))


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server error episodes and the number of hosts affected by each."""
    return incidents.error_episodes(access_log(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's hourly traffic, flagging outliers from the hour-of-day baseline."""
    return incidents.hourly_traffic_anomalies(*read_log_and_countries(spark, data_dir))


def monthly_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's total bytes, peak rate and billable 95th percentile rate."""
    return bandwidth.monthly_bandwidth(access_log(spark, data_dir))
