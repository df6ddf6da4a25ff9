"""Entry points that run the model queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.models import (
    forecast,
    origin,
    outliers,
    recommendations,
    returns,
    rhythms,
    robots,
)
from hitmill.sources.tables import (
    access_log,
    address_blocks,
    host_labels,
    read_log_and_countries,
)


def robot_host_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each host's probability of being a robot."""
    return robots.robot_host_scores(
        access_log(spark, data_dir), host_labels(spark, data_dir)
    )


def unusual_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by anomaly score."""
    return outliers.unusual_hosts(access_log(spark, data_dir))


def host_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each host's probability of returning within two weeks."""
    return returns.host_return_scores(access_log(spark, data_dir))


def host_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts with enough requests into six clusters by hourly activity profile."""
    return rhythms.host_rhythm_clusters(access_log(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a week-ahead forecast of hourly requests per country, alongside the actuals."""
    return forecast.hourly_traffic_forecast(*read_log_and_countries(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen pages for each host."""
    history_df = recommendations.build_view_history(access_log(spark, data_dir))
    return recommendations.page_recommendations(history_df)


def numeric_host_country_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of each host that is logged only by IP address."""
    log_df, countries = read_log_and_countries(spark, data_dir)
    return origin.numeric_host_country_guess(
        log_df, countries, address_blocks(spark, data_dir)
    )
