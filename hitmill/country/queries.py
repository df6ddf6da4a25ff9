"""Entry points that run the country queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.country import (
    activity,
    addresses,
    concentration,
    domains,
    leaders,
    shares,
    totals,
)
from hitmill.lines.parsing import REQUEST_FIELDS, parse_log
from hitmill.lines.selection import visit_times
from hitmill.operators.countries import Countries
from hitmill.sources.tables import access_log, address_blocks, read_log_and_countries


def tag_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and matching country, with its host, day and hour."""
    tagged_log = totals.tag_country(*read_log_and_countries(spark, data_dir))
    return visit_times(tagged_log, "line_id", "country")


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hosts for each country."""
    return totals.distinct_hosts(*read_log_and_countries(spark, data_dir))


def requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per country and host."""
    return totals.requests_per_host(*read_log_and_countries(spark, data_dir))


def requests_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per country."""
    log, countries = read_log_and_countries(spark, data_dir)
    return totals.requests_per_country(totals.tag_country(log, countries), countries)


def unique_hosts_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts per country."""
    return totals.unique_hosts_per_country(*_load_counts_and_countries(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top nine hosts by request count."""
    return leaders.top_hosts(requests_per_host(spark, data_dir))


def top_host_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top nine hostnames as an array."""
    return leaders.top_host_list(top_hosts(spark, data_dir))


def top_hosts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the requests from each country's top nine hosts."""
    return leaders.top_hosts_total(top_hosts(spark, data_dir))


def busiest_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host with the most requests in each country."""
    return leaders.busiest_host(requests_per_host(spark, data_dir))


def country_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's host count and an array of its top nine hosts."""
    return leaders.country_host_ranking(*_load_counts_and_countries(spark, data_dir))


def top_host_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top host's percentage of its country's requests."""
    return shares.top_host_shares(requests_per_host(spark, data_dir))


def remaining_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and percentage for hosts outside each country's top nine."""
    return shares.remaining_requests(requests_per_host(spark, data_dir))


def share_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legend label for each slice of a country's pie chart."""
    slices = shares.compute_share_slices(*_load_counts_and_countries(spark, data_dir))
    return shares.label_slices(slices).select("country", "rank", "label")


def legend_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's pie chart slices, numbered by descending request count."""
    return shares.legend_order(
        shares.compute_share_slices(*_load_counts_and_countries(spark, data_dir))
    )


def host_share_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top nine hosts and remainder, with shares, labels and legend order."""
    return shares.host_share_breakdown(*_load_counts_and_countries(spark, data_dir))


def busiest_host_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed requests from each country's busiest host."""
    log, countries = read_log_and_countries(spark, data_dir)
    host_requests = activity.busiest_host_requests(
        log, activity.find_busiest_hosts(log, countries), countries
    )
    return parse_log(host_requests).select("country", "line_id", *REQUEST_FIELDS)


def day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum day of the month in the log."""
    return activity.day_range(access_log(spark, data_dir))


def activity_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day and hour combination shown in the heatmaps."""
    return activity.activity_axes(access_log(spark, data_dir))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the busiest hosts' requests per day and hour, omitting empty cells."""
    return activity.activity_counts(*_load_heatmap_inputs(spark, data_dir))


def activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the busiest hosts' requests per day and hour, zero-filling empty cells."""
    return activity.activity_grid(*_load_heatmap_inputs(spark, data_dir))


def busiest_host_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each busiest host's activity as a matrix of 24 hours by the log's days."""
    return activity.build_activity_matrix(activity_grid(spark, data_dir))


def top_networks_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top nine networks (organisations and providers) by request count."""
    return domains.top_networks_per_country(
        *_load_counts_and_countries(spark, data_dir)
    )


def top_level_domain_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all top-level domains by request count."""
    return domains.top_level_domain_league(access_log(spark, data_dir))


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each country's traffic is across its hosts."""
    return concentration.host_concentration(requests_per_host(spark, data_dir))


def numeric_host_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registered country of every host logged as an IPv4 address."""
    log = access_log(spark, data_dir)
    return addresses.numeric_host_countries(log, address_blocks(spark, data_dir))


def _load_counts_and_countries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Countries]:
    log, countries = read_log_and_countries(spark, data_dir)
    return totals.requests_per_host(log, countries), countries


def _load_heatmap_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Countries]:
    log, countries = read_log_and_countries(spark, data_dir)
    hourly_counts = activity.condensed_log(countries.blank_others(log))
    return (
        hourly_counts,
        activity.find_busiest_hosts(hourly_counts, countries),
        countries,
    )
