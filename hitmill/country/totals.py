"""Request and host counts per country.

Log lines are aggregated by host first, so high-volume hosts are combined map-side before the
shuffle and suffixes are matched once per host rather than once per line. ``host_counts`` is the
output of ``requests_per_host``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.numbers import total
from hitmill.operators.countries import Countries
from hitmill.operators.fields import with_fields
from hitmill.operators.reuse import add_optimizer_barrier


def row_weight(log: DataFrame) -> Column:
    """Return the request count per row: ``requests`` if the log is pre-aggregated, otherwise 1."""
    return F.col("requests") if "requests" in log.columns else F.lit(1)


def request_count(log: DataFrame) -> Column:
    """Return an aggregate expression that sums the row weights as ``requests``."""
    return F.sum(row_weight(log)).alias("requests")


def tag_country(log: DataFrame, countries: Countries) -> DataFrame:
    """Return one row per log line and country matching its host, dropping unmatched lines."""
    return countries.tag(with_fields(log, "host"))


def requests_per_host(log: DataFrame, countries: Countries) -> DataFrame:
    """Return ``country, host, requests``, counting requests regardless of status or timestamp."""
    host_counts = countries.blank_others(log).groupBy("host").agg(request_count(log))
    return add_optimizer_barrier(
        countries.tag(host_counts).select("country", "host", "requests")
    )


def distinct_hosts(log: DataFrame, countries: Countries) -> DataFrame:
    """Return the distinct ``country, host`` pairs."""
    hosts = countries.blank_others(log).select("host").distinct()
    return countries.tag(hosts).select("country", "host")


def country_totals(df: DataFrame, value_col: str = "requests") -> DataFrame:
    """Sum ``value_col`` for each country present in ``df``, returning ``country, total``."""
    return df.groupBy("country").agg(F.sum(value_col).alias("total"))


def requests_per_country(host_counts: DataFrame, countries: Countries) -> DataFrame:
    """Return bar chart data: ``country, position, requests`` for every country, zero-filled.

    The output of ``tag_country`` is also accepted as ``host_counts``. Partial aggregation then
    limits each task's shuffle output to one row per country.
    """
    country_positions = countries.table.select("country", "position")
    return (
        host_counts.select("country", row_weight(host_counts).alias("requests"))
        .unionByName(country_positions, allowMissingColumns=True)
        .groupBy("country")
        .agg(F.max("position").alias("position"), total("requests").alias("requests"))
    )


def unique_hosts_per_country(host_counts: DataFrame, countries: Countries) -> DataFrame:
    """Return ``country, hosts`` with the exact distinct host count, or 0 if there are none."""
    return (
        countries.pad(host_counts)
        .groupBy("country")
        .agg(F.count("host").alias("hosts"))
    )
