"""Pie chart data: each country's requests split between its top hosts and the remainder.

``host_counts`` is the output of ``requests_per_host``. Country totals are aggregated separately
from the ranking, because computing them in its window would shuffle all of a country's hosts to
one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.country.leaders import TOP_HOSTS, top_hosts
from hitmill.country.totals import country_totals
from hitmill.functions.numbers import percent, share_label
from hitmill.operators.countries import Countries


def top_host_shares(host_counts: DataFrame, k: int = TOP_HOSTS) -> DataFrame:
    """Return ``top_hosts`` with ``pct``, each host's percentage of its country's total requests."""
    slices = _build_slices(host_counts, k).filter("NOT is_remainder")
    return slices.select("country", "rank", "host", "requests", "pct")


def remaining_requests(host_counts: DataFrame, k: int = TOP_HOSTS) -> DataFrame:
    """Return ``country, requests, pct`` aggregated over all hosts outside the top ``k``."""
    return (
        _build_slices(host_counts, k)
        .filter("is_remainder")
        .select("country", "requests", "pct")
    )


def compute_share_slices(
    host_counts: DataFrame, countries: Countries, k: int = TOP_HOSTS
) -> DataFrame:
    """Return ``country, rank, name, is_remainder, requests, pct`` for each country with requests.

    The remainder row has rank ``k + 1``, uses the country's ``rest_label`` as its name, and is
    included even when its request count is 0.
    """
    remainder_labels = countries.lookup(countries.table.select("country", "rest_label"))
    return (
        _build_slices(host_counts, k)
        .join(remainder_labels, "country")
        .withColumn("name", F.coalesce("host", "rest_label"))
        .select("country", "rank", "name", "is_remainder", "requests", "pct")
    )


def label_slices(slices: DataFrame) -> DataFrame:
    """Add ``label``, the slice's name and percentage formatted for the legend."""
    return slices.withColumn("label", share_label(F.col("name"), F.col("pct")))


def legend_order(slices: DataFrame) -> DataFrame:
    """Add ``legend_position`` by descending requests, then rank, including the remainder slice."""
    legend_window = Window.partitionBy("country").orderBy(F.desc("requests"), "rank")
    return slices.withColumn("legend_position", F.row_number().over(legend_window))


def host_share_breakdown(
    host_counts: DataFrame, countries: Countries, k: int = TOP_HOSTS
) -> DataFrame:
    """Return the output of ``compute_share_slices`` with labels and legend positions."""
    return legend_order(label_slices(compute_share_slices(host_counts, countries, k)))


def _build_slices(host_counts: DataFrame, k: int) -> DataFrame:
    totals = country_totals(host_counts).withColumn("rank", F.lit(k + 1))
    slices = top_hosts(host_counts, k).unionByName(totals, allowMissingColumns=True)
    country_window = Window.partitionBy("country")
    remainder = F.col("total") - F.sum("requests").over(country_window)
    return slices.withColumns(
        {
            "is_remainder": F.col("host").isNull(),
            "requests": F.coalesce("requests", remainder),
            "total": F.max("total").over(country_window),
        }
    ).withColumn("pct", percent("requests", "total"))
