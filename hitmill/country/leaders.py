"""Top hosts per country by request count. ``host_counts`` is ``requests_per_host`` output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.totals import unique_hosts_per_country
from hitmill.operators.countries import Countries
from hitmill.operators.ranking import top_k_per_group

TOP_HOSTS = 9


def top_hosts(host_counts: DataFrame, k: int = TOP_HOSTS) -> DataFrame:
    """Return ``country, rank, host, requests`` for each country's top ``k`` hosts.

    Ties are broken by hostname in ascending order.
    """
    ranked = top_k_per_group(host_counts, ["country"], [F.desc("requests"), "host"], k)
    return ranked.select("country", "rank", "host", "requests")


def busiest_host(host_counts: DataFrame) -> DataFrame:
    """Return ``country, host, requests`` for each country's busiest host."""
    return top_hosts(host_counts, 1).drop("rank")


def top_host_list(ranked_hosts: DataFrame) -> DataFrame:
    """Collect ``top_hosts`` output into ``country, top_hosts``, with hostnames in rank order."""
    sorted_hosts = F.expr(
        "sort_array(collect_list(struct(rank, host))).host AS top_hosts"
    )
    return ranked_hosts.groupBy("country").agg(sorted_hosts)


def top_hosts_total(ranked_hosts: DataFrame) -> DataFrame:
    """Sum the requests in ``top_hosts`` output per country, returning ``country, requests``."""
    return ranked_hosts.groupBy("country").agg(F.sum("requests").alias("requests"))


def country_host_ranking(
    host_counts: DataFrame, countries: Countries, k: int = TOP_HOSTS
) -> DataFrame:
    """Return ``country, hosts, top_hosts`` per country; 0 and an empty array if it has no hosts."""
    top_hosts_lookup = countries.lookup(top_host_list(top_hosts(host_counts, k)))
    return (
        unique_hosts_per_country(host_counts, countries)
        .join(top_hosts_lookup, "country", "left")
        .selectExpr("country", "hosts", "coalesce(top_hosts, array()) AS top_hosts")
    )
