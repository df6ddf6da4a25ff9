"""Traffic aggregated by network (parent domain) and by top-level domain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.leaders import TOP_HOSTS
from hitmill.country.totals import country_totals, request_count
from hitmill.functions.hosts import canonical_name, network_of, top_level_domain
from hitmill.functions.numbers import percent
from hitmill.operators.axes import global_aggregate
from hitmill.operators.countries import Countries
from hitmill.operators.fields import HAS_HOST, with_fields
from hitmill.operators.ranking import rank_all, top_k_per_group
from hitmill.operators.reuse import add_optimizer_barrier


def top_networks_per_country(
    host_counts: DataFrame, countries: Countries, k: int = TOP_HOSTS
) -> DataFrame:
    """Return each country's top ``k`` networks by requests, given ``requests_per_host`` output.

    An organisation or provider spreads its traffic over many hostnames, so it can rank first here
    without appearing in the host ranking.
    """
    network_counts = add_optimizer_barrier(
        host_counts.groupBy("country", network_of(F.col("host")).alias("network")).agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("hosts"),
            F.expr("min_by(host, struct(-requests, host)) AS busiest_host"),
        )
    )
    return (
        top_k_per_group(network_counts, ["country"], [F.desc("requests"), "network"], k)
        .join(countries.lookup(country_totals(network_counts)), "country")
        .withColumn("pct", percent("requests", "total"))
        .select(
            "country", "rank", "network", "requests", "hosts", "pct", "busiest_host"
        )
    )


def top_level_domain_league(log: DataFrame) -> DataFrame:
    """Rank all top-level domains by requests, ignoring hostname case and a trailing dot.

    ``literal_requests`` counts only exact suffix matches, as country matching does, so the
    difference from ``requests`` is the traffic that exact matching misses.
    """
    host_counts = (
        with_fields(log, "host")
        .filter(HAS_HOST)
        .groupBy("host")
        .agg(request_count(log))
    )
    is_exact_match = "startswith(domain, '.') AND endswith(host, domain)"
    domain_counts = add_optimizer_barrier(
        host_counts.withColumn("name", canonical_name(F.col("host")))
        .withColumn("domain", top_level_domain(F.col("name")))
        .groupBy("domain")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("hosts"),
            F.expr(f"sum(IF({is_exact_match}, requests, 0)) AS literal_requests"),
        )
    )
    shares = domain_counts.withColumn(
        "pct", percent("requests", global_aggregate(domain_counts, "sum(requests)"))
    )
    ranked = rank_all(shares, [], [F.desc("requests"), "domain"])
    return ranked.selectExpr(
        "domain",
        "CAST(rank AS INT) AS rank",
        "requests",
        "hosts",
        "literal_requests",
        "pct",
    )
