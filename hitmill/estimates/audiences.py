"""Approximate distinct host counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.clock import week_start
from hitmill.functions.paths import section_of
from hitmill.operators.axes import global_aggregate
from hitmill.operators.countries import Countries
from hitmill.operators.fields import page_views, timed_lines
from hitmill.operators.pairs import generate_pairs_within_groups
from hitmill.sources.store import TableStore

DAILY_SKETCHES_TABLE = "daily_host_sketches"

# Sketches with 2^14 entries have a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
SKETCHES_PER_STRIP = 50


def store_host_sketches(
    log: DataFrame, countries: Countries, store: TableStore
) -> None:
    """Merge the log's hosts into one stored HyperLogLog sketch per country and date.

    Adding a host is idempotent, so overlapping logs and reruns are safe. Unmatched hosts are
    stored under a null country, so the table covers the log's full date range.
    """
    sketches = (
        countries.tag(timed_lines(log, "host"), keep_unmatched=True)
        .groupBy("country", "log_date")
        .agg(F.hll_sketch_agg("host", HLL_LG_CONFIG_K).alias("sketch"))
    )
    if DAILY_SKETCHES_TABLE in store:
        sketches = (
            sketches.unionByName(store.read(DAILY_SKETCHES_TABLE))
            .groupBy("country", "log_date")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )
    with store.commit() as transaction:
        transaction.replace(DAILY_SKETCHES_TABLE, sketches)


def approx_unique_hosts(store: TableStore) -> DataFrame:
    """Estimate distinct hosts per country and period (``day``, ``week``, ``all``) from sketches."""
    sketches = store.read(DAILY_SKETCHES_TABLE)
    sketches_with_periods = sketches.filter("country IS NOT NULL").withColumns(
        {
            "day": F.col("log_date"),
            "week": week_start("log_date"),
            "all": global_aggregate(sketches, "min(log_date)"),
        }
    )
    return (
        sketches_with_periods.unpivot(
            ["country", "sketch"], ["day", "week", "all"], "period", "period_start"
        )
        .groupBy("country", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hosts_estimate"))
    )


def approx_section_overlap(log: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the host sets for each pair of site sections.

    Each section's hosts are aggregated into one theta sketch, so pairs are generated from
    sketches rather than individual hosts.
    """
    section_sketches = (
        page_views(log)
        .groupBy(section_of(F.col("page")).alias("section"))
        .agg(F.theta_sketch_agg("host", HLL_LG_CONFIG_K).alias("hosts"))
        .filter("section != ''")
    )
    return generate_pairs_within_groups(
        section_sketches, [], "section", SKETCHES_PER_STRIP
    ).selectExpr(
        "a.section AS section_a",
        "b.section AS section_b",
        f"theta_sketch_estimate(theta_union(a.hosts, b.hosts, {HLL_LG_CONFIG_K})) AS either_estimate",
        "least(theta_sketch_estimate(theta_intersection(a.hosts, b.hosts)), either_estimate)"
        " AS both_estimate",
    )
