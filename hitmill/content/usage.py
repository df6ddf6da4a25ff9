"""Page popularity, bandwidth and response size metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.totals import country_totals
from hitmill.functions.numbers import percent, total
from hitmill.functions.paths import ancestor_at, depth_of, extension_of
from hitmill.operators.axes import global_aggregate
from hitmill.operators.countries import Countries
from hitmill.operators.fields import page_views, with_fields
from hitmill.operators.quantiles import add_cumulative_counts, percentile
from hitmill.operators.ranking import top_k_per_group
from hitmill.operators.reuse import add_optimizer_barrier

TOP_PAGES = 9
PERCENTILES = (50, 90, 99)


def top_pages_per_country(
    log: DataFrame, countries: Countries, k: int = TOP_PAGES
) -> DataFrame:
    """Return the ``k`` most viewed pages for each country.

    ``lift`` is the page's share of the country's views divided by its share of site-wide views.
    """
    host_page_views = add_optimizer_barrier(
        page_views(log).groupBy("host", "page").agg(F.count("*").alias("views"))
    )
    site_views = add_optimizer_barrier(
        host_page_views.groupBy("page").agg(F.sum("views").alias("site_views"))
    )
    country_views = add_optimizer_barrier(
        countries.tag(host_page_views)
        .groupBy("country", "page")
        .agg(F.sum("views").alias("views"), F.count("*").alias("hosts"))
    )
    site_share = F.col("site_views") / global_aggregate(site_views, "sum(site_views)")
    return (
        top_k_per_group(country_views, ["country"], [F.desc("views"), "page"], k)
        .join(countries.lookup(country_totals(country_views, "views")), "country")
        .join(site_views, "page")
        .withColumn("lift", F.expr("views / total") / site_share)
        .select("country", "rank", "page", "views", "hosts", "lift")
    )


def directory_bandwidth(log: DataFrame) -> DataFrame:
    """Aggregate requests, distinct paths and bytes per directory, including subdirectories.

    Log lines are pre-aggregated by path, so only distinct paths are exploded to their ancestors.
    """
    path = F.col("path")
    directory_totals = add_optimizer_barrier(
        with_fields(log, "path", "size")
        .filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.count("*").alias("requests"), F.sum("size").alias("size"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), depth_of(path))))
        .groupBy(ancestor_at(path, F.col("depth")).alias("directory"), "depth")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("paths"),
            total("size").alias("total_size"),
        )
    )
    site_size = global_aggregate(directory_totals, "max(total_size)")
    return directory_totals.withColumn("pct", percent("total_size", site_size))


def reply_size_percentiles(
    log: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of HTTP 200 response sizes per extension."""
    histogram = (
        with_fields(log, "status", "path", "size")
        .filter("status = 200 AND path IS NOT NULL AND size IS NOT NULL")
        .groupBy(extension_of(F.col("path")).alias("extension"), "size")
        .agg(F.count("*").alias("copies"))
    )
    return (
        add_cumulative_counts(histogram, ["extension"], "size", "copies")
        .groupBy("extension")
        .agg(
            F.sum("copies").alias("replies"),
            F.expr(
                "DOUBLE(sum(CAST(size AS DECIMAL(12)) * copies)) / sum(copies) AS mean_size"
            ),
            *[percentile("size", p).alias(f"p{p}") for p in percentiles],
            F.max("size").alias("max_size"),
        )
    )
