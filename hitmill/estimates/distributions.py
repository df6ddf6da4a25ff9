"""Approximate heavy-hitter hosts and response size quantiles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.content.usage import PERCENTILES
from hitmill.country.totals import tag_country
from hitmill.functions.clock import week_start
from hitmill.operators.countries import Countries
from hitmill.operators.fields import timed_lines


def approx_heavy_hosts(
    log: DataFrame, countries: Countries, min_share: float = 0.01
) -> DataFrame:
    """Find all hosts with at least ``min_share`` of a country's requests, and none below half that.

    A frequent-items sketch with m counters has an error below 3/m of the total. Here that is less
    than a quarter of ``min_share``, and the threshold is three quarters of ``min_share``, so both
    bounds are guaranteed.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        tag_country(log, countries)
        .groupBy("country")
        .agg(
            F.count("*").alias("country_requests"),
            F.expr(f"approx_top_k(host, {top_k}, {max_items_tracked}) AS heaviest"),
        )
        .selectExpr(
            "country",
            "inline(heaviest) AS (host, requests_estimate)",
            "country_requests",
        )
        .filter(
            F.col("requests_estimate") >= F.col("country_requests") * (0.75 * min_share)
        )
    )


def approx_reply_size_quantiles(
    log: DataFrame,
    countries: Countries,
    percentiles: tuple[int, ...] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate response size percentiles per country and week, within ``rank_error`` in rank."""
    quantiles = [p / 100 for p in percentiles]
    return (
        timed_lines(tag_country(log, countries), "size")
        .filter("size IS NOT NULL")
        .groupBy("country", week_start("log_date").alias("week_start"))
        .agg(
            F.count("*").alias("replies"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("size", quantiles, math.ceil(1 / rank_error)).alias(
                "size_estimate"
            ),
        )
        .selectExpr(
            "country",
            "week_start",
            "replies",
            "inline(arrays_zip(percentile, size_estimate))",
        )
        .select("country", "week_start", "percentile", "replies", "size_estimate")
    )
