"""Reader interest metrics: trending pages and search terms."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.content.usage import TOP_PAGES
from hitmill.functions.clock import week_start
from hitmill.operators.axes import global_aggregate
from hitmill.operators.fields import page_views, with_fields
from hitmill.operators.ranking import top_k_per_group
from hitmill.operators.reuse import add_optimizer_barrier


def trending_pages(log: DataFrame, k: int = TOP_PAGES) -> DataFrame:
    """Return the top ``k`` trending pages per week.

    The output columns are ``week_start, rank, page, readers, previous_readers, score``. Readers are
    distinct hosts, so a single host cannot create a trend. A page's expected readers are those of
    the previous week, scaled by site-wide growth. ``score`` is the excess over that expectation,
    normalized like a z-score, and only pages with a positive score are returned. A week that
    follows one without page views has no rows.
    """
    weekly_readers = add_optimizer_barrier(
        page_views(log, "log_date")
        .groupBy("page", week_start("log_date").alias("week_start"))
        .agg(F.count_distinct("host").alias("readers"))
    )
    totals = weekly_readers.groupBy("week_start").agg(F.sum("readers").alias("total"))
    page_window = Window.partitionBy("page").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(page_window) == F.date_sub(
        "week_start", 7
    )
    previous_readers = F.when(
        is_consecutive, F.lag("readers").over(page_window)
    ).otherwise(0)
    growth_expr = "site[week_start] / site[date_sub(week_start, 7)]"
    trending = (
        weekly_readers.withColumn("previous_readers", previous_readers)
        .withColumn(
            "site",
            global_aggregate(
                totals, "map_from_entries(collect_list((week_start, total)))"
            ),
        )
        .withColumn("expected", F.expr(f"previous_readers * ({growth_expr})"))
        .withColumn("score", F.expr("(readers - expected) / sqrt(expected + 1)"))
        .filter("score > 0")
    )
    top_pages = top_k_per_group(trending, ["week_start"], [F.desc("score"), "page"], k)
    return top_pages.select(
        "week_start", "rank", "page", "readers", "previous_readers", "score"
    )


def search_terms(log: DataFrame, query_param: str = "q") -> DataFrame:
    """Return ``term, searches, hosts, paths`` for each value of ``query_param`` in request URLs.

    Terms are URL-decoded, falling back to the raw value if the encoding is malformed. ``paths``
    counts the distinct paths requested with the term.
    """
    pattern = rf"(?s)^[^?]*+\?(?:.*?&)??{re.escape(query_param)}=([^&]*)"
    with_query = with_fields(
        log.filter(F.col("value").contains("?")), "host", "target", "path"
    )
    raw_terms = with_query.withColumn("term", F.regexp_extract("target", pattern, 1))
    return (
        add_optimizer_barrier(raw_terms, "term")
        .filter("path IS NOT NULL AND term != ''")
        .groupBy(F.coalesce(F.try_url_decode("term"), "term").alias("term"))
        .agg(
            F.count("*").alias("searches"),
            F.expr("count(DISTINCT nullif(host, '')) AS hosts"),
            F.count_distinct("path").alias("paths"),
        )
    )
