"""Split the interleaved requests of shared proxy hosts into individual visitors.

A single visitor usually stays within one section of the site. Hosts that switch sections far more
often, or have more page views than one person could generate, are classified as proxies. Their
page views are linked into the most likely visitors using a model fitted on the other hosts.
"""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_MINUTE
from hitmill.functions.numbers import total
from hitmill.functions.paths import ancestor_at, depth_of, is_embedded
from hitmill.operators.axes import global_aggregate
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.operators.running import assign_range_blocks, estimate_num_partitions
from hitmill.sources.scratch import materialize, materialize_with_metrics
from hitmill.visits.cutting import (
    VISIT_GAP,
    build_view_sequences_from_stored,
    select_visit_lines,
)
from hitmill.visits.untangling import ROOT, BrowsingModel, assign_visitor_ids

LINK_ATTEMPTS = 4
BLOCK_LINES = 1_000_000

# Broadcast the proxy list up to this size to avoid shuffling the log lines of all hosts.
MAX_BROADCAST_HOSTS = 200_000

# SQL condition for each type of transition into a page view. The first match wins.
_TRANSITION_CONDITIONS = {
    "entry": "last_section IS NULL",
    "from_root": f"last_section = '{ROOT}'",
    "same_topic": "last_topic = topic",
    "same_section": "last_section = section",
    "elsewhere": "true",
}

# Smoothing prior: each topic gets this many pseudo-views with the site-wide transition mix.
PRIOR_VIEWS = 20


def proxy_visitor_split(
    log: DataFrame,
    proxies: DataFrame | None = None,
    attempts: int = LINK_ATTEMPTS,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return ``line_id, host, instant, path, visitor_id`` for each timestamped proxy log line.

    ``visitor_id`` is the ``line_id`` of the visitor's first line. ``proxies`` lists known proxies
    in a ``host`` column; if omitted, they are detected. A page view can be linked to any view in
    the preceding 30 minutes, and starts a new visitor if it loses ``attempts`` matching rounds.
    Lines are processed in blocks of at most roughly ``block_lines``, which only affects performance.
    """
    columns = ("line_id", "host", "second", "path", "page IS NOT NULL AS is_view")
    stored_lines = materialize(
        select_visit_lines(log, "path", "page").selectExpr(*columns), "lines"
    )
    lines = stored_lines.selectExpr("*", "IF(is_view, path, NULL) AS page")
    transitions = materialize(_aggregate_transitions(lines), "arrivals")
    browsers = materialize(_find_browser_hosts(lines, transitions), "browsers")
    if proxies is None:
        proxies = _detect_proxy_hosts(browsers)
    proxies, metrics = materialize_with_metrics(
        proxies.select("host"), "proxies", hosts=F.count("*")
    )
    if metrics["hosts"] <= MAX_BROADCAST_HOSTS:
        proxies = F.broadcast(proxies)
    model, lifts = _fit_browsing_model(
        transitions, browsers.join(proxies, "host", "anti")
    )

    proxy_lines = stored_lines.join(proxies, "host", "semi")
    num_lines = proxy_lines.count()
    num_blocks = max(
        estimate_num_partitions(log.sparkSession, num_lines),
        math.ceil(num_lines / block_lines),
    )
    blocked_lines = assign_range_blocks(
        proxy_lines, ["host", "second", "line_id"], num_blocks
    ).select("*", *_extract_topic_and_section("path"))
    return assign_visitor_ids(
        blocked_lines, materialize(lifts, "lifts"), model, attempts
    ).selectExpr(
        "line_id", "host", "timestamp_seconds(second) AS instant", "path", "visitor_id"
    )


def _extract_topic_and_section(path_col: str) -> list[Column]:
    """Return the path's directory truncated to two levels (``topic``) and one (``section``)."""
    return [
        ancestor_at(
            F.col(path_col), F.least(depth_of(F.col(path_col)), F.lit(depth))
        ).alias(name)
        for name, depth in (("topic", 2), ("section", 1))
    ]


def _aggregate_transitions(lines: DataFrame) -> DataFrame:
    """Aggregate page views, transition counts and log-pause sums per host and topic."""

    def add_lag_columns(views: DataFrame, window: WindowSpec) -> DataFrame:
        return views.select("*", *_extract_topic_and_section("page")).withColumns(
            {
                f"last_{name}": F.lag(name).over(window)
                for name in ("topic", "section", "second")
            }
        )

    when_clauses = " ".join(
        f"WHEN {condition} THEN '{kind}'"
        for kind, condition in _TRANSITION_CONDITIONS.items()
    )
    return (
        build_view_sequences_from_stored(lines)
        .slide(add_lag_columns, reach=1)
        .selectExpr(
            "*",
            f"CASE {when_clauses} END AS kind",
            "log1p(second - last_second) AS log_pause",
        )
        .groupBy("host", "section", "topic")
        .agg(
            F.count("*").alias("views"),
            F.sum("log_pause").alias("pauses"),
            F.expr("sum(log_pause * log_pause) AS squared_pauses"),
            *[
                F.expr(f"count_if(kind = '{kind}') AS {kind}")
                for kind in _TRANSITION_CONDITIONS
            ],
        )
    )


def _find_browser_hosts(lines: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return browser hosts with their transition (``steps``) and section change (``jumps``) counts.

    Browsers are identified by their requests for embedded files, which crawlers do not fetch.
    """
    embedded_counts = lines.filter(is_embedded(F.col("path"))).groupBy("host").count()
    return (
        transitions.groupBy("host")
        .agg(
            F.sum("views").alias("views"),
            F.expr("sum(views - entry) AS steps"),
            F.expr(f"sum(IF(section = '{ROOT}', 0, elsewhere)) AS jumps"),
        )
        .join(embedded_counts, "host")
        .filter("10 * count >= views")
    )


def _detect_proxy_hosts(browsers: DataFrame) -> DataFrame:
    """Return hosts that change section at least twice as often as expected, and beyond chance.

    On a low-traffic site a proxy's visitors rarely overlap, so a host is also flagged if it has at
    least 5% of all views and five times the mean.
    """
    expected_jumps = F.col("steps") * global_aggregate(
        browsers, "avg(try_divide(jumps, steps))"
    )
    views_threshold = global_aggregate(
        browsers, "greatest(sum(views) / 20, 5 * avg(views))"
    )
    return browsers.withColumns(
        {"usual": expected_jumps, "crowd": views_threshold}
    ).filter(
        "jumps >= greatest(2 * usual, usual + 4 * sqrt(usual + 4)) OR views >= crowd"
    )


def _fit_browsing_model(
    transitions: DataFrame, training_hosts: DataFrame
) -> tuple[BrowsingModel, DataFrame]:
    """Fit a browsing model on ``training_hosts`` and compute lifts per topic and transition type.

    A lift is the probability that a given view leads to the topic by that transition, divided by
    the probability that a new visitor enters at the topic.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("views", "pauses", "squared_pauses", *_TRANSITION_CONDITIONS)
    ]
    training_stats = materialize(
        transitions.join(training_hosts, "host", "semi")
        .groupBy("section", "topic")
        .agg(*sum_exprs),
        "taught",
    )
    site_stats = training_stats.selectExpr(
        "try_divide(sum(pauses), sum(views - entry)) AS mean",
        f"coalesce(exp(mean), {SECONDS_PER_MINUTE}) AS pause",
        "try_divide(sum(squared_pauses), sum(views - entry)) - mean * mean AS variance",
        "pi() / sqrt(3 * greatest(variance, 0.1)) AS steadiness",
        *[
            f"coalesce((sum({kind}) + 1) / (sum(views) + 5), 0.2D) AS {kind}"
            for kind in _TRANSITION_CONDITIONS
        ],
    ).first()
    topics = add_optimizer_barrier(
        training_stats.drop("views")
        .unionByName(
            transitions.select("section", "topic", "views"), allowMissingColumns=True
        )
        .groupBy("section", "topic")
        .agg(
            F.sum("views").alias("views"),
            *[
                (total(kind) + PRIOR_VIEWS * site_stats[kind]).alias(kind)
                for kind in _TRANSITION_CONDITIONS
            ],
        )
    )
    sections = add_optimizer_barrier(
        topics.groupBy("section").agg(F.sum("views").alias("section_views"))
    )
    site_views_expr = (
        f"struct(sum(views) AS all, sum(IF(section = '{ROOT}', views, 0)) AS root)"
    )
    source_view_exprs = {
        "from_root": "site.root",
        "same_topic": "views",
        "same_section": "section_views - views",
        "elsewhere": "site.all - section_views",
    }
    lifts = (
        topics.join(sections, "section")
        .withColumn("site", global_aggregate(topics, site_views_expr))
        .selectExpr(
            "topic",
            *[
                f"{kind} / ({source_views} + 1) / (entry / (site.all * {site_stats.entry}D)) AS {kind}"
                for kind, source_views in source_view_exprs.items()
            ],
        )
    )
    # Round to six decimals so the result does not depend on floating-point summation order.
    median_pause = round(site_stats.pause, 6)
    shape = round(site_stats.steadiness, 6)
    return BrowsingModel(1 - site_stats.entry, median_pause, shape, VISIT_GAP), lifts
