"""Attribution of requests to page views, inferred from timing because the log has no referrers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_MINUTE
from hitmill.functions.numbers import percent, total
from hitmill.functions.paths import extension_of
from hitmill.hosts.probes import probing_hosts
from hitmill.operators.fields import SUCCESS_STATUSES
from hitmill.operators.ranking import rank_all
from hitmill.operators.reuse import add_optimizer_barrier, repartition_for_reuse
from hitmill.operators.salting import spread_join
from hitmill.visits.cutting import select_visit_lines

ASSET_EXTENSIONS = ("gif", "jpg", "jpeg", "png", "css", "js")

# Time block length as a multiple of ``within_seconds``. About one in this many page views is
# replicated into the next block.
SLOTS_PER_BLOCK = 30


def broken_link_sources(
    log: DataFrame, site_files: DataFrame, within_seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Rank likely broken links by attributing 404 responses to the pages that led to them.

    The output columns are ``rank, page, missing_path, requests, hosts, viewer_pct, last_seen``.
    A 404 is attributed to the host's latest page view in the same second or up to
    ``within_seconds`` earlier. Scanners (see ``probing_hosts``) do not follow links and are
    excluded. ``viewer_pct`` is the share of the page's non-scanner viewers that hit the missing
    path. A real broken link affects both many hosts and a large share of viewers, so rows are
    ranked by the product of the two.
    """
    scanners = probing_hosts(log, site_files).filter("is_scanner")
    events = _build_events(log, F.col("status") == 404, within_seconds).join(
        scanners, "host", "anti"
    )
    events = add_optimizer_barrier(_match_preceding_views(events, within_seconds))
    viewers = (
        events.filter("path IS NULL")
        .groupBy("page")
        .agg(F.count_distinct("host").alias("n"))
    )
    not_found_counts = (
        events.filter("path IS NOT NULL")
        .groupBy("page", F.col("path").alias("missing_path"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("host").alias("hosts"),
            F.expr("timestamp_seconds(max(second)) AS last_seen"),
        )
    )
    links = spread_join(
        add_optimizer_barrier(not_found_counts), viewers, ["page"], "missing_path"
    )
    ranked = rank_all(
        links, [], [F.expr("hosts * hosts / n").desc(), "page", "missing_path"]
    )
    viewer_pct = percent("hosts", "n").alias("viewer_pct")
    return ranked.select(
        "rank", "page", "missing_path", "requests", "hosts", viewer_pct, "last_seen"
    )


def page_load_weights(log: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Compute each page's views and bytes, its asset requests and bytes, and its mean load size.

    A successful ``GET`` of an image, style sheet or script is attributed to the host's latest page
    view in the same second or up to ``within_seconds`` earlier.
    """
    is_asset = (
        (F.col("method") == "GET")
        & F.col("status").isin(*SUCCESS_STATUSES)
        & extension_of(F.col("path")).isin(*ASSET_EXTENSIONS)
    )
    events = _build_events(log, is_asset, within_seconds)
    is_view = F.col("path").isNull()
    return (
        _match_preceding_views(events, within_seconds)
        .groupBy("page")
        .agg(
            F.count_if(is_view).alias("views"),
            total(F.when(is_view, F.col("size"))).alias("page_size"),
            F.count_if(~is_view).alias("asset_requests"),
            F.count_distinct("path").alias("assets"),
            total(F.when(~is_view, F.col("size"))).alias("asset_size"),
        )
        .withColumn("mean_load_size", F.expr("(page_size + asset_size) / views"))
    )


def _build_events(
    log: DataFrame, request_filter: Column, within_seconds: int
) -> DataFrame:
    """Return page views (``page`` set) and other requests (``path`` set) matching the filter.

    Events are shuffled once, by host and time ``block``, which mitigates skew by spreading a busy
    host across tasks. A view in the last ``within_seconds`` of its block is replicated into the
    next block.
    """
    end_expr = f"second + IF(page IS NULL, 0, {within_seconds})"
    blocks_expr = f"sequence({_time_block_expr('second', within_seconds)}, {_time_block_expr(end_expr, within_seconds)})"
    events = (
        select_visit_lines(log, "method", "status", "size", "path", "page")
        .filter(
            F.col("page").isNotNull() | (request_filter & F.col("path").isNotNull())
        )
        .selectExpr(
            "host",
            "page",
            "IF(page IS NULL, path, NULL) AS path",
            "size",
            f"explode({blocks_expr}) AS block",
            "second",
            "IF(page IS NULL, NULL, line_id) AS line_id",
        )
    )
    return repartition_for_reuse(events, "block", "host")


def _match_preceding_views(events: DataFrame, within_seconds: int) -> DataFrame:
    """Attribute each request to the latest ``page`` viewed up to ``within_seconds`` earlier.

    Each view is returned once, and unmatched requests are dropped. Ties between views in the same
    second resolve to the greatest ``line_id``.
    """
    host_window = Window.partitionBy("block", "host").orderBy("second")
    latest_view = F.max(
        F.expr("IF(path IS NULL, struct(second, line_id, page), NULL)")
    ).over(host_window)
    has_recent_view = (
        f"view.line_id IS NOT NULL AND second - view.second <= {within_seconds}"
    )
    return (
        events.withColumn("view", latest_view)
        .filter(
            f"IF(path IS NULL, block = {_time_block_expr('second', within_seconds)}, {has_recent_view})"
        )
        .selectExpr(
            "host", "second", "path", "size", "coalesce(page, view.page) AS page"
        )
    )


def _time_block_expr(second_expr: str, within_seconds: int) -> str:
    return f"({second_expr}) DIV {SLOTS_PER_BLOCK * within_seconds}"
