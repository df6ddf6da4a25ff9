"""Link proxy log lines into visitors by iterative matching with window functions and joins.

In each round, every page view without a predecessor finds the latest view without a successor for
each transition type. It proposes the most likely candidate if that is more likely than a new
visitor arriving, and each candidate accepts its highest-scoring proposal. The lookback spans any
number of blocks, so the result does not depend on block boundaries or on the density of the lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_MINUTE
from hitmill.operators.deliveries import deduplicate_by_key
from hitmill.operators.graphs import find_forest_roots
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.operators.running import estimate_num_partitions
from hitmill.sources.scratch import Checkpoint, materialize_with_metrics

ROOT = "/"

# A proxy's visitor arrival rate is measured over this many minutes before and after a page view.
RATE_WINDOW_MINUTES = 15

# Per transition type: the columns both views must share, and a SQL filter on the source view.
_TRANSITION_TYPES = {
    "same_topic": (["topic"], f"section != '{ROOT}'"),
    "same_section": (["section"], f"section != '{ROOT}'"),
    "from_root": ([], f"section = '{ROOT}'"),
    "elsewhere": ([], "true"),
}

_SORT_COLUMNS = ("second", "line_id")


@dataclass(frozen=True)
class BrowsingModel:
    """Model of an individual visitor's browsing behavior.

    ``stay`` is the probability of another page view. The delay until that view, in seconds, is
    log-logistic with median ``pause`` and shape ``steadiness``, and is at most ``gap``.
    """

    stay: float
    pause: float
    steadiness: float
    gap: int

    def urge(self, idle_seconds: Column) -> Column:
        """Return the hazard rate of another view after ``idle_seconds``; constant up to ``pause``."""
        clamped_idle = F.greatest(idle_seconds, F.lit(self.pause))
        survival = 1 / (1 + (clamped_idle / self.pause) ** self.steadiness)
        density = F.when(
            idle_seconds <= self.gap,
            self.steadiness * survival * (1 - survival) / clamped_idle,
        )
        return self.stay * density / (1 - self.stay + self.stay * survival)


@dataclass(frozen=True)
class _BlockBoundaries:
    """The first host and second of each block, and the number of tasks that process the blocks."""

    starts: DataFrame
    tasks: int

    def latest_offers(
        self,
        lines: DataFrame,
        lookups: dict[str, tuple[list[str], str]],
        lookback_seconds: float,
    ) -> DataFrame:
        """Return the lines flagged ``seeks`` with the latest preceding view flagged ``offers``.

        Adds one ``second, line_id`` struct column per entry in ``lookups``, which has the same
        format as ``_TRANSITION_TYPES``. The struct may be null if the view is more than
        ``lookback_seconds`` earlier. All lookups share one shuffle, in which each block also
        receives the last candidate per topic from earlier blocks.
        """
        topic_keys = ["block", "host", "section", "topic"]
        block_starts = F.broadcast(self.starts)
        precedes_block = F.expr(
            f"host = next_host AND block < next AND start - second <= {lookback_seconds}D"
        )
        boundary_candidates = lines.filter("offers").join(
            block_starts, precedes_block, "semi"
        )
        carried_forward = (
            deduplicate_by_key(boundary_candidates, topic_keys, _SORT_COLUMNS)
            .join(block_starts, precedes_block)
            .withColumns({"block": F.col("next"), "seeks": F.lit(False)})
            .select(*lines.columns)
        )
        candidate_cols = {}
        for name, (partition_cols, source_filter) in lookups.items():
            window = Window.partitionBy("block", "host", *partition_cols).orderBy(
                *_SORT_COLUMNS
            )
            last_candidate = F.expr(
                f"last(IF(offers AND {source_filter}, struct(second, line_id), NULL), true)"
            )
            candidate_cols[name] = last_candidate.over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        return (
            lines.union(deduplicate_by_key(carried_forward, topic_keys, _SORT_COLUMNS))
            .repartition(self.tasks, "block", "host")
            .withColumns(candidate_cols)
            .filter("seeks")
        )


def assign_visitor_ids(
    lines: DataFrame, lifts: DataFrame, model: BrowsingModel, attempts: int
) -> DataFrame:
    """Add ``visitor_id`` to lines that have ``block``, ``is_view``, ``topic`` and ``section``.

    Block numbers must follow the order of host, second and ``line_id``. ``lifts`` has one row per
    topic and one column per transition type.
    """
    block_starts, metrics = materialize_with_metrics(
        lines.groupBy("block", "host")
        .agg(F.min("second").alias("start"), F.count("*").alias("lines"))
        .groupBy("block")
        .agg(
            F.expr("min(struct(host AS next_host, start)) AS first"),
            F.expr("sum(lines) lines"),
        )
        .selectExpr("block AS next", "first.*", "lines"),
        "starts",
        lines=F.sum("lines"),
    )
    blocks = _BlockBoundaries(
        block_starts, estimate_num_partitions(lines.sparkSession, metrics["lines"] or 0)
    )
    views = _with_arrival_rates(lines, model).join(lifts, "topic")
    roots = find_forest_roots(_link_views(views, blocks, model, attempts)).toDF(
        "anchor", "root"
    )
    lines_with_roots = _with_anchors(lines, blocks, model).join(roots, "anchor", "left")
    return lines_with_roots.select(
        *lines.columns, F.coalesce("root", "anchor").alias("visitor_id")
    )


def _with_arrival_rates(lines: DataFrame, model: BrowsingModel) -> DataFrame:
    """Return page views with their host's rolling ``arrival_rate``, in new visitors per second."""
    views = lines.filter("is_view").withColumn(
        "minute", F.expr(f"second DIV {SECONDS_PER_MINUTE}")
    )
    window = (
        Window.partitionBy("host")
        .orderBy("minute")
        .rangeBetween(-RATE_WINDOW_MINUTES, RATE_WINDOW_MINUTES)
    )
    rate = (
        (1 - model.stay)
        * F.sum("count").over(window)
        / ((2 * RATE_WINDOW_MINUTES + 1) * SECONDS_PER_MINUTE)
    )
    rates = views.groupBy("host", "minute").count().withColumn("arrival_rate", rate)
    return views.join(rates.drop("count"), ["host", "minute"]).drop(
        "path", "is_view", "minute"
    )


def _link_views(
    views: DataFrame, blocks: _BlockBoundaries, model: BrowsingModel, attempts: int
) -> DataFrame:
    """Return ``node, parent`` edges from each linked view to the same visitor's previous view.

    Views with both a predecessor and a successor are excluded from later rounds.
    """
    lookups = {f"{kind}_offer": lookup for kind, lookup in _TRANSITION_TYPES.items()}
    scores = {
        kind: F.col(kind) * model.urge(F.expr(f"second - {kind}_offer.second"))
        for kind in _TRANSITION_TYPES
    }
    candidate_structs = ", ".join(
        f"struct({kind} AS odds, {kind}_offer.line_id AS parent)"
        for kind in _TRANSITION_TYPES
    )
    checkpoint = Checkpoint("views")
    views = views.selectExpr("*", "true AS seeks", "true AS offers")
    links = views.selectExpr("line_id AS node", "line_id AS parent").limit(0)
    for _ in range(attempts):
        views, _ = checkpoint.save(views)
        best_candidates = (
            blocks.latest_offers(views, lookups, model.gap)
            .withColumns(scores)
            .selectExpr(
                *_SORT_COLUMNS, "arrival_rate", f"greatest({candidate_structs}) AS bid"
            )
        )
        new_links, metrics = materialize_with_metrics(
            add_optimizer_barrier(best_candidates)
            .filter("bid.odds > arrival_rate")
            .groupBy("bid.parent")
            .agg(F.expr("min_by(line_id, struct(-bid.odds, second, line_id)) AS node")),
            "links",
            links=F.count("*"),
        )
        if not metrics["links"]:
            break
        links = links.unionByName(new_links)
        views = (
            views.join(new_links.toDF("earlier", "line_id"), "line_id", "left")
            .join(new_links.toDF("line_id", "later"), "line_id", "left")
            .withColumn("seeks", F.expr("seeks AND earlier IS NULL"))
            .withColumn("offers", F.expr("offers AND later IS NULL"))
            .filter("seeks OR offers")
            .select(*views.columns)
        )
    return links


def _with_anchors(
    lines: DataFrame, blocks: _BlockBoundaries, model: BrowsingModel
) -> DataFrame:
    """Add ``anchor``: the ``line_id`` of the page view a line is attributed to, or else its own.

    A line that is not a page view is attributed to the latest recent view in its topic, falling
    back to its section and then to the host's latest view within the visit gap.
    """
    scopes = {"in_topic": ["topic"], "in_section": ["section"], "anywhere": []}
    max_age_seconds = {
        name: 4 * model.pause if partition_cols else model.gap
        for name, partition_cols in scopes.items()
    }
    anchor_exprs = ", ".join(
        f"IF(second - {name}.second <= {seconds}D, {name}.line_id, NULL)"
        for name, seconds in max_age_seconds.items()
    )
    return blocks.latest_offers(
        lines.selectExpr("*", "true AS seeks", "is_view AS offers"),
        {name: (partition_cols, "true") for name, partition_cols in scopes.items()},
        max(max_age_seconds.values()),
    ).selectExpr(
        *lines.columns,
        f"IF(is_view, line_id, coalesce({anchor_exprs}, line_id)) AS anchor",
    )
