"""Graph analyses of observed page transitions. Each returns one row per viewed page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.navigation.routes import build_page_arrivals
from hitmill.operators import graphs
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.sources.scratch import materialize
from hitmill.visits.cutting import VISIT_GAP


def count_page_transitions(log_df: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Materialize the ``previous_page, page, moves`` counts used by this module's analyses.

    ``previous_page`` is null for the first page of a visit.
    """
    grouped_arrivals = build_page_arrivals(log_df, gap).groupBy("previous_page", "page")
    return materialize(grouped_arrivals.agg(F.count("*").alias("moves")), "moves")


def page_importance(
    transitions_df: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``page, transitions_in, score``, using PageRank weighted by transition counts."""
    nodes_df = transitions_df.groupBy(F.col("page").alias("node")).agg(
        F.expr("sum(IF(previous_page IS NULL, 0, moves)) AS transitions_in")
    )
    edges_df = _build_edges(transitions_df)
    outgoing_totals_df = add_optimizer_barrier(
        edges_df.groupBy("node").agg(F.sum("moves").alias("clicks"))
    )
    weighted_edges_df = edges_df.join(outgoing_totals_df, "node").selectExpr(
        "node", "target", "moves / clicks AS weight"
    )
    scores_df = graphs.page_rank(
        graphs.Graph.of(nodes_df, weighted_edges_df), damping, tolerance
    )
    return scores_df.withColumnRenamed("node", "page")


def page_click_depth(transitions_df: DataFrame, home: str = "/") -> DataFrame:
    """Return ``page, depth, via``: the shortest click distance from ``home`` and the predecessor."""
    graph = graphs.Graph.of(
        _build_nodes(transitions_df), _build_edges(transitions_df).drop("moves")
    )
    return graphs.breadth_first_search(graph, home).withColumnRenamed("node", "page")


def goal_reach_probability(
    transitions_df: DataFrame, goal: str, max_clicks: int = 10
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from each page within ``max_clicks`` clicks.

    Returns ``page, departures, probability``. Navigation is modelled as a Markov chain in which a
    visitor follows a link or ends the visit at the observed rates. Every arrival is followed by
    exactly one such departure, so the two counts are equal.
    """
    nodes_df = add_optimizer_barrier(
        transitions_df.groupBy(F.col("page").alias("node")).agg(
            F.sum("moves").alias("departures")
        )
    )
    reversed_edges_df = (
        _build_edges(transitions_df)
        .join(nodes_df, "node")
        .selectExpr("target AS node", "node AS target", "moves / departures AS weight")
    )
    probabilities_df = graphs.hitting_probability(
        graphs.Graph.of(nodes_df, reversed_edges_df), goal, max_clicks
    )
    return probabilities_df.withColumnRenamed("node", "page")


def page_groups(transitions_df: DataFrame) -> DataFrame:
    """Return ``page, group_page, group_size`` for the connected components of bidirectional edges.

    Each group is identified by its lexicographically smallest page.
    """
    edges_df = _build_edges(transitions_df).drop("moves")
    bidirectional_edges_df = edges_df.join(
        edges_df.toDF("target", "node"), ["node", "target"], "semi"
    )
    members_df = materialize(
        _build_nodes(transitions_df)
        .join(graphs.connected_components(bidirectional_edges_df), "node", "left")
        .selectExpr("node AS page", "coalesce(component, node) AS component"),
        "groups",
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("page").alias("group_page"), F.count("*").alias("group_size")
    )
    return members_df.join(add_optimizer_barrier(groups_df), "component").drop(
        "component"
    )


def _build_nodes(transitions_df: DataFrame) -> DataFrame:
    return transitions_df.selectExpr("page AS node").distinct()


def _build_edges(transitions_df: DataFrame) -> DataFrame:
    clicks_df = transitions_df.filter("previous_page IS NOT NULL")
    return clicks_df.selectExpr("previous_page AS node", "page AS target", "moves")
