"""Iterative graph algorithms implemented with joins and aggregations.

State is checkpointed to shared storage every few iterations. This keeps query plans short and
limits recomputation after an executor loss to the iterations since the last checkpoint. Each
checkpoint releases the previous one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.sources.scratch import (
    Checkpoint,
    append_to_scratch,
    materialize,
    new_scratch_folder,
    temporary_table,
)

EDGES_PER_SALT = 200_000
STEPS_PER_CHECKPOINT = 10
LEVELS_PER_CHECKPOINT = 5

# Depths are 32-bit. A shortcut edge only reaches this length on a cycle with no incoming edges.
_UNLIMITED_HOPS = 2**30


@dataclass(frozen=True)
class Exchange:
    """One message-passing superstep, defined as SQL expressions over node and edge columns.

    Each node that satisfies ``sender`` sends ``message`` along its outgoing edges. The aggregate
    function ``merge`` combines a node's incoming messages into ``inbox``, which is null if there
    are none. ``update`` then maps node columns to expressions for their new values.
    """

    message: str
    merge: str
    update: dict[str, str]
    sender: str = "true"


@dataclass(frozen=True)
class Graph:
    """A directed graph that supports Pregel-style message passing.

    To handle skew, the outgoing edges of a high-degree node are salted (``lane`` is the salt and
    ``lanes`` the node's salt count), so that many tasks send its messages. Its incoming messages
    are partially aggregated in each task before the shuffle.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(
        cls,
        nodes: DataFrame,
        edges: DataFrame,
        edges_per_lane: int = EDGES_PER_SALT,
        checkpoint: Checkpoint | None = None,
    ) -> Graph:
        """Build a graph from one row per ``node`` and ``node, target`` edges.

        Both inputs may have additional columns.
        """
        edges = add_optimizer_barrier(edges)
        num_salts = F.expr(f"INT(ceil(count(*) / {edges_per_lane})) AS lanes")
        sized_edges = edges.join(
            add_optimizer_barrier(edges.groupBy("node").agg(num_salts)), "node"
        )
        salt = F.expr("pmod(hash(target), lanes) AS lane")
        salted_edges, _ = (checkpoint or Checkpoint("edges")).save(
            sized_edges.select(*edges.columns, salt)
        )
        salt_counts = salted_edges.groupBy("node").agg(F.expr("max(lane) + 1 AS lanes"))
        return cls(
            nodes.join(salt_counts, "node", "left").fillna(0, ["lanes"]), salted_edges
        )

    def run(self, state: DataFrame, exchange: Exchange, num_steps: int) -> DataFrame:
        """Run ``num_steps`` supersteps on ``state``, the graph's nodes plus any state columns."""
        columns = state.columns
        # Salt -1 matches no edge. It carries the node's own row, so the state is read only once.
        salt = F.expr(
            f"explode(sequence(-1, IF({exchange.sender}, lanes, 0) - 1)) AS lane"
        )
        receiver = F.expr("coalesce(target, node) AS node")
        state_aggs = [
            F.expr(f"max(IF(lane < 0, {c}, NULL)) AS {c}")
            for c in columns
            if c != "node"
        ]
        inbox = F.expr(
            f"{exchange.merge}(IF(target IS NULL, NULL, {exchange.message})) AS inbox"
        )
        updated_cols = [
            F.expr(f"{exchange.update.get(name, name)} AS {name}") for name in columns
        ]
        for _ in range(num_steps):
            messages = state.select("*", salt).join(
                self.edges, ["node", "lane"], "left"
            )
            state = (
                messages.groupBy(receiver).agg(inbox, *state_aggs).select(*updated_cols)
            )
        return state


def page_rank(graph: Graph, damping: float, tolerance: float) -> DataFrame:
    """Return the nodes with their PageRank ``score``, accurate to a relative ``tolerance``.

    The ``weight`` of each node's outgoing edges must sum to 1. With A as the damped transition
    matrix, the scores solve x = 1 + Ax and are normalized to sum to 1. This is equivalent to
    teleporting uniformly from dangling nodes.

    The convergence criterion guarantees the error bound. If the last iteration changed the scores
    by r, the remaining change is at most r + Ar + AAr + ... That series maps 1 to x, and x to at
    most d * x, where d bounds the mean length of the walks contributing to a score. Changes below
    e * (1 + x / d) therefore leave a relative error below 2e, or below 4e after normalization.

    The iterations use numeric IDs instead of node names and omit the nodes' other columns.
    """
    if not 0 < damping < 1 or tolerance < 1e-10:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance be at least 1e-10"
        )
    indexed_nodes = materialize(
        graph.nodes.withColumn("_number", F.monotonically_increasing_id()), "nodes"
    )
    targets = indexed_nodes.selectExpr(
        "node AS target", "_number AS target_number", "lanes target_lanes"
    )
    edges = (
        graph.edges.join(indexed_nodes.select("node", "_number"), "node")
        .join(targets, "target")
        .selectExpr(
            "_number AS node",
            "lane",
            "target_number AS target",
            "target_lanes",
            "weight",
        )
    )
    indexed_graph = Graph(
        indexed_nodes.selectExpr("_number AS node", "lanes"),
        materialize(edges, "edges"),
    )
    scores = _iterate_until_converged(indexed_graph, damping, tolerance).selectExpr(
        "node AS _number", "score"
    )
    return indexed_nodes.drop("lanes", "score").join(scores, "_number").drop("_number")


def _iterate_until_converged(
    graph: Graph, damping: float, tolerance: float
) -> DataFrame:
    new_score = f"1 + {damping}D * coalesce(inbox, 0)"
    exchange = Exchange(
        "score * weight", "sum", {"score": new_score, "previous": "score"}
    )
    checkpoint = Checkpoint("ranks")
    state, metrics = checkpoint.save(
        graph.nodes.selectExpr("*", "1D AS score"), nodes=F.count("*")
    )
    num_nodes = metrics["nodes"]
    if not num_nodes:
        return state
    walk_length_bound = (
        math.log(num_nodes, 1 / damping) + 2 + damping / (1 - damping) ** 2
    )
    while True:
        state = _propagate_scores(graph, state, damping, STEPS_PER_CHECKPOINT - 1)
        state, metrics = checkpoint.save(
            graph.run(state.selectExpr("*", "0D AS previous"), exchange, 1),
            error=F.expr(
                f"4 * max(abs(score - previous) / (1 + score / {walk_length_bound}D))"
            ),
            mass=F.sum("score"),
            leaving=F.expr(f"sum(score * IF(lanes > 0, 1 - {damping}D, 1))"),
        )
        if metrics["error"] <= tolerance:
            return state.withColumn("score", F.col("score") / metrics["mass"])
        # At convergence, outflowing mass equals inflowing mass. Rescaling to enforce that now
        # saves many iterations.
        state = state.withColumn(
            "score", F.col("score") * (num_nodes / metrics["leaving"])
        )


def _propagate_scores(
    graph: Graph, scores: DataFrame, damping: float, num_steps: int
) -> DataFrame:
    """Return the nodes with their ``score`` after ``num_steps`` iterations of x = 1 + Ax.

    Only the messages are shuffled: a node that receives none has score 1 and needs no row, and
    each edge carries its target's salt count in ``target_lanes``.
    """
    receiver_cols = [F.expr("target AS node"), F.expr("target_lanes AS lanes")]
    score = F.expr(f"1 + {damping}D * sum(coalesce(score, 1) * weight) AS score")
    salt = "explode(sequence(0, lanes - 1)) AS lane"
    for _ in range(num_steps):
        senders = scores.filter("lanes > 0").selectExpr("node", salt, "score")
        scores = (
            graph.edges.join(senders, ["node", "lane"], "left")
            .groupBy(*receiver_cols)
            .agg(score)
        )
    return graph.nodes.join(scores.select("node", "score"), "node", "left").fillna(
        1, ["score"]
    )


def breadth_first_search(graph: Graph, source: str) -> DataFrame:
    """Return the nodes with their hop distance from ``source`` (``depth``) and parent (``via``).

    Ties go to the smallest parent, and both columns are null for unreachable nodes. The search
    runs until no depth improves. At each checkpoint, settled nodes are removed from the working
    graph and chains, whether one-way or bidirectional, are halved in length. A chain of n nodes
    therefore takes about log n checkpoints.
    """
    is_source = F.col("node") == source
    initial_cols = {
        "depth": F.when(is_source, 0),
        "via": F.lit(None).cast("string"),
        "fresh": is_source,
    }
    graph = Graph(
        graph.nodes.withColumns(initial_cols),
        graph.edges.selectExpr(
            "node", "lane", "target", "1 AS hops", "node AS last_stop"
        ),
    )
    is_closer = "inbox IS NOT NULL AND (depth IS NULL OR inbox.depth < depth)"
    update = {
        "depth": "least(depth, inbox.depth)",
        "via": f"IF({is_closer}, inbox.via, least(via, IF(inbox.depth = depth, inbox.via, NULL)))",
        "fresh": is_closer,
    }
    exchange = Exchange(
        "struct(depth + hops AS depth, last_stop AS via)", "min", update, "fresh"
    )
    depth_checkpoint = Checkpoint("depths")
    edge_checkpoint = Checkpoint("edges")
    settled = None
    settled_dir = new_scratch_folder(graph.nodes.sparkSession, "settled")
    while True:
        state, metrics = depth_checkpoint.save(
            graph.run(graph.nodes, exchange, LEVELS_PER_CHECKPOINT),
            frontier=F.expr("min(IF(fresh, depth, NULL))"),
        )
        if metrics["frontier"] is None:
            nodes = state if settled is None else state.unionByName(settled)
            return nodes.drop("lanes", "fresh")
        may_change = f"depth IS NULL OR depth > {metrics['frontier']}"
        settled = append_to_scratch(
            state.filter(f"NOT (fresh OR {may_change})"), settled_dir
        )
        senders = state.filter(f"fresh OR {may_change}")
        targets = state.filter(may_change).selectExpr(
            "node AS target", "depth IS NULL AS unreached"
        )
        edges = graph.edges.join(senders, "node", "semi").join(targets, "target")
        with temporary_table(edges.drop("lane")) as remaining_edges:
            graph = Graph.of(
                senders.drop("lanes"),
                _bypass_trails(remaining_edges),
                checkpoint=edge_checkpoint,
            )


def _bypass_trails(edges: DataFrame) -> DataFrame:
    """Replace edges out of unreached nodes of in-degree 1 or 2 with shortcuts from predecessors.

    This is cyclic reduction. A target keeps its original edges if the shortcuts would increase its
    in-degree, so the graph never grows.
    """
    in_edge = "struct(node AS predecessor, hops AS earlier_hops)"
    predecessors = (
        edges.filter("unreached")
        .groupBy(F.col("target").alias("bypassed"))
        .agg(
            F.count("*").alias("ways"),
            F.expr(f"array(min({in_edge}), max({in_edge})) AS ends"),
        )
        .filter("ways <= 2")
        .selectExpr("bypassed AS node", "inline(array_distinct(ends))")
    )
    shortcuts = (
        edges.join(predecessors, "node", "left")
        .selectExpr(
            "coalesce(predecessor, node) AS node",
            "target",
            "hops + coalesce(earlier_hops, 0) AS hops",
            "last_stop",
            "true AS is_new",
        )
        .filter(f"node != target AND hops < {_UNLIMITED_HOPS}")
    )
    candidate_edges = add_optimizer_barrier(
        shortcuts.unionByName(
            edges.drop("unreached").withColumn("is_new", F.lit(False))
        )
        .groupBy("node", "target", "is_new")
        .agg(F.expr("min(struct(hops, last_stop)) AS best"))
    )
    choices = candidate_edges.groupBy("target").agg(
        F.expr("2 * count_if(is_new) <= count(*) AS is_new")
    )
    selected_edges = candidate_edges.join(
        add_optimizer_barrier(choices), ["target", "is_new"]
    )
    return selected_edges.select("node", "target", "best.*")


def hitting_probability(reversed_graph: Graph, goal: str, num_steps: int) -> DataFrame:
    """Return the nodes with the ``probability`` that a random walk from each one reaches ``goal``.

    Walks take at most ``num_steps`` steps. Edges are reversed, pointing from a transition's
    destination to its origin, and ``weight`` is the transition probability.
    """
    is_goal = F.col("node") == goal
    state = reversed_graph.nodes.withColumns(
        {"is_goal": is_goal, "probability": is_goal.cast("double")}
    )
    update = {"probability": "IF(is_goal, 1, least(coalesce(inbox, 0), 1))"}
    exchange = Exchange("probability * weight", "sum", update, sender="probability > 0")
    checkpoint = Checkpoint("chances")
    while num_steps > STEPS_PER_CHECKPOINT:
        state, _ = checkpoint.save(
            reversed_graph.run(state, exchange, STEPS_PER_CHECKPOINT)
        )
        num_steps -= STEPS_PER_CHECKPOINT
    return reversed_graph.run(state, exchange, num_steps).drop("lanes", "is_goal")


def find_forest_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for acyclic ``node, parent`` links with one row per node.

    Uses pointer jumping: each iteration replaces a node's parent with its grandparent, halving the
    tree height. Nodes that have reached their root leave the working set and are then only used
    for lookups.
    """
    checkpoint = Checkpoint("links")
    settled_dir = new_scratch_folder(links.sparkSession, "roots")
    pending, _ = checkpoint.save(links.selectExpr("node", "parent", "false AS at_root"))
    parent_lookup = pending
    while True:
        updated, metrics = checkpoint.save(
            pending.join(
                parent_lookup.toDF("parent", "above", "is_root"), "parent", "left"
            ).selectExpr(
                "node",
                "coalesce(above, parent) AS parent",
                "above IS NULL OR is_root AS at_root",
            ),
            climbing=F.count_if(~F.col("at_root")),
        )
        settled = append_to_scratch(updated.filter("at_root"), settled_dir)
        if not metrics["climbing"]:
            return settled.selectExpr("node", "parent AS root")
        pending = updated.filter("NOT at_root")
        parent_lookup = pending.union(settled)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for ``node, target`` edges that are listed in both directions.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node is relabeled to the
    neighbor with the lowest random priority, which shrinks the graph by a constant factor, so the
    number of iterations is logarithmic even for long chains. A node's priority is the minimum of
    one hash per edge, so high-degree nodes absorb their neighbors immediately.
    """
    label_mappings = []
    checkpoint = Checkpoint("edges")
    for seed in count():
        edges, metrics = checkpoint.save(edges, edges=F.count("*"))
        if not metrics["edges"]:
            break
        priority = F.expr(f"min(xxhash64({seed}, node, target)) AS lot")
        labels = materialize(
            edges.join(
                add_optimizer_barrier(edges.groupBy("node").agg(priority)), "node"
            )
            .selectExpr(
                "struct(lot, node AS name) AS bid",
                "explode(array(node, target)) AS node",
            )
            .groupBy("node")
            .agg(F.expr("min(bid).name AS component")),
            "names",
        )
        label_mappings.append(labels)
        edges = (
            edges.join(labels, "node")
            .join(labels.toDF("target", "target_component"), "target")
            .selectExpr("component AS node", "target_component AS target")
            .filter("node != target")
            .distinct()
        )
    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for labels in reversed(label_mappings):
        components = labels.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components
