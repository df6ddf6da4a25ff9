"""Link 64-bit fingerprints within a small Hamming distance, using a self-join of binary tries.

Trie nodes are traversed in pairs, accumulating the Hamming distance between their prefixes. A pair
that exceeds the distance threshold is pruned together with its subtrees.

Applying the full threshold of d bits from the root would prune almost nothing near the top. So the
bits are split into d + 1 blocks, with one trie per rotation that starts at a block boundary, and
the threshold grows from 0 by one bit per block. Any d differing bits satisfy that threshold in at
least one trie (the pigeonring principle: Qin and Xiao, 2018), so no match is missed.

Spark expands node pairs, one per row, while they have too many leaves for a single task. Tasks
finish the traversal locally and return a spanning forest of the matches rather than every pair.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import lengths_to_offsets
from hitmill.llm.batches import flat_map_batches
from hitmill.llm.columns import skew_safe_left_join
from hitmill.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
LEAVES_PER_PAIR = 50_000

_LEVELS_PER_PASS = 4
_PAIR_BATCH_SIZE = 2**15
_CHUNK_BYTES = 2**19
_UNSIGNED_LTE_EXPR = "IF((a < 0) = (b < 0), a <= b, b < 0)"


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, leaves_per_pair: int = LEAVES_PER_PAIR
) -> DataFrame:
    """Return ``node, target`` edges between the distinct bigint values of ``fingerprint``.

    Two values are connected if and only if a chain of fingerprints links them with a Hamming
    distance of at most ``max_distance`` at each step.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or leaves_per_pair < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and leaves_per_pair at least 2"
        )
    depth = FINGERPRINT_BITS // (max_distance + 1)
    rotations = F.expr(f"explode(sequence(0, {max_distance * depth}, {depth})) AS turn")
    rotate_expr = "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS leaf"
    leaves = fingerprints.select("fingerprint", rotations).selectExpr(
        "turn", rotate_expr
    )

    task_inputs, oversized_pairs = [], None
    while True:
        leaves = leaves.withColumn(
            "node", F.shiftrightunsigned("leaf", FINGERPRINT_BITS - depth)
        )
        nodes = leaves.groupBy("turn", "node").agg(F.count("*").alias("size"))
        pairs, metrics = materialize_with_metrics(
            _expand_node_pairs(nodes, oversized_pairs, depth, max_distance),
            "node-pairs",
            crowded=F.count_if(F.col("size") > leaves_per_pair),
        )
        pair_nodes = pairs.selectExpr(
            "*", "explode(array_distinct(array(a, b))) AS node"
        )
        if not metrics["crowded"]:
            task_inputs.append(leaves.join(pair_nodes, ["turn", "node"]))
            break
        fits_in_task = F.col("size") <= leaves_per_pair
        task_inputs.append(
            _join_leaves_to_nodes(leaves, pair_nodes.filter(fits_in_task))
        )
        nodes_to_expand = (
            pair_nodes.filter(~fits_in_task).select("turn", "node", "depth").distinct()
        )
        leaves = materialize(
            _join_leaves_to_nodes(leaves, nodes_to_expand).select("turn", "leaf"),
            "leaves",
        )
        oversized_pairs = pairs.filter(~fits_in_task)
        depth = min(depth + _LEVELS_PER_PASS, FINGERPRINT_BITS)

    subtrees = (
        reduce(DataFrame.unionByName, task_inputs)
        .groupBy("turn", "depth", "a", "b")
        .agg(F.collect_list("leaf").alias("leaves"))
        .select("turn", "depth", "leaves")
    )
    build_forest = partial(_build_spanning_forest, max_distance=max_distance)
    return flat_map_batches(
        subtrees, build_forest, "node LONG, target LONG", _CHUNK_BYTES
    )


def _max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed over the first ``depth`` bits of two leaves."""
    return min((depth - 1) // (FINGERPRINT_BITS // (max_distance + 1)), max_distance)


def _expand_node_pairs(
    nodes: DataFrame, parent_pairs: DataFrame | None, depth: int, max_distance: int
) -> DataFrame:
    """Expand ``parent_pairs`` into descendant pairs ``a <= b`` within the distance threshold."""
    if parent_pairs is None:
        pairs = nodes.selectExpr("turn", "node AS a", "node AS b", "size")
    else:
        levels = f"({depth} - depth)"
        branch_expr = f"explode(sequence(0, shiftleft(1, {levels}) - 1))"
        pairs = (
            parent_pairs.selectExpr("*", f"{branch_expr} AS branch")
            .selectExpr("turn", "depth", f"shiftleft(a, {levels}) | branch AS a", "b")
            .join(nodes.toDF("turn", "a", "size_a"), ["turn", "a"])
            .selectExpr("*", f"{branch_expr} AS branch")
            .selectExpr("turn", "a", f"shiftleft(b, {levels}) | branch AS b", "size_a")
            .filter(
                f"{_UNSIGNED_LTE_EXPR} AND bit_count(a ^ b) <= {_max_prefix_distance(depth, max_distance)}"
            )
            .join(nodes.toDF("turn", "b", "size_b"), ["turn", "b"])
            .selectExpr("turn", "a", "b", "IF(a = b, size_a, size_a + size_b) AS size")
        )
    return pairs.filter("size > 1").withColumn("depth", F.lit(depth))


def _join_leaves_to_nodes(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each leaf to its ancestor's rows in ``nodes``. The join key may be heavily skewed."""
    join_keys = {"turn": F.col("turn"), "node": F.col("node")}
    return skew_safe_left_join(leaves, nodes, join_keys, F.col("leaf")).filter(
        "depth IS NOT NULL"
    )


def _build_spanning_forest(piece: pa.RecordBatch, max_distance: int) -> list:
    sizes = piece["leaves"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(piece.num_rows), sizes)
    leaves = piece["leaves"].flatten().to_numpy().view(np.uint64)
    leaves = leaves[np.lexsort((leaves, row_indices))]
    rotations = piece["turn"].to_numpy().astype(np.uint64)[row_indices]
    fingerprints, inverse = np.unique(
        leaves >> rotations | leaves << -rotations % FINGERPRINT_BITS,
        return_inverse=True,
    )
    roots = np.arange(len(fingerprints))
    for a, b in _find_close_leaf_pairs(
        leaves, sizes, piece["depth"].to_numpy(), max_distance
    ):
        _union_sets(roots, inverse[a], inverse[b])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [
        fingerprints.view(np.int64)[endpoints]
        for endpoints in (non_roots, roots[non_roots])
    ]


def _find_close_leaf_pairs(
    leaves: np.ndarray, sizes: np.ndarray, depths: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs within ``max_distance``.

    ``leaves`` concatenates the sorted leaves of each node pair. A node is a range of that array,
    and a pair is a column of five values: the start and end of both nodes, and their prefix
    distance. Depth-first traversal keeps the number of pending pairs small.
    """
    starts = lengths_to_offsets(sizes)[:-1]
    ends = lengths_to_offsets(sizes)[1:]
    prefixes = leaves >> np.repeat(FINGERPRINT_BITS - depths, sizes).astype(np.uint64)
    splits = starts + np.add.reduceat(
        prefixes == np.repeat(prefixes[starts], sizes), starts
    )
    distances = np.bitwise_count(prefixes[starts] ^ prefixes[ends - 1])
    initial_pairs = np.stack(
        [starts, splits, np.where(splits == ends, starts, splits), ends, distances]
    )
    pending = [
        (depth, initial_pairs[:, depths == depth])
        for depth in np.unique(depths).tolist()
    ]
    cumulative_zeros = {}
    while pending:
        depth, pairs = pending.pop()
        # Single-leaf nodes do not branch any further, so compare all remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue
        if depth not in cumulative_zeros:
            cumulative_zeros[depth] = lengths_to_offsets(
                ~leaves >> (FINGERPRINT_BITS - 1 - depth) & 1
            ).astype(np.int32)
        child_pairs = _expand_child_pairs(
            pairs[:, ~is_leaf_pair],
            cumulative_zeros[depth],
            _max_prefix_distance(depth + 1, max_distance),
        )
        for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE):
            pending.append(
                (depth + 1, child_pairs[:, start : start + _PAIR_BATCH_SIZE])
            )


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, threshold: int
) -> np.ndarray:
    """Return non-empty child pairs within the distance threshold, without symmetric duplicates."""
    a_start, a_end, b_start, b_end, distances = pairs
    a_split = a_start + cumulative_zeros[a_end] - cumulative_zeros[a_start]
    b_split = b_start + cumulative_zeros[b_end] - cumulative_zeros[b_start]
    child_pairs = np.hstack(
        [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_end, b_split, b_end, distances],
            [a_start, a_split, b_split, b_end, distances + 1],
            [a_split, a_end, b_start, b_split, distances + 1],
        ],
        dtype=np.int32,
    )
    a_start, a_end, b_start, b_end, distances = child_pairs
    has_leaves = (a_start < a_end) & (b_start < b_end)
    return child_pairs[:, has_leaves & (a_start <= b_start) & (distances <= threshold)]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a`` and ``b`` in place. A set's root is its smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
