"""Distributed 2D dominance sums: total weight of the points above and to the left of each point.

The plane is partitioned into vertical and horizontal strips that form a grid. One sweep sums the
contributions from a point's own grid column, a second those from its own grid row, and the rest
come from per-cell totals. Spark sorts the strips, and each task holds only one batch of points in
memory at a time.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.operators.axes import pad
from hitmill.operators.reuse import add_optimizer_barrier

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_dominance_sums(
    points_df: DataFrame, keys: Sequence[str], weights: Sequence[str], strip_width: int
) -> DataFrame:
    """For each point with ``y < x``, sum the weights of its group's points with ``x' <= x, y' > y``.

    Coordinates must be integers with ``0 <= y <= x``. The result has a ``sum_<weight>`` column for
    each bigint column in ``weights``. Each task keeps ``strip_width`` running totals per weight.
    """
    weights, sum_cols = list(weights), [f"sum_{weight}" for weight in weights]
    binned_df = points_df.selectExpr(
        "*",
        f"x DIV {strip_width} AS col",
        f"y DIV {strip_width} AS row",
        *[f"0L AS {name}" for name in sum_cols],
    )
    top_to_bottom = [F.desc("y"), F.desc("x")]
    left_to_right = [F.asc("col"), F.asc("y")]
    col_offsets_df = binned_df.withColumn("place", F.col("x") % strip_width)
    strip_sums_df = _sweep_strips(
        col_offsets_df,
        [*keys, "col"],
        top_to_bottom,
        weights,
        strip_width,
        inclusive=True,
    )
    row_offsets_df = strip_sums_df.withColumn(
        "place", strip_width - 1 - F.col("y") % strip_width
    )
    strip_sums_df = _sweep_strips(
        row_offsets_df,
        [*keys, "row"],
        left_to_right,
        weights,
        strip_width,
        inclusive=False,
    ).where("y < x")
    cell_sums_df = _sum_dominating_cells(binned_df, keys, weights)
    total_exprs = [
        F.expr(f"sum_{w} + coalesce(far.{w}, 0) AS sum_{w}") for w in weights
    ]
    return strip_sums_df.join(cell_sums_df, [*keys, "col", "row"]).select(
        *points_df.columns, *total_exprs
    )


def _sweep_strips(
    points_df: DataFrame,
    strip_cols: list[str],
    order_by: list[Column],
    weights: list[str],
    strip_width: int,
    inclusive: bool,
) -> DataFrame:
    """Add to each point's sums the weights of preceding points in its strip with a lower ``place``.

    ``place`` is the point's offset within the strip. If ``inclusive`` is set, preceding points at
    the same offset also count, except for duplicates of the point itself.
    """
    sum_cols = [f"sum_{weight}" for weight in weights]

    def sweep_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        for batch in batches:
            for strip_key, strip_pdf in batch.groupby(strip_cols, sort=False):
                if strip_key != current_key:
                    current_key = strip_key
                    tree = np.zeros((strip_width + 1, len(weights)), np.int64)
                    last_point = [[-1, -1]]
                    last_sums = np.zeros(len(weights), np.int64)
                offsets = strip_pdf["place"].to_numpy(np.int64)
                weight_values = strip_pdf[weights].to_numpy()
                tiebreakers = np.arange(len(strip_pdf)) * inclusive
                sums = _earlier_and_greater(
                    -(offsets * len(strip_pdf) + tiebreakers), weight_values
                )
                sums += _query_fenwick_tree(tree, offsets + inclusive)
                _update_fenwick_tree(tree, offsets, weight_values)
                coords = strip_pdf[["x", "y"]].to_numpy()
                is_new_point = np.diff(coords, axis=0, prepend=last_point).any(axis=1)
                sums = np.vstack([last_sums, sums[is_new_point]])[
                    np.cumsum(is_new_point)
                ]
                last_point, last_sums = coords[-1:], sums[-1]
                strip_pdf[sum_cols] += sums
                yield strip_pdf

    sorted_df = points_df.repartition(*strip_cols).sortWithinPartitions(
        *strip_cols, *order_by
    )
    return sorted_df.mapInPandas(sweep_partition, points_df.schema)


def _query_fenwick_tree(tree: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of the Fenwick tree's weights at each index."""
    sums = np.zeros((len(indices), tree.shape[1]), tree.dtype)
    while indices.any():
        sums += tree.take(indices, axis=0)
        indices = indices & (indices - 1)
    return sums


def _update_fenwick_tree(
    tree: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> None:
    nodes = indices + 1
    while len(nodes):
        for totals, increments in zip(tree.T, weights.T):
            np.add.at(totals, nodes, increments)
        nodes = nodes + (nodes & -nodes)
        in_bounds = nodes < len(tree)
        nodes = nodes[in_bounds]
        weights = weights.compress(in_bounds, axis=0)


def _sum_dominating_cells(
    binned_df: DataFrame, keys: Sequence[str], weights: list[str]
) -> DataFrame:
    """Return each cell's ``far`` struct: the weight sums of all cells strictly left and above."""
    cell_cols = [*keys, "col", "row"]
    sum_exprs = [F.sum(weight).alias(weight) for weight in weights]
    cell_totals_df = add_optimizer_barrier(
        binned_df.groupBy(*cell_cols).agg(*sum_exprs)
    )
    grid_columns_df = cell_totals_df.select(*keys, "col").distinct()
    grid_df = grid_columns_df.selectExpr("*", "explode(sequence(0, col)) AS row")
    cells_df = pad(cell_totals_df, grid_df).groupBy(*cell_cols).agg(*sum_exprs)
    for partition_col, order_by in (("row", F.asc("col")), ("col", F.desc("row"))):
        window = Window.partitionBy(*keys, partition_col).orderBy(order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        cells_df = cells_df.withColumns(
            {weight: F.sum(weight).over(preceding_window) for weight in weights}
        )
    return cells_df.select(*cell_cols, F.struct(*weights).alias("far"))


def _earlier_and_greater(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each value, sum the ``weights`` rows of all preceding values that are greater.

    Each pair is compared at the most significant bit where their ranks differ. A stable sort on
    each successive bit keeps values with the same higher bits contiguous and in input order.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    order = np.arange(len(ranks))
    sums = np.zeros_like(weights)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        high_bits, is_set = np.divmod(ranks[order] >> bit, 2)
        masked_weights = weights[order] * is_set[:, None]
        prefix_sums = np.cumsum(masked_weights, axis=0) - masked_weights
        is_group_start = np.diff(high_bits, prepend=-1) != 0
        group_start = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
        sums[order] += (prefix_sums - prefix_sums[group_start]) * (1 - is_set[:, None])
        order = order[np.argsort(is_set.astype(bool), kind="stable")]
    return sums
