"""Point-in-range joins over integers, implemented as equi-joins on aligned grid cells.

Ranges run from ``low`` to ``high`` inclusive. A range with ``low > high`` is empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell width grows by a factor of 2^4 from one grid level to the next.
_GRID_BITS = 4


def range_join(
    points: DataFrame, point_col: str, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point to every range that has the same keys and contains it.

    Each range is indexed at the finest grid level whose cells are wider than the range, so it
    overlaps one or two cells regardless of its width. Each point probes one cell per level used by
    its key. Only a few disjoint ranges fit in a cell, so the cost per point does not grow with the
    number of disjoint ranges.
    """
    level_expr = f"CAST(ceil(length(bin(high - low)) / {_GRID_BITS}) * {_GRID_BITS} AS INT) AS bits"
    ranges_with_level = ranges.filter("low <= high").selectExpr("*", level_expr)
    range_cells = ranges_with_level.selectExpr(
        "*", "explode(sequence(shiftright(low, bits), shiftright(high, bits))) AS cell"
    )
    levels_by_key = ranges_with_level.groupBy(*keys).agg(
        F.collect_set("bits").alias("grids")
    )
    return (
        points.join(levels_by_key, list(keys))
        .withColumn("bits", F.explode("grids"))
        .selectExpr("*", f"shiftright({point_col}, bits) AS cell")
        .join(range_cells, [*keys, "bits", "cell"])
        .filter(f"{point_col} BETWEEN low AND high")
        .drop("grids", "bits", "cell", "low", "high")
    )


def min_over_containing_ranges(
    points: DataFrame,
    point_col: str,
    ranges: DataFrame,
    value_col: str,
    point_bits: int,
) -> DataFrame:
    """Add the minimum ``value_col`` over the ranges containing each point, or null if none does.

    Points must be distinct and lie in [0, 2^``point_bits``). Each range is covered exactly by its
    first and last fully contained cell at each power-of-two width, and each cell keeps only its
    minimum value. A point therefore matches at most one candidate per bit, no matter how deeply
    the ranges nest.
    """
    levels = f"explode(sequence(0, {point_bits})) AS bits"
    max_point = 2**point_bits - 1
    cell_minimums = (
        ranges.filter(f"low <= {max_point} AND high >= 0")
        .selectExpr(
            value_col,
            "greatest(low, 0) AS low",
            f"least(high, {max_point}) AS high",
            levels,
        )
        .withColumns(
            {
                "first": F.expr("shiftright(low - 1, bits) + 1"),
                "last": F.expr("shiftright(high + 1, bits) - 1"),
            }
        )
        .filter("first <= last")
        .selectExpr(value_col, "bits", "explode(array(first, last)) AS cell")
        .groupBy("cell", "bits")
        .agg(F.min(value_col).alias(value_col))
    )
    return (
        points.selectExpr("*", levels)
        .selectExpr("*", f"shiftright({point_col}, bits) AS cell")
        .join(cell_minimums, ["cell", "bits"], "left")
        .filter(f"{value_col} IS NOT NULL OR bits = 0")
        .groupBy(*points.columns)
        .agg(F.min(value_col).alias(value_col))
    )
