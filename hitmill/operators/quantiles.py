"""Exact percentiles of non-negative integers, without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.running import add_prefix_sum


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative count ``at_or_below`` and the group's ``total`` count.

    ``histogram`` must have one row per group and value. Values are bucketed into blocks by integer
    square root, so blocks are narrow where values are small and dense. For values up to 10^12, a
    group has at most a million blocks of at most two million rows each.
    """
    bucketed = histogram.withColumn("block", F.expr(f"floor(sqrt({value_col}))"))
    prefix_sums = add_prefix_sum(bucketed, keys, [value_col], count_col)
    return prefix_sums.withColumn("at_or_below", F.expr(f"before + {count_col}"))


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent``% at or below it.

    Apply it to the output of ``add_cumulative_counts``.
    """
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * at_or_below >= {percent} * total)"
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the middle value, or the mean of the two middle values.

    Apply it to the output of ``add_cumulative_counts``.
    """
    upper_median = F.expr(f"min({value_col}) FILTER (WHERE 2 * at_or_below > total)")
    return (percentile(value_col, 50) + upper_median) / 2
