"""Running sums and maxima over groups that may be far too large for a single task.

A plain window function sorts an entire group in one task. Here, rows carry a ``block`` column that
increases with the sort order. Each block is scanned independently, and the scan across blocks only
processes one summary row per block.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.operators.reuse import repartition_for_reuse
from hitmill.sources.scratch import materialize

Order = Sequence[Column | str]

# Blocks are hash-partitioned, so several per task are needed to balance the load.
BLOCKS_PER_TASK = 8
MAX_QUANTILE_BLOCKS = 1024

# Number of log lines a task can comfortably sort or group in memory.
ROWS_PER_TASK = 250_000


def assign_range_blocks(
    rows: DataFrame, order: Order, blocks: int | None = None
) -> DataFrame:
    """Add ``block`` by range partitioning into similar sizes. ``order`` must break all ties.

    Boundaries are sampled, so the result is materialized to give all consumers the same blocks.
    """
    partitioned = (
        rows.repartitionByRange(blocks, *order)
        if blocks
        else rows.repartitionByRange(*order)
    )
    return materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )


def assign_quantile_blocks(
    rows: DataFrame, column: str, tasks: int | None = None
) -> DataFrame:
    """Add ``block`` by bucketing a unique numeric column at its approximate quantiles.

    Computing the boundaries reads only that column.
    """
    tasks = tasks or get_shuffle_partitions(rows.sparkSession)
    num_blocks = min(BLOCKS_PER_TASK * tasks, MAX_QUANTILE_BLOCKS)
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    boundaries = sorted(
        set(rows.approxQuantile(column, probabilities, 0.25 / num_blocks))
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="block").transform(
        rows
    )
    # Cast to int: a window or join on a floating-point key would trigger a second shuffle.
    return bucketed.withColumn("block", F.col("block").cast("int"))


def add_prefix_sum(
    rows: DataFrame, keys: Sequence[str], order: Order, value: str
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the group's preceding rows, and its ``total``.

    ``value`` is a SQL expression.
    """
    partial_aggs = _compute_prefix_aggregate(rows, keys, order, F.expr(value), F.sum)
    prefix_sum = F.expr("coalesce(in_block, 0) + coalesce(carried, 0)")
    return partial_aggs.withColumn("before", prefix_sum).drop("in_block", "carried")


def add_prefix_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``before``, the maximum of ``value`` over the group's preceding rows.

    ``value`` is a SQL expression. ``before`` is null for the first row of each group.
    """
    partial_aggs = _compute_prefix_aggregate(
        rows, keys, order, F.expr(value), F.max, tasks
    )
    prefix_max = F.greatest("in_block", "carried")
    return partial_aggs.withColumn("before", prefix_max).drop(
        "in_block", "carried", "total"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` rows that keeps the partition size bounded."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def _compute_prefix_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    agg_func: Callable[[Column | str], Column],
    tasks: int | None = None,
) -> DataFrame:
    block_keys = [*keys, "block"]
    rows = repartition_for_reuse(rows, *block_keys, tasks=tasks)
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_summaries = (
        rows.groupBy(*block_keys)
        .agg(agg_func(value).alias("summary"))
        .select(
            *block_keys,
            agg_func("summary").over(preceding_blocks).alias("carried"),
            agg_func("summary").over(group_window).alias("total"),
        )
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("in_block", agg_func(value).over(preceding_rows))
        .join(block_summaries, block_keys)
        .drop("block")
    )
