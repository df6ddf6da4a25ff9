"""Row ranking within groups that may be far too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.operators.running import Order, assign_range_blocks, add_prefix_sum

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle. If
    ``k`` exceeds the threshold for that optimization, all rows are ranked instead. In both cases,
    no task receives an entire group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(window)).filter(f"rank <= {k}")
    ranked = rank_all(df, keys, order).filter(f"rank <= {k}")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def rank_all(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based bigint ``rank`` within each group. ``order`` must break all ties."""
    prefix_counts = add_prefix_sum(
        assign_range_blocks(df, [*keys, *order]), keys, order, "1"
    )
    return prefix_counts.select(*df.columns, F.expr("before + 1 AS rank"))
