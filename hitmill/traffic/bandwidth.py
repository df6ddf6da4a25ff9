"""Bandwidth metrics for burstable (percentile) billing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from hitmill.functions.numbers import total
from hitmill.operators.axes import pad
from hitmill.operators.fields import timed_lines
from hitmill.operators.reuse import add_optimizer_barrier


def monthly_bandwidth(
    log: DataFrame, percentile: int = 95, interval_seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Return ``intervals``, ``total_size``, and billed and peak bits per second per UTC month.

    Burstable billing measures the rate in every interval and discards the busiest ones: the billed
    rate is the lowest that covers ``percentile`` percent of the intervals. Idle intervals between
    the log's first and last line are included. Each month sorts only one row per interval,
    regardless of the number of lines.
    """
    bytes_per_slot = add_optimizer_barrier(
        timed_lines(log, "second", "size")
        .groupBy(F.expr(f"second DIV {interval_seconds} AS slot"))
        .agg(F.sum("size").alias("size"))
    )
    slot_range = bytes_per_slot.selectExpr("sequence(min(slot), max(slot)) AS slots")
    month_expr = f"trunc(date_from_unix_date(INT(slot * {interval_seconds} DIV {SECONDS_PER_DAY})), 'month')"
    cumulative_fraction = F.cume_dist().over(
        Window.partitionBy("utc_month").orderBy("size")
    )
    return (
        pad(bytes_per_slot, slot_range.selectExpr("explode(slots) AS slot"))
        .groupBy("slot")
        .agg(total("size").alias("size"))
        .selectExpr(
            "*", f"{month_expr} AS utc_month", f"8D * size / {interval_seconds} AS rate"
        )
        .withColumn("is_enough", cumulative_fraction >= percentile / 100)
        .groupBy("utc_month")
        .agg(
            F.count("*").alias("intervals"),
            F.sum("size").alias("total_size"),
            F.expr("min(rate) FILTER (WHERE is_enough) AS billed_bps"),
            F.max("rate").alias("peak_bps"),
            F.timestamp_seconds(
                F.expr("min_by(slot, (-size, slot))") * interval_seconds
            ).alias("peak_start"),
        )
    )
