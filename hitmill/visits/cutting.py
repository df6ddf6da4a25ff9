"""Sessionize each host's timestamped log lines into visits.

A visit ends after more than ``gap`` seconds of inactivity. Time is bucketed into slots of that
length, so a host's lines in one slot always belong to the same visit. Lines are pre-aggregated per
host and slot before the shuffle, and only the slots are sorted. This limits skew: even a proxy with
a third of all lines contributes just 48 rows per day to the sort.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_MINUTE
from hitmill.functions.numbers import total
from hitmill.operators.fields import HAS_HOST, timed_lines
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.operators.running import estimate_num_partitions
from hitmill.operators.sequences import PartitionedSequences
from hitmill.sources.scratch import materialize, materialize_with_metrics

VISIT_GAP = 30 * SECONDS_PER_MINUTE
VISIT_KEYS = ("host", "visit_number")

# Skew threshold: hosts with more lines are split across tasks, in blocks a quarter of this size.
LONG_VISIT_SETTING = "spark.hitmill.longVisitLines"
LONG_VISIT_LINES = 250_000


def select_visit_lines(log: DataFrame, *fields: str) -> DataFrame:
    """Return the lines that belong to visits, with ``host``, ``second`` and the given fields."""
    return timed_lines(log, "host", "second", *fields).filter(HAS_HOST)


def aggregate_time_slots(lines: DataFrame, gap: int, *measures: Column) -> DataFrame:
    """Aggregate visit lines into ``slot, host, first, last, requests`` and ``measures``."""
    return lines.groupBy(_time_slot(gap), "host").agg(*_span_aggregates(), *measures)


def assign_visit_numbers(spans: DataFrame, gap: int) -> DataFrame:
    """Add a 1-based ``visit_number`` per host to activity spans from ``first`` to ``last``."""
    host_window = Window.partitionBy("host").orderBy("first", "last")
    previous_end = F.max("last").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn("after_pause", F.col("first") - previous_end > gap)
    visit_number = (
        F.count_if("after_pause").over(
            host_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        + 1
    )
    return flagged_df.withColumn("visit_number", visit_number.cast("int")).drop(
        "after_pause"
    )


def merge_spans(spans: DataFrame, gap: int, *measures: Column) -> DataFrame:
    """Merge spans into visits: ``host, visit_number, first, last, requests`` and ``measures``."""
    return (
        assign_visit_numbers(spans, gap)
        .groupBy(*VISIT_KEYS)
        .agg(*_merged_span_aggregates(), *measures)
    )


def host_visits(log: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return each visit's start, end, requests, page views, bytes, and entry and exit pages."""
    view_expr = "IF(page IS NULL, NULL, struct(second, line_id, page))"
    slots = aggregate_time_slots(
        select_visit_lines(log, "size", "page"),
        gap,
        F.count("page").alias("page_views"),
        F.sum("size").alias("size"),
        F.expr(f"min({view_expr}) AS entry"),
        F.expr(f"max({view_expr}) AS exit"),
    )
    visits = merge_spans(
        slots,
        gap,
        F.sum("page_views").alias("page_views"),
        total("size").alias("total_size"),
        F.expr("min(entry).page AS entry_page"),
        F.expr("max(exit).page AS exit_page"),
    )
    return with_visit_times(visits)


def with_visit_times(visits: DataFrame) -> DataFrame:
    """Convert epoch seconds ``first`` and ``last`` to timestamps ``visit_start`` and ``visit_end``."""
    timestamp_cols = {name: F.timestamp_seconds(name) for name in ("first", "last")}
    column_renames = {"first": "visit_start", "last": "visit_end"}
    return visits.withColumns(timestamp_cols).withColumnsRenamed(column_renames)


def get_visit_pages(log: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return ``host, visit_number, page`` for each distinct page viewed in each visit."""
    span_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    lines = select_visit_lines(log, "page").selectExpr(
        "*", "second AS first", "second AS last"
    )
    slot_pages = add_optimizer_barrier(
        lines.groupBy(_time_slot(gap), "host", "page").agg(*span_aggs)
    )
    slots = assign_visit_numbers(
        slot_pages.groupBy("slot", "host").agg(*span_aggs), gap
    )
    viewed_pages = slot_pages.filter("page IS NOT NULL").join(slots, ["slot", "host"])
    return viewed_pages.select(*VISIT_KEYS, "page").distinct()


def build_view_sequences(
    log: DataFrame, gap: int = VISIT_GAP, only: Column | None = None
) -> PartitionedSequences:
    """Return each visit's ordered page views: ``host, visit_number, second, line_id, page``.

    ``only`` filters the views, but visit boundaries are always computed from all lines. The log is
    scanned once and materialized as a narrow table.
    """
    line_id_expr = "IF(page IS NULL, NULL, line_id) AS line_id"
    lines = select_visit_lines(log, "page").selectExpr(
        "host", "second", line_id_expr, "page"
    )
    return build_view_sequences_from_stored(materialize(lines, "lines"), gap, only)


def build_view_sequences_from_stored(
    lines: DataFrame, gap: int = VISIT_GAP, only: Column | None = None
) -> PartitionedSequences:
    """Like ``build_view_sequences``, but for materialized ``select_visit_lines`` output.

    ``lines`` must include ``page`` and is read several times. For non-skewed hosts, one shuffle
    serves both visit numbering and sequence processing. For skewed hosts, visits are numbered from
    their time slots and the views are split into blocks.
    """
    spark = lines.sparkSession
    order_cols = ("second", "line_id")
    lines = lines.select("host", *order_cols, "page")
    view_filter = (
        F.col("page").isNotNull() if only is None else F.col("page").isNotNull() & only
    )
    skew_threshold = int(spark.conf.get(LONG_VISIT_SETTING, str(LONG_VISIT_LINES)))
    host_counts, metrics = materialize_with_metrics(
        lines.groupBy("host").count(),
        "hosts",
        ordinary=F.expr(f"coalesce(sum(IF(count > {skew_threshold}, 0, count)), 0)"),
        busy=F.expr(f"sum(IF(count > {skew_threshold}, count, 0))"),
    )

    def sessionize_by_host(df: DataFrame) -> DataFrame:
        repartitioned_df = df.repartition(
            estimate_num_partitions(spark, metrics["ordinary"]), "host"
        )
        spans = repartitioned_df.selectExpr("*", "second AS first", "second AS last")
        return (
            assign_visit_numbers(spans, gap)
            .filter(view_filter)
            .select(*VISIT_KEYS, *order_cols, "page")
        )

    if not metrics["busy"]:
        return PartitionedSequences(VISIT_KEYS, order_cols, sessionize_by_host(lines))
    skewed_hosts = materialize(
        host_counts.filter(f"count > {skew_threshold}").select("host"), "busy"
    )
    skewed_lines = lines.join(skewed_hosts, "host", "semi")
    slots = materialize(
        assign_visit_numbers(aggregate_time_slots(skewed_lines, gap), gap).select(
            "slot", *VISIT_KEYS
        ),
        "slots",
    )
    views = (
        skewed_lines.filter(view_filter)
        .select("*", _time_slot(gap))
        .join(slots, ["slot", "host"])
    )
    split_sequences = PartitionedSequences(
        VISIT_KEYS, order_cols, views.select(*VISIT_KEYS, *order_cols, "page")
    ).split_where("true", metrics["busy"], max(skew_threshold // 4, 1))
    return replace(
        split_sequences,
        whole=sessionize_by_host(lines.join(skewed_hosts, "host", "anti")),
    )


def _span_aggregates() -> list[Column]:
    return [
        F.expr(e)
        for e in ("min(second) first", "max(second) last", "count(*) requests")
    ]


def _merged_span_aggregates() -> list[Column]:
    return [
        F.expr(e)
        for e in ("min(first) first", "max(last) last", "sum(requests) requests")
    ]


def _time_slot(gap: int) -> Column:
    return F.expr(f"second DIV {gap} AS slot")
