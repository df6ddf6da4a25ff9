"""Funnel analysis of visits over an ordered sequence of pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.functions.numbers import percent
from hitmill.operators.countries import Countries
from hitmill.visits.cutting import VISIT_KEYS, VISIT_GAP, build_view_sequences


def page_funnel(
    log: DataFrame, countries: Countries, pages: Sequence[str], gap: int = VISIT_GAP
) -> DataFrame:
    """Count, per country and stage, the visits that viewed the pages up to that stage in order.

    Other page views may occur before or between the funnel pages.
    """
    stage_counts_sql = ", ".join(
        f"count_if(reached > {stage_index})" for stage_index in range(len(pages))
    )
    visits = compute_funnel_progress(countries.blank_others(log), pages, gap)
    return (
        countries.pad(countries.tag(visits))
        .groupBy("country")
        .agg(F.expr(f"array({stage_counts_sql}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (passed, visits)")
        .select(
            "country",
            F.expr("passed + 1 AS stage"),
            F.get(F.lit(list(pages)), "passed").alias("page"),
            "visits",
            percent("visits", F.expr("get(counts, passed - 1)")).alias(
                "pct_of_previous"
            ),
        )
    )


def compute_funnel_progress(
    log: DataFrame, pages: Sequence[str], gap: int = VISIT_GAP
) -> DataFrame:
    """Return ``host, visit_number, reached`` for each visit that views any of the funnel pages.

    Very long visits are processed in independent blocks, so the progress at the start of a block
    is unknown. Each block therefore computes, for every stage, the minimum starting progress needed
    to reach that stage. These per-block summaries are then reduced in block order.
    """
    if not pages:
        raise ValueError("A funnel needs at least one page")
    stages = range(1, len(pages) + 1)

    def add_required_progress(views: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        required_progress = F.lit(0)
        for stage, page in zip(stages, pages):
            views = views.withColumn(
                f"need_{stage}", F.when(F.col("page") == page, required_progress)
            )
            required_progress = F.least(
                F.min(f"need_{stage}").over(preceding_window), F.lit(stage)
            )
        return views

    views = build_view_sequences(log, gap, only=F.col("page").isin(*pages))
    min_progress_sql = ", ".join(f"min(need_{stage})" for stage in stages)
    reachable_stages_sql = ", ".join(
        f"IF(b.needs[{stage - 1}] <= done, {stage}, 0)" for stage in stages
    )
    sorted_blocks_sql = "sort_array(collect_list(struct(block, needs)))"
    return (
        views.per_block(add_required_progress)
        .blocks()
        .groupBy(*VISIT_KEYS, "block")
        .agg(F.expr(f"array({min_progress_sql}) AS needs"))
        .groupBy(*VISIT_KEYS)
        .agg(
            F.expr(
                f"aggregate({sorted_blocks_sql}, 0, (done, b) -> greatest(done, {reachable_stages_sql})) AS reached"
            )
        )
    )
