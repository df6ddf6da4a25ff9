"""Page transitions and sequences within a visit. Reloads do not count as transitions."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.visits.cutting import VISIT_KEYS, VISIT_GAP, build_view_sequences

TOP_TRAILS = 100


def build_page_arrivals(log_df: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return one row per ``page`` view, excluding reloads, with the two preceding pages.

    ``previous_page`` and ``earlier_page`` are null when the visit has no such preceding view.
    """
    arrivals_df = build_view_sequences(log_df, gap).slide(
        _add_previous_pages, reach=2, thin=_drop_reloads
    )
    return arrivals_df.select(*VISIT_KEYS, "earlier_page", "previous_page", "page")


def page_transitions(log_df: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return each edge's transition count, distinct hosts and share of its source page's clicks."""
    edges_df = add_optimizer_barrier(
        build_page_arrivals(log_df, gap)
        .filter("previous_page IS NOT NULL")
        .groupBy(
            F.col("previous_page").alias("from_page"), F.col("page").alias("to_page")
        )
        .agg(F.count("*").alias("transitions"), F.count_distinct("host").alias("hosts"))
    )
    outgoing_totals_df = edges_df.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    return edges_df.join(
        add_optimizer_barrier(outgoing_totals_df), "from_page"
    ).selectExpr(*edges_df.columns, "transitions / leaving AS share")


def top_page_trails(
    log_df: DataFrame, k: int = TOP_TRAILS, gap: int = VISIT_GAP
) -> DataFrame:
    """Return the top ``k`` three-page sequences by number of visits."""
    page_cols = ["first_page", "second_page", "third_page"]
    order_by = [F.desc("visits"), F.desc("occurrences"), *page_cols]
    top_k_df = (
        build_page_arrivals(log_df, gap)
        .toDF(*VISIT_KEYS, *page_cols)
        .filter("first_page IS NOT NULL")
        .groupBy(*page_cols)
        .agg(
            F.count_distinct(*VISIT_KEYS).alias("visits"),
            F.count("*").alias("occurrences"),
        )
        .orderBy(*order_by)
        .limit(k)
    )
    return top_k_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def _drop_reloads(views: DataFrame, in_order: WindowSpec) -> DataFrame:
    with_previous_df = views.withColumn("previous_page", F.lag("page").over(in_order))
    return with_previous_df.filter("previous_page IS DISTINCT FROM page")


def _add_previous_pages(views: DataFrame, in_order: WindowSpec) -> DataFrame:
    arrivals_df = _drop_reloads(views, in_order)
    return arrivals_df.withColumn("earlier_page", F.lag("previous_page").over(in_order))
