"""Page recommendations based on page popularity and each host's directory affinity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.paths import ancestor_at, depth_of
from hitmill.operators.axes import global_aggregate
from hitmill.operators.fields import timed_lines
from hitmill.operators.ranking import rank_all, top_k_per_group
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.operators.salting import spread_join
from hitmill.sources.scratch import materialize

# Mixture weights by directory depth: site root, sections and their subdirectories.
DEPTH_WEIGHTS = (0.2, 0.6, 0.2)

# Candidates are generated in chunks of this size to limit skew from hosts with large histories.
RANKS_PER_TASK = 10_000


def build_view_history(log_df: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Return ``host, page, views`` for ``.html`` pages, excluding the last ``holdout_days`` days.

    The cutoff is relative to the log's last date. Later days are held out for evaluation.
    """
    daily_views_df = add_optimizer_barrier(
        timed_lines(log_df, "host", "page")
        .withColumn("page", F.expr("IF(endswith(page, '.html'), page, NULL)"))
        .groupBy(F.expr("IF(page IS NULL, NULL, host) AS host"), "page", "log_date")
        .count()
    )
    cutoff = global_aggregate(
        daily_views_df, f"date_sub(max(log_date), {holdout_days})"
    )
    history_df = daily_views_df.filter(
        F.col("page").isNotNull() & (F.col("log_date") <= cutoff)
    )
    return history_df.groupBy("host", "page").agg(F.sum("count").alias("views"))


def page_recommendations(history_df: DataFrame, k: int = 5) -> DataFrame:
    """Return ``host, rank, page, score`` for each host's top ``k`` pages viewed only by others.

    The model is a mixture over the directory tree. A host picks a directory in proportion to its
    past views there, then a page within it by overall popularity. A page's score is therefore its
    reader count times the host's affinity for its directory. If a host has viewed n pages in a
    directory, its best ``k`` unseen pages there are among the directory's top n + ``k``. This gives
    the exact top ``k`` from a candidate set that scales with the history, avoiding a cross join of
    hosts and pages.
    """
    history_df = materialize(history_df, "history")
    directory_views_df = _explode_ancestor_directories(history_df, "page")
    reader_counts_df = directory_views_df.groupBy("directory", "page").agg(
        F.count("*").alias("readers")
    )
    ranked_pages_df = materialize(
        rank_all(reader_counts_df, ["directory"], [F.desc("readers"), "page"]), "charts"
    )
    ranks_expr = f"sequence(start, least(start + {RANKS_PER_TASK - 1}, pages + {k}))"
    candidates_df = (
        materialize(
            _compute_affinities(directory_views_df, ranked_pages_df), "affinities"
        )
        .selectExpr(
            "*", f"explode(sequence(1L, pages + {k}, {RANKS_PER_TASK})) AS start"
        )
        .repartition("host", "directory", "start")
        .selectExpr("*", f"explode({ranks_expr}) AS rank")
    )
    # Salt the join: every host matches the root directory's top ranks, making them hot keys.
    scores_df = (
        spread_join(candidates_df, ranked_pages_df, ["directory", "rank"], "host")
        .groupBy("host", "page")
        .agg(F.expr("max(affinity * readers) AS score"))
        .join(history_df, ["host", "page"], "anti")
    )
    top_k_df = top_k_per_group(scores_df, ["host"], [F.desc("score"), "page"], k)
    return top_k_df.select("host", "rank", "page", "score")


def _explode_ancestor_directories(df: DataFrame, path: str) -> DataFrame:
    """Emit one row per ancestor ``directory`` of ``path``, up to the model's maximum ``depth``."""
    max_depth = F.least(depth_of(F.col(path)), F.lit(len(DEPTH_WEIGHTS) - 1))
    exploded_df = df.withColumn("depth", F.explode(F.sequence(F.lit(0), max_depth)))
    return exploded_df.withColumn("directory", ancestor_at(F.col(path), F.col("depth")))


def _compute_affinities(
    directory_views_df: DataFrame, ranked_pages_df: DataFrame
) -> DataFrame:
    """Return ``host, directory, pages, affinity`` for each directory a host has viewed.

    Affinity is the sum of the weights (``pull``) of the directory and its ancestors. Weights are
    cast to decimal so that their sums are independent of row order and tied scores stay tied.
    """
    directory_totals_df = add_optimizer_barrier(
        ranked_pages_df.groupBy("directory").agg(F.sum("readers").alias("audience"))
    )
    weight = F.get(F.lit(list(DEPTH_WEIGHTS)), "depth") * F.expr("views / audience")
    host_totals_df = directory_views_df.groupBy("host", "directory", "depth").agg(
        F.sum("views").alias("views"), F.count("*").alias("pages")
    )
    weights_df = add_optimizer_barrier(
        spread_join(
            add_optimizer_barrier(host_totals_df),
            directory_totals_df,
            ["directory"],
            "host",
        ).select(
            "host", "directory", "pages", weight.cast("decimal(30, 15)").alias("pull")
        )
    )
    return (
        _explode_ancestor_directories(
            weights_df.selectExpr("host", "directory AS own", "pages"), "own"
        )
        .join(weights_df.drop("pages"), ["host", "directory"])
        .groupBy("host", F.col("own").alias("directory"), "pages")
        .agg(F.sum("pull").cast("double").alias("affinity"))
    )
