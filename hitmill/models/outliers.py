"""Unsupervised anomaly detection on host behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.models.behaviour import FEATURE_COLUMNS, compute_host_features
from hitmill.operators.ranking import rank_all
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.sources.scratch import materialize, materialize_with_metrics

NUM_BINS = 5

# Weight of the prior, in requests, that shrinks each host's features towards the global mean.
PRIOR_REQUESTS = 5


def unusual_hosts(log_df: DataFrame) -> DataFrame:
    """Return every host with its anomaly ``rank`` and ``score``, and the features that explain it.

    Each feature pair defines a coarse 2D histogram, and hosts in sparser cells score higher
    (subspace histograms; Sathe and Aggarwal, 2016). ``score`` is the mean surprisal in bits.
    ``rarest_traits`` names the feature pair for which the host's cell has the fewest ``peers``,
    including the host itself. Common robot types have many peers, so a new type ranks above them.
    There is no pairwise host comparison: each distinct bin combination is scored once, and the
    number of histogram cells is bounded.
    """
    features_df, metrics = materialize_with_metrics(
        compute_host_features(log_df),
        "behaviour",
        hosts=F.count("*"),
        **{
            feature: F.coalesce(F.avg(feature), F.lit(0.0))
            for feature in FEATURE_COLUMNS
        },
    )
    bin_exprs = ", ".join(
        _build_bin_expr(feature, metrics[feature]) for feature in FEATURE_COLUMNS
    )
    binned_df = features_df.selectExpr(
        "host", "requests", f"array({bin_exprs}) AS levels"
    )
    scores_df = materialize(
        _score_bin_combinations(binned_df, metrics["hosts"]), "scores"
    )
    ranked_df = rank_all(
        binned_df.join(scores_df, "levels").drop("levels"),
        [],
        [F.desc("score"), "host"],
    )
    return ranked_df.select(
        "rank", "host", "requests", "score", "rarest_traits", "peers"
    )


def _build_bin_expr(feature: str, mean: float) -> str:
    weighted_sum = f"{feature} * requests + {mean * PRIOR_REQUESTS:.6f}D"
    return f"least(INT({NUM_BINS} * ({weighted_sum}) / (requests + {PRIOR_REQUESTS})), {NUM_BINS - 1})"


def _score_bin_combinations(binned_df: DataFrame, num_hosts: int) -> DataFrame:
    """Return ``levels, score, peers, rarest_traits`` for each distinct bin combination."""
    last_index = len(FEATURE_COLUMNS) - 1
    cells_df = (
        add_optimizer_barrier(binned_df.groupBy("levels").count())
        .selectExpr("*", f"explode(sequence(0, {last_index - 1})) AS x")
        .selectExpr("*", f"explode(sequence(x + 1, {last_index})) AS y")
        .selectExpr("*", f"levels[x] * {NUM_BINS} + levels[y] AS cell")
    )
    cell_counts_df = cells_df.groupBy("x", "y", "cell").agg(
        F.sum("count").alias("peers")
    )
    feature_names = [F.get(F.lit(FEATURE_COLUMNS), f"rarest.{axis}") for axis in "xy"]
    return (
        cells_df.join(F.broadcast(cell_counts_df), ["x", "y", "cell"])
        .groupBy("levels")
        .agg(
            F.expr(f"bround(avg(log2({num_hosts} / peers)), 9) AS score"),
            F.expr("min(struct(peers, x, y)) AS rarest"),
        )
        .withColumn("rarest_traits", F.concat_ws(" and ", *feature_names))
        .select("levels", "score", "rarest.peers", "rarest_traits")
    )
