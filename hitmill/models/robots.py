"""Robot detection with a classifier trained on manually labelled hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.models.behaviour import FEATURE_COLUMNS, compute_host_features
from hitmill.models.logistic import fit_logistic_regression
from hitmill.sources.scratch import materialize

# Interaction term: fetching no images is a stronger signal the more requests a host makes.
_FEATURES = [*FEATURE_COLUMNS, "volume * exp(-10 * embedded_share)"]


def robot_host_scores(log_df: DataFrame, host_labels_df: DataFrame) -> DataFrame:
    """Return ``host, requests, label, held_out, robot_score`` for every host in the log.

    ``label`` is the host's latest non-null label, with ties resolved to robot. A host with any
    ``holdout`` row is marked ``held_out``: it is scored but excluded from training.
    """
    latest_labels_df = host_labels_df.groupBy("host").agg(
        F.expr(
            "max_by(is_robot, struct(reviewed_at, is_robot)) FILTER (WHERE is_robot IS NOT NULL)"
        ).alias("label"),
        F.bool_or("holdout").alias("held_out"),
    )
    hosts_df = materialize(
        compute_host_features(log_df)
        .join(latest_labels_df, "host", "left")
        .fillna({"held_out": False}),
        "behaviour",
    )
    score = fit_logistic_regression(
        hosts_df.filter("label IS NOT NULL AND NOT held_out"), _FEATURES, "label"
    )
    return hosts_df.select(
        "host", "requests", "label", "held_out", score.alias("robot_score")
    )
