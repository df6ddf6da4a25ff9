"""Clustering of hosts by hourly activity profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.hosts.profiles import host_hour_profiles
from hitmill.sources.scratch import materialize_with_metrics

HOSTS_PER_TASK = 100_000


def host_rhythm_clusters(
    log_df: DataFrame, num_clusters: int = 6, min_requests: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster hosts with k-means on their share of requests in each of the 24 hours.

    Returns ``host, requests, cluster, squared_distance``, with the distance measured to the exact
    mean of the host's cluster. Hosts with fewer than ``min_requests`` requests have too little
    data for a meaningful profile and are excluded.
    """
    profiles_df, metrics = materialize_with_metrics(
        host_hour_profiles(log_df)
        .filter(f"requests >= {min_requests}")
        .selectExpr(
            "host", "requests", "transform(counts, count -> count / requests) AS shares"
        ),
        "rhythms",
        hosts=F.count("*"),
    )
    if metrics["hosts"]:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(F.col("shares"))
        )
        # Only the row solver handles fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=30,
            tol=1e-3,
            solver="row",
            predictionCol="cluster",
        )
        # Initialization samples by row position, so partition and sort by host for determinism.
        num_partitions = math.ceil(metrics["hosts"] / HOSTS_PER_TASK)
        sorted_df = features_df.repartition(
            num_partitions, "host"
        ).sortWithinPartitions("host")
        clustered_df = k_means.fit(sorted_df).transform(features_df)
    else:
        clustered_df = profiles_df.withColumn("cluster", F.lit(0))
    mean_exprs = ", ".join(f"avg(shares[{hour}])" for hour in range(24))
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.expr(f"array({mean_exprs}) AS centre")
    )
    distance_expr = " + ".join(
        f"pow(shares[{hour}] - centre[{hour}], 2)" for hour in range(24)
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster").selectExpr(
        "host", "requests", "cluster", f"{distance_expr} AS squared_distance"
    )
