"""Detect hosts that request files that never existed on the site, such as vulnerability scanners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.numbers import percent
from hitmill.operators.fields import HAS_HOST, with_fields
from hitmill.operators.reuse import add_optimizer_barrier


def probing_hosts(
    log: DataFrame,
    site_files: DataFrame,
    min_paths: int = 10,
    min_probe_pct: float = 50,
) -> DataFrame:
    """Return probe statistics for each host with at least one probe.

    Output columns: ``host, requests, probes, probed_paths, probe_pct, is_scanner``.

    A probe is a 404 on a path that was never published, so stale links to removed files do not
    count. A host is flagged as a scanner if it probes at least ``min_paths`` distinct paths and
    probes make up at least ``min_probe_pct`` percent of its requests. The percentage threshold
    avoids blocklisting a busy proxy whose many users mistype many paths.
    """
    request_counts = add_optimizer_barrier(
        with_fields(log, "host", "status", "path")
        .filter(HAS_HOST)
        .groupBy("host", F.expr("IF(status = 404, path, NULL) AS path"))
        .count()
    )
    probe_counts = (
        request_counts.filter("path IS NOT NULL")
        .join(site_files, "path", "anti")
        .groupBy("host")
        .agg(F.sum("count").alias("probes"), F.count("*").alias("probed_paths"))
    )
    is_scanner = (F.col("probed_paths") >= min_paths) & (
        F.col("probe_pct") >= min_probe_pct
    )
    return (
        request_counts.groupBy("host")
        .agg(F.sum("count").alias("requests"))
        .join(probe_counts, "host")
        .withColumn("probe_pct", percent("probes", "requests"))
        .withColumn("is_scanner", is_scanner)
    )
