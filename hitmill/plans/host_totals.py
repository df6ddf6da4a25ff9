"""Incrementally update per-host totals as log files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.numbers import total
from hitmill.operators.fields import HAS_HOST, with_fields
from hitmill.sources.scratch import materialize_with_metrics
from hitmill.sources.store import TableStore
from hitmill.sources.text_logs import list_log_files, read_log

HOST_TOTALS = "host_totals"
LOADED_FILES = "loaded_files"

# Up to this many new files are selected with an IN filter, which lets the scan prune old files.
MAX_NAMED_FILES = 10_000


def add_new_log_files(paths: str | Sequence[str], store: TableStore) -> int:
    """Run ``add_new_files`` on text logs without opening previously loaded files."""
    # List files before reading, so a file that arrives in between is deferred to the next run.
    files = list_log_files(store.spark, paths)
    return add_new_files(read_log(store.spark, paths), store, files)


def add_new_files(
    log: DataFrame, store: TableStore, files: DataFrame | None = None
) -> int:
    """Add each ``log_file`` not yet loaded to the totals and return the number of new files.

    A file must be complete when it is first seen. The totals and the list of loaded files are
    updated in one commit, so an interrupted run neither skips nor double-counts a file. Pass
    ``files`` if the log's files can be listed more cheaply than by scanning every line.
    """
    candidate_files = (log if files is None else files).select("log_file").distinct()
    if LOADED_FILES in store:
        candidate_files = candidate_files.join(
            store.read(LOADED_FILES), "log_file", "anti"
        )
    new_files, metrics = materialize_with_metrics(
        candidate_files, "files", files=F.count("*")
    )
    if not metrics["files"] and HOST_TOTALS in store:
        return 0
    if metrics["files"] <= MAX_NAMED_FILES:
        new_lines = log.filter(
            F.col("log_file").isin([row.log_file for row in new_files.collect()])
        )
    else:
        new_lines = log.join(new_files, "log_file", "semi")

    partial_totals = (
        with_fields(new_lines, "host", "size", "second")
        .filter(HAS_HOST)
        .groupBy("host", "log_file")
        .agg(
            F.count("*").alias("requests"),
            total("size").alias("total_size"),
            F.lit(1).alias("files"),
            F.timestamp_seconds(F.min("second")).alias("first_seen"),
            F.timestamp_seconds(F.max("second")).alias("last_seen"),
        )
        .drop("log_file")
    )
    if HOST_TOTALS in store:
        partial_totals = partial_totals.unionByName(store.read(HOST_TOTALS))
    totals = partial_totals.groupBy("host").agg(
        *[F.sum(name).alias(name) for name in ("requests", "total_size", "files")],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    with store.commit() as txn:
        txn.replace(HOST_TOTALS, totals)
        txn.append(LOADED_FILES, new_files)
    return metrics["files"]
