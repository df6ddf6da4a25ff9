"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates its lineage and lets it survive executor loss. Unlike a cached table, it
also has a known size, which Spark can use to choose join strategies.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hitmill.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables that this thread creates inside the block when the block exits.

    They would otherwise accumulate in a long-lived session. Results may depend on these tables, so
    write or collect them inside the block.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "scope")
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the scope or application ends."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return that table."""
    return append_to_scratch(rows, new_scratch_folder(rows.sparkSession, prefix))


def append_to_scratch(rows: DataFrame, location: str) -> DataFrame:
    """Append ``rows`` to the table at a ``new_scratch_folder`` path and return the full table."""
    rows.write.mode("append").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    return _write_with_metrics(
        rows, new_scratch_folder(rows.sparkSession, prefix), measures
    )


class Checkpoint:
    """The persisted state of an iterative job.

    The previous state is deleted only after the next is saved, since the next may be computed from
    it. A checkpoint is bound to the scratch scope it was created in, so each iteration can use its
    own nested scope.
    """

    def __init__(self, prefix: str) -> None:
        self._label = prefix
        self._scope = _scope_folder.get()
        self._folder: TemporaryFolder | None = None

    def save(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``, but also delete the previously saved table."""
        spark = rows.sparkSession
        root = self._scope or _get_application_root(spark)
        previous_folder, self._folder = self._folder, TemporaryFolder(
            spark, root, self._label
        )
        result = _write_with_metrics(rows, self._folder.location, measures)
        if previous_folder:
            previous_folder.discard()
        return result


@contextmanager
def temporary_table(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a scratch table, optionally in another session, and delete it on exit."""
    spark = spark or rows.sparkSession
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "temporary")
    try:
        rows.write.mode("append").parquet(folder.location)
        yield spark.read.schema(rows.schema).parquet(folder.location)
    finally:
        folder.discard()


def _write_with_metrics(
    rows: DataFrame, location: str, measures: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not measures:
        return append_to_scratch(rows, location), {}
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return (
        append_to_scratch(rows.observe(observation, *metric_cols), location),
        observation.get,
    )


def _get_scratch_root(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_root(spark)


def _get_application_root(spark: SparkSession) -> str:
    return _create_application_folder(spark, spark.conf.get(CHECKPOINT_SETTING, None))


@cache
def _create_application_folder(spark: SparkSession, configured: str | None) -> str:
    parent = configured or spark.sparkContext.getCheckpointDir()
    if not parent:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        parent = tempfile.gettempdir()
    return TemporaryFolder(spark, parent, "hitmill").location
