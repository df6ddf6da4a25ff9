"""Write a stream to a table store, applying each micro-batch exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hitmill.sources.scratch import temporary_table
from hitmill.sources.store import Transaction, TableStore, create_empty_table

# State grows with the number of hosts, so keep it on disk and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the logic that applies its micro-batches to a table store.

    If ``updates`` is an aggregation, each batch contains the groups that changed. ``condense``
    reduces a batch before it is materialized for ``apply``, which may read it many times.
    ``result`` reads the job's main table. The checkpoint (offsets and state) is kept in the store's
    directory, so a job resumes whenever it is started with the same location.
    """

    updates: DataFrame
    apply: Callable[[DataFrame, Transaction], None]
    result: Callable[[TableStore], DataFrame]
    condense: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df

    def start(
        self, location: str, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the job. ``trigger`` is passed to Spark's ``DataStreamWriter.trigger``.

        ``partitions`` sets the number of state partitions, which is fixed at the first start. It
        defaults to the session's shuffle partition count. The query runs in a separate session.
        """
        spark = self.updates.sparkSession
        store = TableStore(spark, location)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < (store.last_batch or 0):
                raise RuntimeError(
                    f"The stream's checkpoint is behind the tables in {location}"
                )
            # A batch replayed after a restart is recomputed so that Spark's state catches up.
            # The write is skipped because the store has already committed that batch.
            with temporary_table(self.condense(batch_df), spark) as staged_df:
                if batch_id != store.last_batch:
                    with store.commit(batch_id) as txn:
                        self.apply(staged_df, txn)

        settings = _STATE_DEFAULTS | spark.conf.getAll
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            _bind_to_new_session(self.updates, settings)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.location}/_stream")
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, location: str, partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the ``result``."""
        query = self.start(location, partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        store = TableStore(self.updates.sparkSession, location)
        if not store.version:
            # No data has arrived yet, so apply an empty batch to create the tables.
            with store.commit() as txn:
                self.apply(
                    self.condense(create_empty_table(store.spark, self.updates.schema)),
                    txn,
                )
        return self.result(store)


def _bind_to_new_session(stream: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Bind the stream to a new session with ``settings``, leaving the caller's config unchanged."""
    session = stream.sparkSession.newSession()
    for name, value in settings.items():
        if session.conf.isModifiable(name) or name.startswith(
            "spark.sql.streaming.stateStore."
        ):
            session.conf.set(name, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
