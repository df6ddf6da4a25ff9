"""Maintain a stored copy of the log by upserting new and corrected lines from the log shipper."""

from datetime import date

from pyspark.sql import DataFrame

from hitmill.operators.deliveries import get_latest_deliveries
from hitmill.operators.fields import with_fields
from hitmill.plans.revisions import apply_revision, plan_revision, join_stored_lines
from hitmill.sources.store import TableStore

LOG = "log"


def store_archive(log: DataFrame, store: TableStore) -> None:
    """Write the lines partitioned by log date, with ``change`` initialized to ``kept``."""
    lines = with_fields(log, "log_date").selectExpr(
        "line_id", "log_file", "value", "'kept' AS change", "log_date"
    )
    with store.commit() as txn:
        txn.replace(LOG, lines.hint("rebalance", "log_date"), partition_by="log_date")


def merge_feed(feed: DataFrame, store: TableStore) -> set[date | None]:
    """Upsert each line's latest delivery in ``feed`` and return the rewritten partition dates.

    A new ``line_id`` is added as ``inserted``. An existing line keeps its ``log_file`` and takes
    the new value; if it came from the archive, it is marked ``updated``. Nothing is written if the
    feed has no changes. Multiple feeds must be merged in arrival order.
    """
    revised_lines, affected_dates = plan_revision(
        join_stored_lines(
            with_fields(get_latest_deliveries(feed), "log_date"), store.read(LOG)
        )
        .filter("value IS DISTINCT FROM old.value")
        .selectExpr(
            "line_id",
            "IF(old IS NULL, log_file, old.log_file) AS log_file",
            "value",
            "IF(old.change IN ('kept', 'updated'), 'updated', 'inserted') AS change",
            "log_date",
            "old",
        )
    )
    if affected_dates:
        with store.commit() as txn:
            apply_revision(txn, LOG, revised_lines, affected_dates)
    return affected_dates


def read_merged_log(store: TableStore) -> DataFrame:
    """Return ``line_id, log_file, value, change`` from the stored log."""
    return store.read(LOG).drop("log_date")
