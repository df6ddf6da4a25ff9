"""Upsert lines into a stored table that is partitioned by ``log_date`` and keyed by ``line_id``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.sources.scratch import materialize_with_metrics
from hitmill.sources.store import Transaction


def join_stored_lines(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an ``old`` struct column holding the stored row with the same ``line_id``, or null.

    The incoming lines are materialized first. Knowing their size lets Spark broadcast them, and
    filtering on their ID range lets the scan skip most of the stored table.
    """
    incoming, id_range = materialize_with_metrics(
        incoming, "incoming", first=F.min("line_id"), last=F.max("line_id")
    )
    matched = (
        stored.filter(F.col("line_id").between(id_range["first"], id_range["last"]))
        .join(incoming, "line_id", "semi")
        .select("line_id", F.struct(*stored.columns).alias("old"))
    )
    return incoming.join(matched, "line_id", "left")


def plan_revision(updates: DataFrame) -> tuple[DataFrame, set[date | None]]:
    """Materialize the updates and return them, without ``old``, along with the affected dates.

    ``updates`` must have a nullable ``old`` struct column. Each line affects both its new date and
    its previous date. ``None`` represents lines without a timestamp.
    """
    old_date = F.expr("IF(old IS NULL, log_date, old.log_date)")
    updates, metrics = materialize_with_metrics(
        updates,
        "revised",
        entered=F.collect_set("log_date"),
        left=F.collect_set(old_date),
        untimed=F.count_if(F.col("log_date").isNull() | old_date.isNull()),
    )
    affected_dates = {
        *metrics["entered"],
        *metrics["left"],
        *([None] if metrics["untimed"] else []),
    }
    return updates.drop("old"), affected_dates


def apply_revision(
    txn: Transaction, table: str, updates: DataFrame, dates: set[date | None]
) -> None:
    """Upsert ``updates`` by rewriting the given date partitions. Other partitions are not read."""
    unchanged = (
        txn.read(table)
        .filter(build_date_filter(dates))
        .join(updates, "line_id", "anti")
    )
    merged = unchanged.unionByName(updates.select(*unchanged.columns))
    txn.replace_partitions(table, merged.hint("rebalance", "log_date"), dates)


def build_date_filter(dates: set[date | None]) -> Column:
    """Return a predicate for ``log_date`` being in ``dates``, where ``None`` matches null."""
    in_dates = F.col("log_date").isin(sorted(dates - {None}))
    return in_dates | F.col("log_date").isNull() if None in dates else in_dates
