"""Incremental sessionization of streaming log lines into visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.functions.numbers import total
from hitmill.sources.scratch import temporary_table
from hitmill.sources.store import Transaction
from hitmill.streaming.runner import StreamJob
from hitmill.streaming.tables import KeyedTable
from hitmill.visits.cutting import (
    VISIT_GAP,
    aggregate_time_slots,
    merge_spans,
    select_visit_lines,
    with_visit_times,
)

# Visits are partitioned by UTC start date. The few that last over a day go in a separate partition,
# which limits the lookback for all other visits to one day.
_LONG_VISIT_PARTITION = -1
_FIRST = "unix_seconds(visit_start)"
_LAST = "unix_seconds(visit_end)"
VISITS = KeyedTable(
    "visits",
    ("host", "visit_start"),
    f"IF({_LAST} - {_FIRST} > {SECONDS_PER_DAY}, {_LONG_VISIT_PARTITION}, {_FIRST} DIV {SECONDS_PER_DAY})",
)

_SPAN_COLUMNS = ("host", "first", "last", "requests", "total_size")


def live_visits(lines: DataFrame, gap: int = VISIT_GAP) -> StreamJob:
    """Maintain ``host, visit_start, visit_end, requests, total_size`` for open and closed visits.

    Each batch is aggregated into activity spans, which are merged with stored visits within ``gap``
    seconds. A late-arriving line can therefore extend a visit or merge two, regardless of their age.
    """

    def aggregate_spans(batch_df: DataFrame) -> DataFrame:
        return aggregate_time_slots(
            batch_df, gap, total("size").alias("total_size")
        ).select(*_SPAN_COLUMNS)

    def apply_batch(spans: DataFrame, txn: Transaction) -> None:
        adjacent_df = (
            _find_adjacent_visits(txn, spans, gap)
            if VISITS.name in txn
            else spans.limit(0)
        )
        merged_df = merge_spans(
            spans.union(adjacent_df), gap, total("total_size").alias("total_size")
        )
        changes_df = merged_df.selectExpr(*_SPAN_COLUMNS, "true AS live").union(
            adjacent_df.selectExpr("*", "false")
        )
        with temporary_table(with_visit_times(changes_df)) as staged_df:
            VISITS.upsert(
                txn,
                *(
                    staged_df.filter(condition).drop("live")
                    for condition in ("live", "NOT live")
                ),
            )

    updates = select_visit_lines(lines, "size").select("host", "second", "size")
    return StreamJob(
        updates, apply_batch, lambda store: store.read(VISITS.name), aggregate_spans
    )


def _find_adjacent_visits(txn: Transaction, spans: DataFrame, gap: int) -> DataFrame:
    """Return stored visits within ``gap`` of a new span, joining on host and time slot."""
    days_expr = f"sequence((first - {gap + SECONDS_PER_DAY}) DIV {SECONDS_PER_DAY}, (last + {gap}) DIV {SECONDS_PER_DAY})"
    slots_expr = f"sequence(first DIV {gap} - 1, last DIV {gap} + 1)"
    search_ranges = spans.selectExpr(
        "host",
        f"first DIV {gap} AS slot",
        f"first - {gap} AS since",
        f"last + {gap} AS until",
    )
    return (
        VISITS.near(txn, spans, f"array_append({days_expr}, {_LONG_VISIT_PARTITION}L)")
        .withColumns({"first": F.expr(_FIRST), "last": F.expr(_LAST)})
        .selectExpr(*_SPAN_COLUMNS, f"explode({slots_expr}) AS slot")
        .join(search_ranges, ["host", "slot"])
        .filter("last >= since AND first <= until")
        .select(*_SPAN_COLUMNS)
        .distinct()
    )
