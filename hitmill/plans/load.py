"""Load raw lines into a typed request table and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.lines import extract_last_token
from hitmill.operators.fields import with_fields
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.sources.store import TableStore

REQUESTS = "requests"
QUARANTINE = "quarantine"

_TYPED_COLUMNS = ("host", "instant", "log_date", "method", "path", "status", "size")


def validate(log: DataFrame) -> DataFrame:
    """Add the typed fields and ``reason``, the first check a line fails or null if it is valid."""
    parsed = with_fields(
        log, "host", "ts_text", "log_date", "second", "method", "path", "status", "size"
    )
    reason = (
        F.when(F.col("value") == "", "empty")
        .when(F.expr("host = '' OR contains(host, ' ')"), "bad_host")
        .when(F.col("log_date").isNull(), "bad_time")
        .when(F.col("path").isNull(), "bad_request")
        .when(F.expr("status IS NULL OR status NOT BETWEEN 100 AND 599"), "bad_status")
        .when(
            F.col("size").isNull() & (extract_last_token(F.col("value")) != "-"),
            "bad_size",
        )
    )
    return parsed.withColumns(
        {"instant": F.timestamp_seconds("second"), "reason": reason}
    )


def load_request_table(log: DataFrame, store: TableStore) -> None:
    """Overwrite the date-partitioned request table and the quarantine table in one commit.

    Analyses can read the request table instead of the raw log to skip parsing. Each table is
    written in a separate pass over the log, so no file mixes valid and invalid lines.
    """
    source_cols = [name for name in log.columns if name != "value"]
    validated = add_optimizer_barrier(validate(log), "reason")
    accepted = validated.filter("reason IS NULL").select(
        *source_cols, "ts_text", "second", *_TYPED_COLUMNS
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        *source_cols, "value", "reason"
    )
    with store.commit() as txn:
        txn.replace(
            REQUESTS, accepted.hint("rebalance", "log_date"), partition_by="log_date"
        )
        txn.replace(QUARANTINE, rejected)


def read_load_outcomes(store: TableStore) -> DataFrame:
    """Return each line's ``outcome``: ``loaded`` with its typed fields, or the rejection reason."""
    loaded = store.read(REQUESTS).selectExpr(
        "line_id", "'loaded' AS outcome", *_TYPED_COLUMNS
    )
    rejected = store.read(QUARANTINE).selectExpr("line_id", "reason AS outcome")
    return loaded.unionByName(rejected, allowMissingColumns=True)
