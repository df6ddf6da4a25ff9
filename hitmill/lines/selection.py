"""Filter and select log lines. Most non-matching lines are dropped without being parsed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.fields import derive_fields, with_fields
from hitmill.operators.reuse import add_optimizer_barrier


def filter_by_suffix(log: DataFrame, suffix: str) -> DataFrame:
    """Return lines whose host ends with ``suffix`` (literal, case-sensitive match)."""
    return _with_host(log, F.col("value").contains(suffix)).filter(
        F.col("host").endswith(suffix)
    )


def filter_by_host(log: DataFrame, host: str) -> DataFrame:
    """Return lines whose host exactly matches ``host``."""
    return _with_host(log, F.col("value").startswith(host)).filter(
        F.col("host") == host
    )


def visit_times(log: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by each line's ``host``, ``day`` and ``hour``."""
    fields = ("host", "day", "hour")
    return derive_fields(log, fields).select(*passthrough_cols, *fields)


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic only with ``order_by``."""
    return add_optimizer_barrier((df.orderBy(order_by) if order_by else df).limit(n))


def _with_host(log: DataFrame, prefilter: Column) -> DataFrame:
    """Parse the host of raw lines that pass ``prefilter``, which can be pushed down to the scan."""
    return log if "host" in log.columns else with_fields(log.filter(prefilter), "host")
