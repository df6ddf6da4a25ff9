"""Deduplication of records from an at-least-once feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``precedence_cols`` for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *precedence_cols)]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence_cols, *other_cols)).alias("winner")
    )
    return deduplicated_df.select(*keys, "winner.*").select(*df.columns)


def get_latest_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return each line's latest non-null delivery, breaking ties by greatest value, then file."""
    non_null_df = feed_df.filter("value IS NOT NULL")
    return deduplicate_by_key(
        non_null_df, ["line_id"], ["received_at", "value", "log_file"]
    )
