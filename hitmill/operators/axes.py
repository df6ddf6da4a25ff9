"""Date spines of days, weeks or hours, for gap-filling periods with no activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_aggregate(df: DataFrame, agg_expr: str) -> Column:
    """Return an aggregate over all of ``df``, such as ``max(log_date)``, as a scalar subquery."""
    return df.selectExpr(agg_expr).scalar()


def axis(df: DataFrame, column: str, step: str | None = None) -> Column:
    """Return a generator expression for the range from the minimum to the maximum of ``column``.

    ``step`` is a SQL expression, such as ``INTERVAL 7 DAYS``. It defaults to 1, or one day for dates.
    """
    sequence_args = [f"min({column})", f"max({column})", *([step] if step else [])]
    return F.explode(
        global_aggregate(df, f"sequence({', '.join(sequence_args)})")
    ).alias(column)


def pad(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Append a null-padded row for each key in ``keys_df``, so every key appears after grouping."""
    return df.unionByName(keys_df, allowMissingColumns=True)
