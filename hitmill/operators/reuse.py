"""Helpers that let several parts of a query reuse one intermediate result."""

from pyspark.sql import DataFrame


def add_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows with an optimizer barrier on ``columns`` (all columns by default).

    The columns pass through a single-row generator, which blocks filter and projection pushdown.
    This has two effects. A filter on a parsed column tests the computed value instead of parsing
    the line again. All consumers of an aggregate also see an identical plan, so they reuse its
    shuffle files and the log is scanned once. Nothing is cached and lineage stays intact.
    """
    barrier_cols = columns or df.columns
    other_cols = [f"`{name}`" for name in df.columns if name not in barrier_cols]
    struct_fields = ", ".join(f"`{name}`" for name in barrier_cols)
    return df.selectExpr(*other_cols, f"inline(array(struct({struct_fields})))")


def repartition_for_reuse(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Drop rows with null ``keys`` and repartition by them in a shuffle shared by all consumers."""
    filtered = add_optimizer_barrier(df).filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    )
    non_key_cols = [name for name in df.columns if name not in keys]
    repartitioned = (
        filtered.repartition(tasks, *keys) if tasks else filtered.repartition(*keys)
    )
    return add_optimizer_barrier(repartitioned, *non_key_cols)
