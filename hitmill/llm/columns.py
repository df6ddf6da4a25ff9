"""Helpers for adding columns to a DataFrame, regardless of its existing column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.running import BLOCKS_PER_TASK, get_shuffle_partitions


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns of the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def word_count(text: Column) -> Column:
    """Count tokens separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def lane(spark: SparkSession, salt_by: Column) -> Column:
    """Return a hash-based salt that spreads the rows of one key across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(salt_by), F.lit(BLOCKS_PER_TASK * get_shuffle_partitions(spark))
    )


def skew_safe_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    salt_by: Column,
    broadcast: bool = False,
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` onto ``df``, using salting to handle skew.

    ``keys`` maps each join key column of ``lookup_df`` to its expression in ``df``; the join is
    null-safe. Rows are salted by ``salt_by``, and each lookup row is replicated only to the salt
    values that occur for its key, which requires scanning the keys of ``df`` twice. If
    ``lookup_df`` is known to be small, set ``broadcast`` to use a broadcast join instead.
    """
    key_col, salt_col, value_col = (
        unique_column_name(df, name) for name in ("key", "lane", "found")
    )
    non_key_cols = [name for name in lookup_df.columns if name not in keys]
    entries = lookup_df.select(
        F.struct(*keys).alias(key_col), F.struct(*non_key_cols).alias(value_col)
    )
    keyed_df = df.withColumn(
        key_col, F.struct(*[value.alias(name) for name, value in keys.items()])
    )
    if broadcast:
        return flatten_struct(
            keyed_df.join(F.broadcast(entries), key_col, "left").drop(key_col),
            value_col,
        )
    keyed_df = keyed_df.withColumn(salt_col, lane(df.sparkSession, salt_by))
    salted_entries = (
        keyed_df.select(key_col, salt_col).distinct().join(entries, key_col)
    )
    return flatten_struct(
        keyed_df.join(salted_entries, [key_col, salt_col], "left").drop(
            key_col, salt_col
        ),
        value_col,
    )
