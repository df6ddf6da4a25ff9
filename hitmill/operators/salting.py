"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hitmill.operators.running import BLOCKS_PER_TASK, get_shuffle_partitions

MAX_SALTS = 512


def salted_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on ``keys``, salting the skewed side ``many`` by its ``spread_by`` column.

    ``few`` is replicated once per salt value.
    """
    num_salts = _get_num_salts(many)
    replicated = few.selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS salt")
    return with_salt(many, spread_by).join(replicated, [*keys, "salt"]).drop("salt")


def spread_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join like ``salted_join``, for when ``few`` is large and only some keys are hot.

    Rows of ``few`` are replicated only for the salts that occur with their key, at the cost of
    reading ``many`` twice.
    """
    salted = with_salt(many, spread_by)
    replicated = salted.select(*keys, "salt").distinct().join(few, list(keys))
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add ``salt``, a hash of ``spread_by`` alone, with several values per shuffle partition."""
    return df.selectExpr("*", f"pmod(hash({spread_by}), {_get_num_salts(df)}) AS salt")


def _get_num_salts(df: DataFrame) -> int:
    return min(BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
