"""Incrementally updated tables whose cost per batch scales with batch size, not table size."""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators.deliveries import deduplicate_by_key
from hitmill.sources.store import PART, Transaction, TableStore

WRITES_PER_MERGE = 8
ROWS_PER_RANGE = 1_000_000

_LEAST_KEY, _GREATEST_KEY = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table with exactly one current row for each value of its ``keys``.

    ``part`` is a SQL expression for a row's partition number, such as its day. A batch reads and
    rewrites only the partitions in which it changes a row.
    """

    name: str
    keys: tuple[str, ...]
    part: str

    def near(
        self, txn: Transaction, df: DataFrame, partitions_expr: str | None = None
    ) -> DataFrame:
        """Read the partitions of ``df``, or those listed per row by the SQL ``partitions_expr``."""
        return txn.read_partitions(
            self.name, _collect_distinct(df, partitions_expr or f"array({self.part})")
        )

    def upsert(
        self, txn: Transaction, df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the stored rows that match ``deletes_df``.

        Both DataFrames are read several times.
        """
        if self.name not in txn:
            txn.replace(self.name, self._divided(df), partition_by=PART)
            return
        changes_df = df if deletes_df is None else df.unionByName(deletes_df)
        partitions = _collect_distinct(changes_df, f"array({self.part})")
        if partitions:
            unchanged_df = txn.read_partitions(self.name, partitions).join(
                changes_df, list(self.keys), "anti"
            )
            txn.replace_partitions(
                self.name, self._divided(df.unionByName(unchanged_df)), partitions
            )

    def _divided(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PART, F.expr(self.part)).hint("rebalance", PART)


@dataclass(frozen=True)
class RangePartitionedTable:
    """Like a ``KeyedTable``, but range-partitioned by its bigint ``key``.

    Each range is named after its lower bound and is split when it exceeds ``ROWS_PER_RANGE``, so
    the number of partitions scales with the row count, however sparse the keys are.
    """

    name: str
    key: str

    def near(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Read the stored partitions whose ranges cover the keys in ``df``."""
        return txn.read_partitions(self.name, self._touched(txn, df))

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert ``df`` by key. The DataFrame is read several times."""
        if self.name not in txn:
            txn.replace(self.name, self._divided(df, []), partition_by=PART)
            return
        partitions = self._touched(txn, df)
        if partitions:
            unchanged_df = txn.read_partitions(self.name, partitions).join(
                df, self.key, "anti"
            )
            merged_df = self._divided(df.unionByName(unchanged_df), self._starts(txn))
            txn.replace_partitions(self.name, merged_df, partitions)

    def _starts(self, txn: Transaction) -> list[int]:
        """Return the stored ranges' lower bounds; empty if the table is partitioned differently."""
        partitions = txn.partitions(self.name)
        return (
            [int(partition) for partition in partitions]
            if str(_LEAST_KEY) in partitions
            else []
        )

    def _touched(self, txn: Transaction, df: DataFrame) -> Collection:
        lower_bounds = self._starts(txn)
        if not lower_bounds:
            return txn.partitions(self.name)
        return _collect_distinct(self._placed(df, lower_bounds), f"array({PART})")

    def _divided(self, df: DataFrame, lower_bounds: list[int]) -> DataFrame:
        partitioned_df = self._placed(df, lower_bounds)
        oversized_counts = dict(
            partitioned_df.groupBy(PART)
            .count()
            .filter(f"count > {ROWS_PER_RANGE}")
            .collect()
        )
        if oversized_counts:
            num_ranges = math.ceil(2 * sum(oversized_counts.values()) / ROWS_PER_RANGE)
            probabilities = [i / num_ranges for i in range(1, num_ranges)]
            oversized_df = partitioned_df.filter(F.col(PART).isin(*oversized_counts))
            quantiles = oversized_df.approxQuantile(
                self.key, probabilities, 0.1 / num_ranges
            )
            partitioned_df = self._placed(
                df, lower_bounds + [min(int(q), _GREATEST_KEY) for q in quantiles]
            )
        return partitioned_df.hint("rebalance", PART)

    def _placed(self, df: DataFrame, lower_bounds: list[int]) -> DataFrame:
        lower_bounds = sorted({_LEAST_KEY, *lower_bounds})
        splits = [float("-inf"), *map(float, lower_bounds), float("inf")]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=self.key, outputCol=PART
        ).transform(df)
        bounds_sql = ", ".join(f"{bound}L" for bound in lower_bounds)
        partition_col = F.expr(
            f"element_at(array({bounds_sql}), coalesce(INT({PART}), 1)) AS {PART}"
        )
        return bucketed_df.select(*df.columns, partition_col)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that is appended to once per commit, with tiered compaction.

    Every eight writes in a tier are compacted into one in the next tier, so a row is rewritten only
    a logarithmic number of times and the file count stays low. With ``keys``, it is suitable only
    for a job's internal state: reads return each key's row with the highest ``precedence``, but
    superseded rows remain in the files until compaction.
    """

    name: str
    keys: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()

    def add(self, txn: Transaction, df: DataFrame) -> None:
        """Append ``df`` as part of ``txn``, compacting recent writes when due."""
        writes_to_compact, version = 0, txn.version
        while version % WRITES_PER_MERGE == 0:
            writes_to_compact += WRITES_PER_MERGE - 1
            version //= WRITES_PER_MERGE
        if writes_to_compact and self.name in txn:
            df = self.current(
                df.unionByName(txn.take_latest(self.name, writes_to_compact))
            )
        txn.append(self.name, df)

    def read(self, source: TableStore | Transaction) -> DataFrame:
        """Read the table's current rows."""
        return self.current(source.read(self.name))

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate by ``keys``, if any, keeping the row with the highest ``precedence``."""
        return deduplicate_by_key(df, self.keys, self.precedence) if self.keys else df


def union_with_stored(df: DataFrame, txn: Transaction, table: str) -> DataFrame:
    """Union ``df`` with the stored table, if it exists."""
    return df.unionByName(txn.read(table).select(*df.columns)) if table in txn else df


def _collect_distinct(df: DataFrame, array_expr: str) -> list[int]:
    return (
        df.selectExpr(f"explode({array_expr}) AS number")
        .agg(F.collect_set("number"))
        .first()[0]
    )
