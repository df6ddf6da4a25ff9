"""A store for result tables with atomic multi-table commits.

Spark's overwrite mode deletes a folder's contents before writing, and does not coordinate writes
across tables. Here a job only writes to new folders, then publishes one small commit file that
lists the folders making up each table::

    <store>/_writes/<table>/write=00000002-5f3a9c1e/[<column>=<value>/]part-...
    <store>/_commits/00000002.json
    <store>/_paths/00000002.tsv

Readers use the latest commit, so a job that fails midway leaves the previous tables intact.
External tools use the latest manifest in ``_paths``, whose tab-separated lines contain the table,
partition value and folder. Spark, Hive and Arrow skip folders that start with an underscore, so
reading the store directly never mixes old and new rows. Nothing is deleted; ``unused_folders``
lists what a retention job can remove. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitmill.sources.folders import Folder
from hitmill.sources.scratch import new_scratch_folder

# Spark's placeholder for a null value in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition column with this name only controls the file layout. It is dropped on read.
PART = "part"


@dataclass(frozen=True)
class TableLayout:
    """A table's storage metadata. ``writes`` maps each write ID to its active folders."""

    schema: str
    file_format: str
    partition_by: str | None
    writes: dict[str, list[str]]


class TableStore:
    """The tables under one folder, as of the latest commit at the time the store was opened."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.version = 0
        self.last_batch: int | None = None
        self.layouts: dict[str, TableLayout] = {}
        self._commits = Folder(spark, f"{self.location}/_commits")
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        if commit_files:
            commit = json.loads(self._commits.read_text(commit_files[-1]))
            self.version = commit["version"]
            self.last_batch = commit["batch"]
            self.layouts = {
                name: TableLayout(**spec) for name, spec in commit["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self.layouts

    def read(self, table: str) -> DataFrame:
        """Read the table's committed rows."""
        if table not in self:
            raise KeyError(
                f"{self.location} has no table {table!r}, only {sorted(self.layouts)}"
            )
        return _read_table(self, table, self.layouts[table])

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, for use by external readers."""
        return _get_data_folders(self, table, self.layouts[table])

    def partitions(self, table: str) -> set[str]:
        """Return a partitioned table's partition values as they appear in its folder names."""
        return {folder.rpartition("=")[2] for folder in self.folders(table)}

    @property
    def path_list(self) -> str:
        """The path of the manifest that lists every table's folders as of this commit."""
        return f"{self.location}/_paths/{self.version:08d}.tsv"

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes. Call only when no writer is active."""
        unused = []
        for table, layout in self.layouts.items():
            base_path = _get_table_folder(self, table)
            for write_id in _list_partition_folders(self.spark, base_path, "write"):
                if not layout.writes.get(write_id):
                    unused.append(f"{base_path}/{write_id}")
                elif layout.partition_by:
                    partitions = _list_partition_folders(
                        self.spark, f"{base_path}/{write_id}", layout.partition_by
                    )
                    folders = {
                        f"{write_id}/{partition}" for partition in partitions
                    } - set(layout.writes[write_id])
                    unused += [f"{base_path}/{folder}" for folder in sorted(folders)]
        return unused

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Atomically commit all writes made in the block. Nothing is committed if it raises.

        ``batch_id`` identifies a streaming micro-batch and is recorded as ``last_batch``.
        """
        txn = Transaction(self)
        yield txn
        version = txn.version
        batch_id = self.last_batch if batch_id is None else batch_id
        tables = {name: asdict(layout) for name, layout in txn.layouts.items()}
        commit_json = json.dumps(
            {"version": version, "batch": batch_id, "tables": tables}
        )
        self._commits.publish_text(f"{version:08d}.json", commit_json)
        self.version, self.last_batch, self.layouts = version, batch_id, txn.layouts
        self._publish_paths()

    def _publish_paths(self) -> None:
        lines = [
            f"{table}\t{folder.rpartition('=')[2] if layout.partition_by else ''}\t{folder}\n"
            for table, layout in sorted(self.layouts.items())
            for folder in self.folders(table)
        ]
        folder, _, name = self.path_list.rpartition("/")
        Folder(self.spark, folder).publish_text(name, "".join(lines))


class Transaction:
    """The writes staged for a single commit."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self.version = store.version + 1
        self.layouts = dict(store.layouts)

    def __contains__(self, table: str) -> bool:
        return table in self.layouts

    def read(self, table: str) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return _read_table(self._store, table, self.layouts[table])

    def partitions(self, table: str) -> set[str]:
        """Return a partitioned table's partition values, including uncommitted changes."""
        folders = _get_data_folders(self._store, table, self.layouts[table])
        return {folder.rpartition("=")[2] for folder in folders}

    def read_partitions(self, table: str, values: Collection) -> DataFrame:
        """Read the partitions with the given date or numeric values, without listing any others."""
        return _read_table(
            self._store,
            table,
            _filter_partitions(self.layouts[table], values, inside=True),
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        """Overwrite the table with ``df``. ``options`` are passed to Spark's writer."""
        write_id = f"write={self.version:08d}-{uuid.uuid4().hex[:8]}"
        location = f"{_get_table_folder(self._store, table)}/{write_id}"
        df.write.save(location, file_format, partitionBy=partition_by, **options)
        folders = [write_id]
        if partition_by:
            partitions = _list_partition_folders(
                self._store.spark, location, partition_by
            )
            folders = [f"{write_id}/{partition}" for partition in partitions]
        self.layouts[table] = TableLayout(
            df.schema.json(), file_format, partition_by, {write_id: folders}
        )

    def replace_all(
        self, tables: dict[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Overwrite several tables concurrently so that small jobs do not block each other."""

        @inheritable_thread_target(self._store.spark)
        def write_table(table: str) -> None:
            self.replace(table, tables[table], file_format=file_format)

        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(write_table, tables))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to an unpartitioned Parquet table, creating the table if needed."""
        existing_writes = self.layouts[table].writes if table in self else {}
        self._write_beside(existing_writes, table, df, None)

    def replace_partitions(self, table: str, df: DataFrame, values: Collection) -> None:
        """Overwrite only the partitions with the given date or numeric values with ``df``."""
        self.drop_partitions(table, values)
        layout = self.layouts[table]
        self._write_beside(layout.writes, table, df, layout.partition_by)

    def drop_partitions(self, table: str, values: Collection) -> None:
        """Drop the partitions with the given date or numeric values from the table."""
        self.layouts[table] = _filter_partitions(
            self.layouts[table], values, inside=False
        )

    def take_latest(self, table: str, num_writes: int) -> DataFrame:
        """Remove the latest writes from the table and return their rows for compaction."""
        layout = self.layouts[table]
        entries = list(layout.writes.items())
        self.layouts[table] = replace(layout, writes=dict(entries[:-num_writes]))
        return _read_table(
            self._store, table, replace(layout, writes=dict(entries[-num_writes:]))
        )

    def _write_beside(
        self,
        existing_writes: dict[str, list[str]],
        table: str,
        df: DataFrame,
        partition_by: str | None,
    ) -> None:
        self.replace(table, df, partition_by)
        new_layout = self.layouts[table]
        active_writes = {
            write_id: folders
            for write_id, folders in existing_writes.items()
            if folders
        }
        self.layouts[table] = replace(
            new_layout, writes=active_writes | new_layout.writes
        )


def open_store(spark: SparkSession, location: str | None) -> TableStore:
    """Open the store at ``location``, or a temporary store in scratch space if none is given."""
    return TableStore(spark, location or new_scratch_folder(spark, "store"))


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols)


def _list_partition_folders(
    spark: SparkSession, location: str, column: str
) -> list[str]:
    return [
        name
        for name in Folder(spark, location).names()
        if name.startswith(f"{column}=")
    ]


def _filter_partitions(
    layout: TableLayout, values: Collection, inside: bool
) -> TableLayout:
    """Return the layout with only the given partitions, or without them if ``inside`` is false."""
    names = {NULL_PARTITION if value is None else str(value) for value in values}
    writes = {
        write_id: [
            folder
            for folder in folders
            if (folder.rpartition("=")[2] in names) == inside
        ]
        for write_id, folders in layout.writes.items()
    }
    return replace(layout, writes=writes)


def _get_table_folder(store: TableStore, table: str) -> str:
    return f"{store.location}/_writes/{table}"


def _get_data_folders(store: TableStore, table: str, layout: TableLayout) -> list[str]:
    base_path = _get_table_folder(store, table)
    return [
        f"{base_path}/{folder}"
        for folders in layout.writes.values()
        for folder in folders
    ]


def _read_table(store: TableStore, table: str, layout: TableLayout) -> DataFrame:
    schema = StructType.fromJson(json.loads(layout.schema))
    folders = _get_data_folders(store, table, layout)
    if not folders:
        return create_empty_table(store.spark, schema).drop(PART)
    reader = store.spark.read.schema(schema).option(
        "basePath", _get_table_folder(store, table)
    )
    return reader.load(folders, layout.file_format).select(*schema.names).drop(PART)
