"""Tests for text log I/O, the table store and scratch storage."""

import gzip
from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark import SparkContext

from hitmill import TableStore, read_log, scratch_scope
from hitmill.country.activity import condensed_log
from hitmill.sources.scratch import (
    CHECKPOINT_SETTING,
    Checkpoint,
    materialize,
    new_scratch_folder,
    temporary_table,
)
from hitmill.sources.text_logs import read_numbered_log, write_log
from tests.made_up import line, make_log_df

# Synthetic lines that a text reader could mishandle.
EDGE_CASE_LINES = [
    "\ufeffmarked",
    "",
    "",
    " padded\t ",
    '"quoted", \\',
    "\x00\x1a\x85\u2028",
    "ü𝒳",
    "ü𝒳",
]


def test_lines_round_trip_through_plain_and_gzip_files(spark, tmp_path):
    for compressed in (True, False):
        write_log(make_log_df(spark, EDGE_CASE_LINES), str(tmp_path), compressed)
    rows = read_log(spark, str(tmp_path)).collect()
    assert Counter(
        (row.value, row.log_file.endswith(".gz")) for row in rows
    ) == Counter(
        (text, compressed) for text in EDGE_CASE_LINES for compressed in (True, False)
    )


@mock.patch.object(SparkContext, "defaultParallelism", 8)
def test_oversized_gzip_file_is_repartitioned(spark, settings, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    large_file_lines = [str(i) for i in range(3000)]
    (tmp_path / "large.gz").write_bytes(
        gzip.compress("\n".join(large_file_lines).encode())
    )
    (tmp_path / "small.gz").write_bytes(gzip.compress(b"a\nb\nc"))
    log_df = read_log(spark, str(tmp_path), large_gzip_bytes=1000)
    rows = log_df.selectExpr("value", "spark_partition_id()").collect()
    assert sorted(value for value, _ in rows) == sorted([*large_file_lines, *"abc"])
    assert len({partition_id for value, partition_id in rows if value.isdigit()}) == 8
    assert len({partition_id for value, partition_id in rows if value.isalpha()}) == 1


@mock.patch.object(SparkContext, "defaultParallelism", 8)
def test_evenly_sized_large_gzip_files_are_parsed_without_shuffling_raw_lines(
    spark, countries, tmp_path, capsys
):
    content = "\n".join(line(f"h{i}.de", i) for i in range(500)).encode()
    for i in range(8):
        (tmp_path / f"{i}.gz").write_bytes(gzip.compress(content))
    log_df = read_log(spark, str(tmp_path), large_gzip_bytes=1000)
    condensed_log(countries.blank_others(log_df)).explain()
    (exchange,) = [
        node for node in capsys.readouterr().out.splitlines() if "Exchange" in node
    ]
    assert "value" not in exchange and log_df.count() == 4000


def test_line_ids_increase_monotonically_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    text = "".join(f"{i}\r\n" for i in range(3000))
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "a.log").write_text(text)
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(text.encode()))
    rows = (
        read_numbered_log(spark, [str(tmp_path)])
        .orderBy("log_file", "line_id")
        .collect()
    )
    assert [int(row.value) for row in rows] == [*range(3000)] * 2
    assert len({row.line_id for row in rows}) == 6000


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as txn:
        txn.replace("a", spark.range(2))
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.append("a", spark.range(5))
        txn.replace("b", spark.range(1))
        assert txn.read("a").count() == 7
        raise InterruptedError
    for reader in (store, TableStore(spark, tmp_path)):
        assert reader.read("a").count() == 2 and "b" not in reader


def test_stale_writer_cannot_overwrite_newer_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    stale_store = TableStore(spark, tmp_path)
    with store.commit() as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(FileExistsError), stale_store.commit() as txn:
        txn.replace("a", spark.range(9))
    assert TableStore(spark, tmp_path).read("a").count() == 1


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), None]
    schema = "day DATE, number INT"
    store = TableStore(spark, tmp_path)
    with store.commit() as txn:
        txn.replace(
            "a", spark.createDataFrame([(day, 1) for day in days], schema), "day"
        )
    unchanged_folder, *replaced_folders = store.folders("a")
    with store.commit() as txn:
        txn.replace_partitions(
            "a", spark.createDataFrame([(days[1], 2)], schema), days[1:]
        )
    assert sorted(store.read("a").collect()) == [(days[0], 1), (days[1], 2)]
    assert (
        unchanged_folder in store.folders("a")
        and store.unused_folders() == replaced_folders
    )


def test_superseded_writes_are_listed_as_unused_but_not_deleted(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as txn:
        txn.replace("a", spark.range(2))
    previous_df = store.read("a")
    previous_folders = store.folders("a")
    with store.commit() as txn:
        txn.replace("a", spark.range(0))
    assert store.unused_folders() == previous_folders
    assert (previous_df.count(), store.read("a").count()) == (2, 0)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, settings, tmp_path):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings(CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in uri for uri in materialize(spark.range(3), "a").inputFiles()
    )
    with temporary_table(spark.range(3)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and tmp_path in file.parents
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(mock_spark, "a")


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path, settings):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings(CHECKPOINT_SETTING, str(tmp_path))
    outer_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        assert materialize(outer_df, "passing").count() == 3
        assert list(tmp_path.rglob("passing-*"))
    assert not list(tmp_path.rglob("passing-*"))
    assert materialize(outer_df, "later").count() == 3


def test_checkpoint_deletes_previous_state(spark, tmp_path, settings):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings(CHECKPOINT_SETTING, str(tmp_path))
    checkpoint = Checkpoint("state")
    state_df = spark.range(1)
    for _ in range(3):
        state_df, _ = checkpoint.save(state_df.selectExpr("id + 1 AS id"))
    assert state_df.collect() == [(3,)] and len(list(tmp_path.rglob("state-*"))) == 1


def test_checkpoint_outlives_per_iteration_scratch_scopes(spark, tmp_path, settings):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings(CHECKPOINT_SETTING, str(tmp_path))
    with scratch_scope(spark):
        checkpoint, state_df = Checkpoint("state"), spark.range(1)
        for _ in range(2):
            with scratch_scope(spark):
                state_df, _ = checkpoint.save(
                    materialize(state_df.selectExpr("id + 1 AS id"), "passing")
                )
        assert state_df.collect() == [(2,)] and not list(tmp_path.rglob("passing-*"))
    assert not list(tmp_path.rglob("state-*"))
