"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hitmill import TableStore, timed_lines
from hitmill.country import queries as country
from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hitmill.lines.parsing import parse_log
from hitmill.operators.deliveries import get_latest_deliveries
from hitmill.sources import tables
from hitmill.streaming import alerts, boards, feed, visits
from hitmill.streaming import tables as growing
from hitmill.streaming.inbox import read_inbox
from hitmill.visits.cutting import select_visit_lines
from hitmill.visits.queries import host_visits
from tests.comparison import assert_tables_equal
from tests.failures import stopped_at_commit
from tests.made_up import at, line, table

SCHEMAS = {"access_log": tables.ACCESS_LOG_SCHEMA, "log_feed": tables.LOG_FEED_SCHEMA}


class TextInbox:
    """A streaming source directory of text logs. Each delivery writes one file and runs the job."""

    def __init__(self, spark, base_dir):
        self._folder = base_dir / "inbox"
        self._out_dir = str(base_dir / "out")
        self._folder.mkdir()
        self.lines = read_inbox(spark, str(self._folder))
        self.store = lambda: TableStore(spark, self._out_dir)

    def deliver(self, job, *lines, modified=None):
        file = self._folder / f"{len(os.listdir(self._folder))}.log"
        file.write_text("\n".join(lines))
        if modified:
            os.utime(file, (modified, modified))
        return job.catch_up(self._out_dir, partitions=2)


@pytest.fixture
def inbox(spark, tmp_path):
    return TextInbox(spark, tmp_path)


@pytest.fixture
def troubled_run(spark, awkward_tables, tmp_path, monkeypatch, settings):
    """Return a runner that streams a table through a job in three micro-batches.

    One failure is injected just after a commit and another just before one.
    """
    monkeypatch.setattr(growing, "WRITES_PER_MERGE", 2)
    settings("spark.sql.shuffle.partitions", 2)
    inbox_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    inbox_dir.mkdir()

    def run(table_name, build_job, *job_args):
        rows = pq.read_table(tables.table_path(awkward_tables, table_name))

        def run_batch(batch_id):
            pq.write_table(
                rows.take(list(range(batch_id, len(rows), 3))),
                inbox_dir / f"{batch_id}.parquet",
            )
            stream_df = read_inbox(
                spark, str(inbox_dir), SCHEMAS[table_name], "parquet", files_per_batch=1
            )
            return build_job(stream_df, *job_args).catch_up(out_dir)

        with stopped_at_commit(after_publishing=True):
            run_batch(0)
        with stopped_at_commit():
            run_batch(1)
        return run_batch(2)

    run.store = lambda: TableStore(spark, out_dir)
    return run


@pytest.fixture
def countries(spark, awkward_tables):
    return tables.countries(spark, awkward_tables)


@pytest.fixture(scope="module")
def parsed(spark, awkward_tables):
    return select_visit_lines(
        tables.access_log(spark, awkward_tables), "path", "status"
    ).collect()


def epoch_to_datetime(epoch_seconds):
    return epoch_seconds and datetime.fromtimestamp(epoch_seconds, UTC)


def to_row_counter(df):
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def test_country_totals(spark, awkward_tables, countries, troubled_run):
    requests_df = country.requests_per_country(spark, awkward_tables).drop("position")
    expected_df = requests_df.join(
        country.unique_hosts_per_country(spark, awkward_tables), "country"
    )
    assert_tables_equal(
        troubled_run("access_log", boards.country_totals, countries), expected_df
    )


def test_top_host_board(spark, awkward_tables, countries, troubled_run):
    actual_df = troubled_run("access_log", boards.top_host_board, countries)
    assert_tables_equal(actual_df, country.top_host_shares(spark, awkward_tables))


def test_busiest_host_activity(spark, awkward_tables, countries, troubled_run):
    actual_df = troubled_run("access_log", boards.busiest_host_activity, countries)
    assert_tables_equal(actual_df, country.activity_counts(spark, awkward_tables))


def test_visits(spark, awkward_tables, troubled_run):
    columns = ("host", "visit_start", "visit_end", "requests", "total_size")
    expected_df = host_visits(spark, awkward_tables).select(*columns)
    assert_tables_equal(troubled_run("access_log", visits.live_visits), expected_df)
    assert_tables_equal(troubled_run.store().read("visits"), expected_df)


def test_rate_alerts(parsed, troubled_run):
    window_counts = Counter(
        (row.host, epoch_to_datetime((row.second // 60 - offset) * 60))
        for row in parsed
        for offset in range(5)
    )
    expected = Counter(
        (*window, count) for window, count in window_counts.items() if count >= 50
    )
    assert (
        expected
        and to_row_counter(troubled_run("access_log", alerts.rate_alerts)) == expected
    )
    stored_df = troubled_run.store().read("rate_alerts")
    assert (stored_df.columns, to_row_counter(stored_df)) == (
        ["host", "window_start", "requests"],
        expected,
    )


def test_error_retries(parsed, troubled_run):
    success_times = defaultdict(list)
    for row in parsed:
        if row.status in (200, 304):
            success_times[row.host, row.path].append(row.second)
    expected = Counter()
    for row in parsed:
        if row.path and row.status in range(500, 600):
            retry_times = [
                s
                for s in success_times[row.host, row.path]
                if 0 < s - row.second <= 600
            ]
            timestamps = epoch_to_datetime(row.second), epoch_to_datetime(
                min(retry_times, default=None)
            )
            expected[(row.line_id, row.host, row.path, *timestamps)] += 1
    assert {outcome[-1] is None for outcome in expected} == {True, False}
    assert to_row_counter(troubled_run("access_log", alerts.error_retries)) == expected
    stored_df = troubled_run.store().read("failure_outcomes")
    assert stored_df.columns == ["line_id", "host", "path", "failed_at", "recovered_at"]
    assert to_row_counter(stored_df) == expected


def test_load_requests(spark, awkward_tables, troubled_run):
    deliveries_df = tables.log_feed(spark, awkward_tables)
    expected_df = parse_log(get_latest_deliveries(deliveries_df)).drop("log_file")
    assert_tables_equal(troubled_run("log_feed", feed.load_requests), expected_df)
    assert_tables_equal(troubled_run.store().read("requests"), expected_df)
    assert_tables_equal(
        feed.QUARANTINE.read(troubled_run.store()),
        deliveries_df.filter("value IS NULL"),
    )


def test_sparse_line_ids_share_one_partition(spark, tmp_path):
    deliveries = [(i * 10**9, at(i), None, line("a.de", i)) for i in range(40)]
    pq.write_table(table("log_feed", deliveries), tmp_path / "0.parquet")
    stream_df = read_inbox(spark, str(tmp_path), tables.LOG_FEED_SCHEMA, "parquet")
    assert feed.load_requests(stream_df).catch_up(str(tmp_path / "_out")).count() == 40
    store = TableStore(spark, str(tmp_path / "_out"))
    assert (
        len(store.folders("requests")) == len(store.folders("winning_deliveries")) == 1
    )


def test_upsert_splits_full_range_partition_without_rewriting_others(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(growing, "ROWS_PER_RANGE", 10)
    store = TableStore(spark, tmp_path)
    range_table = growing.RangePartitionedTable("t", "id")
    expected = {}

    def upsert_and_verify(keys, value):
        expected.update(dict.fromkeys(keys, value))
        updates_df = spark.createDataFrame(
            [(key, value) for key in keys], "id BIGINT, value INT"
        )
        with store.commit() as txn:
            range_table.upsert(txn, updates_df.coalesce(1))
        assert sorted(store.read("t").collect()) == sorted(expected.items())
        assert all(len(pq.read_table(folder)) <= 10 for folder in store.folders("t"))
        return set(store.folders("t"))

    old_folders = upsert_and_verify(
        [-(2**63), *[i**9 for i in range(-9, 30)], 2**63 - 1], 1
    )
    new_folders = upsert_and_verify(range(20**9, 20**9 + 15), 2)
    assert len(old_folders) <= 9 and len(old_folders - new_folders) == 1 < len(
        new_folders - old_folders
    )


def test_upsert_repartitions_table_with_fixed_width_ranges(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    initial_df = spark.range(6).selectExpr("id", "1 AS value")
    with store.commit() as txn:
        growing.KeyedTable("t", ("id",), "id DIV 2").upsert(txn, initial_df)
        updates_df = initial_df.filter("id = 3").selectExpr("id", "2 AS value")
        growing.RangePartitionedTable("t", "id").upsert(txn, updates_df)
    assert sorted(store.read("t").collect()) == [(n, 1 + (n == 3)) for n in range(6)]
    assert len(store.folders("t")) == 1


def test_window_traffic(spark, awkward_tables, countries, troubled_run):
    deliveries_df = timed_lines(
        tables.log_feed(spark, awkward_tables), "host", "second"
    )
    on_time_ids = defaultdict(set)
    late_counts = Counter()
    for row in countries.tag(deliveries_df).toArrow().to_pylist():
        key = row["country"], epoch_to_datetime(row["second"] // 3600 * 3600)
        if row["received_at"] > epoch_to_datetime(row["second"] + 600):
            late_counts[key] += 1
        else:
            on_time_ids[key].add(row["line_id"])
    expected = Counter(
        (*key, len(on_time_ids[key]), late_counts[key])
        for key in {*on_time_ids, *late_counts}
    )
    assert (
        to_row_counter(troubled_run("log_feed", feed.window_traffic, countries))
        == expected
    )
    assert (
        feed.LATE_DELIVERIES.read(troubled_run.store()).count()
        == late_counts.total()
        > 0
    )


def test_late_line_merges_two_visits_and_batch_without_valid_lines_is_noop(inbox):
    job = visits.live_visits(inbox.lines)
    assert inbox.deliver(job, line("a.de", 0), line("a.de", 3600)).count() == 2
    expected = Counter([("a.de", at(0), at(3600), 3, 300)])
    assert to_row_counter(inbox.deliver(job, line("a.de", 1800))) == expected
    assert to_row_counter(inbox.deliver(job, "no log line")) == expected


def test_multi_day_visit_can_be_extended_at_either_end(inbox):
    job = visits.live_visits(inbox.lines)
    inbox.deliver(
        job, *[line("a.de", second) for second in range(0, 3 * SECONDS_PER_DAY, 1800)]
    )
    inbox.deliver(job, line("a.de", 3 * SECONDS_PER_DAY), line("a.de", -3600))
    actual_df = inbox.deliver(job, line("a.de", -1800))
    assert to_row_counter(actual_df) == Counter(
        [("a.de", at(-3600), at(3 * SECONDS_PER_DAY), 147, 14_700)]
    )


@pytest.mark.parametrize("name", ["visits", "rate_alerts"])
def test_very_late_line_reads_and_rewrites_only_its_date_partition(inbox, name):
    stream_df = inbox.lines
    job = (
        visits.live_visits(stream_df)
        if name == "visits"
        else alerts.rate_alerts(stream_df, 1, 1)
    )
    inbox.deliver(
        job,
        *[
            line("a.de", week * 7 * SECONDS_PER_DAY + 12 * SECONDS_PER_HOUR)
            for week in range(4)
        ],
    )
    affected_folder, *other_folders = inbox.store().folders(name)
    backups = {
        file: file.read_bytes()
        for folder in other_folders
        for file in Path(folder).glob("part-*")
    }
    for file in backups:
        file.write_text("damaged for the test, so that reading it would fail")
    inbox.deliver(job, line("a.de", 12 * SECONDS_PER_HOUR + 5))
    for file, content in backups.items():
        file.write_bytes(content)
    current_folders = inbox.store().folders(name)
    assert (
        current_folders[:3] == other_folders
        and len(current_folders) == 4
        and affected_folder not in current_folders
    )
    assert sorted(row.requests for row in inbox.store().read(name).collect()) == [
        1,
        1,
        1,
        2,
    ]


def test_file_with_old_modification_time_is_not_skipped(inbox):
    job = visits.live_visits(inbox.lines)
    inbox.deliver(job, line("a.de"))
    assert inbox.deliver(job, line("b.de"), modified=1).count() == 2


def test_new_busiest_host_includes_its_earlier_activity(inbox, countries):
    job = boards.busiest_host_activity(inbox.lines, countries)

    def deliver_and_collect(*lines):
        return sorted(
            inbox.deliver(job, *lines).select("host", "hour", "requests").collect()
        )

    assert deliver_and_collect(line("a.de"), line("b.de", 3600)) == [("a.de", 0, 1)]
    assert deliver_and_collect(line("b.de", 7200)) == [("b.de", 1, 1), ("b.de", 2, 1)]
    assert deliver_and_collect(line("b.de", 7200)) == [("b.de", 1, 1), ("b.de", 2, 2)]


def test_rate_alerts_drop_lines_beyond_max_lateness(spark, inbox):
    job = alerts.rate_alerts(inbox.lines, 1, 1, max_late_minutes=60)
    inbox.deliver(job, line("now", 0))
    alerts_df = inbox.deliver(job, line("late", -3600), line("too late", -9000))
    assert {row.host for row in alerts_df.collect()} == {"now", "late"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_empty_inbox_yields_zero_totals_and_no_retries(spark, countries, tmp_path):
    stream_df = read_inbox(spark, str(tmp_path), tables.ACCESS_LOG_SCHEMA, "parquet")
    totals_df = boards.country_totals(stream_df, countries).catch_up(
        str(tmp_path / "_totals")
    )
    assert {row[1:] for row in totals_df.collect()} == {(0, 0)}
    assert (
        alerts.error_retries(stream_df).catch_up(str(tmp_path / "_retries")).collect()
        == []
    )
