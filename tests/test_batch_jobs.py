"""Tests for the table-writing batch jobs across reruns, interrupted commits and multiple feeds."""

import gzip
import hmac
from datetime import timedelta
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from hitmill import Countries, TableStore, read_log
from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.plans import (
    export,
    host_totals,
    load,
    merge,
    pseudonyms,
    report,
    restate,
    retention,
)
from hitmill.visits.cutting import host_visits
from tests.comparison import assert_tables_equal
from tests.failures import stopped_at_commit
from tests.made_up import COUNTRIES, START, at, line, make_log_df, table


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def day(offset):
    return START.date() + timedelta(days=offset)


def make_feed_df(spark, lines_by_id):
    rows = [
        (line_id, at(0), "feed.log", value) for line_id, value in lines_by_id.items()
    ]
    return spark.createDataFrame(table("log_feed", rows))


def test_load_is_idempotent_after_interrupted_commit(spark, store):
    valid_lines = [line("a.de"), line("a.de"), line("a.de", SECONDS_PER_DAY, size="-")]
    log_df = make_log_df(spark, [*valid_lines, "", line("a.de", status=700)])
    load.load_request_table(log_df, store)
    with stopped_at_commit():
        load.load_request_table(log_df, store)
    load.load_request_table(log_df, store)

    outcomes = load.read_load_outcomes(store).orderBy("line_id").collect()
    assert [row.outcome for row in outcomes] == [*["loaded"] * 3, "empty", "bad_status"]
    assert store.read(load.QUARANTINE).orderBy("line_id").first() == (
        3,
        "a.log",
        "",
        "empty",
    )
    partitions = [Path(folder).name for folder in store.folders(load.REQUESTS)]
    assert partitions == [f"log_date={day(0)}", f"log_date={day(1)}"]
    assert_tables_equal(
        host_visits(store.read(load.REQUESTS)),
        host_visits(make_log_df(spark, valid_lines)),
    )


def test_export_overwrites_previous_export(spark, countries, store):
    export.export_country_logs(
        make_log_df(spark, [line("old.sg"), line("old.de")]), countries, store
    )
    lines = [line("ü.de"), line("ü.de"), line("x.com")]
    (folder,) = export.export_country_logs(make_log_df(spark, lines), countries, store)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(folder).glob("*.gz")
    )
    assert folder.endswith("country=Germany")
    assert content.decode().splitlines() == lines[:2]


def read_manifest_paths(folder):
    """Read (table, partition, folder) entries from the latest manifest, as an external tool would."""
    latest_manifest = max(Path(folder, "_paths").glob("*.tsv"))
    return [entry.split("\t") for entry in latest_manifest.read_text().splitlines()]


def test_external_readers_never_see_mixed_export_versions(spark, countries, store):
    for host in ("old.de", "new.de"):
        export.export_country_logs(make_log_df(spark, [line(host)]), countries, store)
    assert read_log(spark, store.location).count() == 0
    ((table_name, country, folder),) = read_manifest_paths(store.location)
    assert (table_name, country) == (export.COUNTRY_LOGS, "Germany")
    assert [row.value for row in read_log(spark, folder).collect()] == [line("new.de")]


def test_external_readers_see_only_the_current_report(spark, countries, store):
    for host in ("old.de", "new.de"):
        report.write_report(make_log_df(spark, [line(host)]), countries, store)
    assert ds.dataset(store.location).files == []
    folders = {
        table_name: folder
        for table_name, _, folder in read_manifest_paths(store.location)
    }
    assert len(folders) == 4
    shares = pq.read_table(folders[report.SHARES]).to_pylist()
    assert [row["name"] for row in shares if not row["is_remainder"]] == ["new.de"]


def test_request_table_files_exclude_rejected_lines(spark, store, tmp_path):
    load.load_request_table(
        make_log_df(spark, [line("a.de"), "", line("a.de", status=700)]), store
    )
    files = tmp_path.rglob(f"{load.REQUESTS}/**/*.parquet")
    assert [
        row["line_id"] for file in files for row in pq.read_table(file).to_pylist()
    ] == [0]


def test_retention_rolls_up_expired_lines_exactly_once(spark, tmp_path):
    old_lines = [
        line("a.de", 0, "/x?q", 404, "-"),
        line("b.de", 0, "/x"),
        line("b.de", SECONDS_PER_DAY, "*", 600),
    ]
    store = TableStore(spark, tmp_path)
    retention.store_detail(
        make_log_df(
            spark,
            [
                *old_lines,
                line("c", 2 * SECONDS_PER_DAY),
                line("", 5 * SECONDS_PER_DAY),
                "?",
            ],
        ),
        store,
    )
    with stopped_at_commit(after_publishing=True):
        retention.apply_retention(store, 5)
    store = TableStore(spark, tmp_path)
    with stopped_at_commit():
        retention.apply_retention(store, 4)
    assert [retention.apply_retention(store, days) for days in (4, 4, 9)] == [
        [day(1)],
        [],
        [],
    ]

    assert sorted(retention.read_long_term_traffic(store).collect()) == [
        (day(0), "/x", "summary", 2, 1, 100),
        (day(1), "", "summary", 1, 0, 100),
        (day(2), "/", "detail", 1, 0, 100),
        (day(5), "/", "detail", 1, 0, 100),
    ]
    assert {row.line_id for row in store.read(retention.DETAIL).collect()} == {3, 4}
    assert not {"host", "line_id", "value"} & set(store.read(retention.SUMMARY).columns)
    unused_partitions = {Path(folder).name for folder in store.unused_folders()}
    assert {f"log_date={day(0)}", f"log_date={day(1)}"} <= unused_partitions


def test_pseudonyms_are_hmac_digests_with_longest_matching_suffix(spark, store):
    suffix_by_host = {
        "a.on.ca": ".on.ca",
        "A.on.ca": ".on.ca",
        "ü.de": ".de",
        "x.DE": "",
        "on.ca": ".ca",
    }
    lines = [line(host, 7, "/p?user=pat", method="PUT") for host in suffix_by_host]
    log_df = make_log_df(spark, [*lines, "no host", "a.on.ca - - cut"])
    countries = Countries(spark.createDataFrame(table("countries", COUNTRIES)))
    # Dummy HMAC keys, used only in this test.
    for key in (b"short", b"longer than a block " * 5):
        pseudonyms.publish_pseudonymous_log(log_df, countries, key, store)
        expected_hosts = [
            hmac.digest(key, host.encode(), "sha256").hex()[:32] + suffix
            for host, suffix in suffix_by_host.items()
        ]
        actual = (
            store.read(pseudonyms.PSEUDONYMOUS_LOG)
            .orderBy("line_id")
            .toArrow()
            .to_pylist()
        )
        assert [tuple(row.values()) for row in actual] == [
            *[
                (line_id, pseudonym, at(7), None, "/p", 200, 100)
                for line_id, pseudonym in enumerate(expected_hosts)
            ],
            (6, expected_hosts[0], None, None, None, None, None),
        ]


def test_country_names_round_trip_as_partition_values(spark, store):
    names = ["", "007", "_a%41 {b}*", "Türkiye"]
    countries_df = spark.createDataFrame(
        [(name, ".de") for name in names], ["country", "suffix"]
    )
    export.export_country_logs(
        make_log_df(spark, [line("a.de")]), Countries(countries_df), store
    )
    assert {row.country for row in export.summarize_export(store).collect()} == set(
        names
    )


@pytest.mark.parametrize("named_files", [host_totals.MAX_NAMED_FILES, 0])
def test_each_file_is_counted_once_across_interrupted_commits(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(host_totals, "MAX_NAMED_FILES", named_files)
    first_file_df = make_log_df(
        spark, [line("a.de", 5), line("a.de", 9), "junk"], "1.log"
    )
    both_files_df = first_file_df.union(
        make_log_df(spark, [line("a.de", 1, size="-"), "b.de - -"], "2.log")
    )

    def run_job(log_df):
        return host_totals.add_new_files(log_df, TableStore(spark, tmp_path))

    with stopped_at_commit(after_publishing=True):
        run_job(first_file_df)
    with stopped_at_commit():
        run_job(both_files_df)
    assert (run_job(both_files_df), run_job(both_files_df)) == (1, 0)
    totals = (
        TableStore(spark, tmp_path)
        .read(host_totals.HOST_TOTALS)
        .orderBy("host")
        .toArrow()
    )
    assert [tuple(row.values()) for row in totals.to_pylist()] == [
        ("a.de", 3, 200, 2, at(1), at(9)),
        ("b.de", 1, 0, 1, None, None),
    ]


def test_already_loaded_log_files_are_not_reopened(store, tmp_path):
    log_dir = tmp_path / "log files"
    log_dir.mkdir()
    (log_dir / "1.log.gz").write_bytes(gzip.compress(line("a.de").encode()))
    assert host_totals.add_new_log_files(str(log_dir), store) == 1
    (log_dir / "1.log.gz").write_text(
        "damaged for the test, so that reading it would fail"
    )
    (log_dir / "2.log").write_text(line("a.de"))
    assert host_totals.add_new_log_files(str(log_dir), store) == 1
    assert store.read(host_totals.HOST_TOTALS).first()[:4] == ("a.de", 2, 200, 2)


def test_merge_feed_rewrites_only_affected_date_partitions(spark, store):
    lines = [line("a.de"), line("b.de", SECONDS_PER_DAY), "c.de - - [21/Fe"]
    merge.store_archive(make_log_df(spark, lines), store)
    feed_df = make_feed_df(
        spark, {1: lines[1], 2: line("c.de", 2 * SECONDS_PER_DAY), 7: "cut", 8: None}
    )

    with stopped_at_commit():
        merge.merge_feed(feed_df, store)
    assert_tables_equal(
        merge.read_merged_log(store).drop("change"), make_log_df(spark, lines)
    )
    assert merge.merge_feed(feed_df, store) == {None, day(2)}
    assert merge.merge_feed(feed_df, store) == set()
    assert merge.merge_feed(make_feed_df(spark, {7: line("d.de")}), store) == {
        None,
        day(0),
    }
    assert sorted(merge.read_merged_log(store).collect()) == [
        (0, "a.log", lines[0], "kept"),
        (1, "a.log", lines[1], "kept"),
        (2, "a.log", line("c.de", 2 * SECONDS_PER_DAY), "updated"),
        (7, "feed.log", line("d.de"), "inserted"),
    ]


def test_restate_moves_lines_between_dates_and_drops_empty_aggregates(
    spark, countries, store
):
    lines = [
        line("a.de"),
        line("b.de", SECONDS_PER_DAY),
        line("c.de", 2 * SECONDS_PER_DAY),
    ]
    restate.store_daily_traffic(make_log_df(spark, lines), countries, store)
    unchanged_partition = store.folders(restate.DAILY)[0]
    feed_df = make_feed_df(
        spark,
        {
            0: lines[0],
            1: line("c.de", 2 * SECONDS_PER_DAY),
            9: line("d.ca", 3 * SECONDS_PER_DAY),
        },
    )

    assert restate.restate(feed_df, countries, store) == {day(1), day(2), day(3)}
    assert restate.restate(feed_df, countries, store) == set()
    assert unchanged_partition in store.folders(restate.DAILY)
    assert sorted(restate.read_restated_traffic(store).collect()) == [
        ("Canada", day(3), 1, 1, 0),
        ("Germany", day(0), 1, 1, 1),
        ("Germany", day(2), 2, 1, 1),
    ]
    restate.restate(make_feed_df(spark, {1: lines[1]}), countries, store)
    assert ("Germany", day(1), 1, 1, 1) in restate.read_restated_traffic(
        store
    ).collect()
