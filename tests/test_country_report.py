"""Tests for the country report on small logs, with hand-computed expected values."""

import gzip

import pytest

from hitmill import TableStore
from hitmill.country import activity, leaders, shares, totals
from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hitmill.plans import report
from tests.made_up import line, make_log_df

LINES = [
    line(host)
    for host in ["a.de"] * 3 + ["c.de", "b.de"] * 2 + ["d.de", "e.DE", "f.com"]
]
REST_LABEL = "Remaining German Host Requests"


@pytest.fixture(scope="module")
def counts(spark, countries):
    return totals.requests_per_host(make_log_df(spark, LINES), countries)


def test_country_without_requests_has_zero_counts(counts, countries):
    assert sorted(totals.requests_per_country(counts, countries).collect()) == [
        ("Canada", 2, 0),
        ("Germany", 1, 8),
        ("Singapore", 3, 0),
    ]
    assert sorted(leaders.country_host_ranking(counts, countries, k=2).collect()) == [
        ("Canada", 0, []),
        ("Germany", 4, ["a.de", "b.de"]),
        ("Singapore", 0, []),
    ]


def test_remainder_is_ranked_with_hosts_in_legend_order(counts, countries):
    assert sorted(shares.host_share_breakdown(counts, countries, k=2).collect()) == [
        ("Germany", 1, "a.de", False, 3, 37.5, "a.de - 37.50 %", 1),
        ("Germany", 2, "b.de", False, 2, 25.0, "b.de - 25.00 %", 3),
        ("Germany", 3, REST_LABEL, True, 3, 37.5, f"{REST_LABEL} - 37.50 %", 2),
    ]


def test_remainder_row_is_included_when_empty(counts, countries):
    remainder_df = shares.compute_share_slices(counts, countries).filter("is_remainder")
    assert remainder_df.collect() == [("Germany", 10, REST_LABEL, True, 0, 0.0)]


@pytest.mark.parametrize("prepare", [activity.condensed_log, lambda log_df: log_df])
def test_heatmap_aggregates_by_day_of_month_over_full_log_range(
    spark, countries, prepare
):
    late_on_the_21st = 2 * SECONDS_PER_DAY + 23 * SECONDS_PER_HOUR
    lines = [
        line("a.de", late_on_the_21st),
        line("a.de", late_on_the_21st + 29 * SECONDS_PER_DAY),
        line("a.de").replace(":00:00:00", ":77:00:00"),
        line("z.com", -SECONDS_PER_DAY),
        line("z.com", 4 * SECONDS_PER_DAY),
    ]
    log_df = prepare(make_log_df(spark, lines))
    grid_df = activity.activity_grid(
        log_df, activity.find_busiest_hosts(log_df, countries), countries
    )
    first_row, *other_rows = (
        activity.build_activity_matrix(grid_df).orderBy("row_index").collect()
    )
    assert first_row == ("Germany", "a.de", 0, 23, 18, [0, 0, 0, 2, 0, 0])
    assert [row.counts for row in other_rows] == [[0] * 6] * 23


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_rerun_with_new_files_overwrites_report(
    spark, countries, tmp_path, file_format
):
    log_dir = tmp_path / "logs"
    out_dir = str(tmp_path / "report")
    log_dir.mkdir()
    (log_dir / "one.log").write_text("\n".join(LINES))
    report.country_report(spark, str(log_dir), countries, out_dir)
    # The second file is intentionally malformed: a blank line and a host that is not valid UTF-8.
    (log_dir / "two.log.gz").write_bytes(
        gzip.compress(b"\n" + line("café.ca").encode("latin-1"))
    )
    report.country_report(spark, str(log_dir), countries, out_dir, 2, file_format)

    summary_df = report.summarize_report(TableStore(spark, out_dir)).drop(
        "busiest_host"
    )
    assert sorted(summary_df.collect()) == [
        ("Canada", 1, 1, 1, 0, 1),
        ("Germany", 8, 4, 5, 3, 3),
        ("Singapore", 0, 0, 0, 0, 0),
    ]
