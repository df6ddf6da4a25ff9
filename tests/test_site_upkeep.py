"""Hand-computed cases for broken links, scanners, referrers, search terms, trends and billing."""

import pytest

from hitmill.content.interest import search_terms, trending_pages
from hitmill.content.queries import broken_link_sources
from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.hosts.probes import probing_hosts
from hitmill.navigation.referrals import referring_sites
from hitmill.traffic.bandwidth import monthly_bandwidth
from tests.made_up import at, line, make_log_df, table


def test_404_is_attributed_to_same_hosts_latest_view_within_window(ask):
    views = [
        line("a", 10, "/first.html"),
        line("a", 10, "/second.html"),
        line("a", 999, "/"),
    ]
    not_found_lines = [line("a", second, "/gone", 404) for second in (9, 10, 310, 311)]
    result = ask(
        "broken_link_sources", [*views, *not_found_lines, line("b", 11, "/gone", 404)]
    )
    assert result == [(1, "/second.html", "/gone", 2, 1, 100, at(310))]


def test_broken_link_ranks_above_scanner_probes(ask):
    # Simulate full scans, plus some with too few probes to be detected.
    lines = [line(f"h{host_id}", 0, "/") for host_id in range(100)]
    for host_id in range(36):
        probes = range(12 if host_id < 30 else 1)
        lines += [
            line(f"h{host_id}", 1, f"/admin/{probe}.php", 404) for probe in probes
        ]
    lines += [line(f"h{host_id}", 2, "/news.html") for host_id in range(90, 98)]
    lines += [line(f"h{host_id}", 9, "/old.html", 404) for host_id in range(90, 94)]
    assert [row[:6] for row in ask("broken_link_sources", lines)] == [
        (1, "/news.html", "/old.html", 4, 4, 50),
        (2, "/", "/admin/0.php", 6, 6, 8.571),
    ]


def test_top_broken_links_in_sample_log_exclude_probes(spark, large_tables):
    top_links = broken_link_sources(spark, large_tables).filter("rank <= 20").collect()
    assert len(top_links) == 20
    assert not [
        row for row in top_links if row.missing_path.startswith(("/admin", "/backup"))
    ]


def test_scanner_detection_does_not_flag_proxies_or_stale_links(spark):
    # Simulate a scan for leftover scripts.
    lines = [
        line(host, 0, f"/{n}.php", 404)
        for n in range(10)
        for host in ("scanner", "proxy")
    ]
    lines += [line("proxy")] * 30 + [line("reader", 0, "/removed.html", 404)]
    site_files_df = spark.createDataFrame(
        table("site_files", [("/removed.html", at(0), None, None)])
    )
    assert sorted(
        probing_hosts(make_log_df(spark, lines), site_files_df).collect()
    ) == [
        ("proxy", 40, 10, 10, 25, False),
        ("scanner", 10, 10, 10, 100, True),
    ]


def test_referrers_are_normalized_to_hostname(spark):
    referrals = [
        ("a", "/x", 200, "HTTPS://News.Example.org.:8080/a?b"),
        ("b", "/y", 404, "http://pat@news.example.org"),
        ("b", "/y?z", 410, "http://news.example.org/u@v"),
        ("c", "*", 200, "-"),
        ("c", "/", 200, "bookmarks"),
    ]
    lines = [
        f'{line(host, 0, *path_and_status)} "{url}" "agent"'
        for host, *path_and_status, url in referrals
    ]
    assert sorted(
        referring_sites(make_log_df(spark, [*lines, line("d"), '"'])).collect()
    ) == [
        ("(direct)", 1, 1, 0, None),
        ("(other)", 1, 1, 0, "/"),
        ("news.example.org", 3, 2, 2, "/y"),
    ]


def test_search_terms_are_url_decoded_and_found_anywhere_in_long_query_string(spark):
    targets = [
        "/s?q=m%C3%BCde+see",
        f"/t?{'a=b&' * 5000}q=müde%20see&q=second",
        "/s?q=100%",
    ]
    targets += ["/s?faq=no", "/s?next=/t?q=no", "/s?q=&q=no", "/s&q=no?", "s?q=no"]
    result_df = search_terms(
        make_log_df(spark, [line("a", 0, target) for target in targets])
    )
    assert sorted(result_df.collect()) == [("100%", 1, 1, 1), ("müde see", 2, 1, 2)]


def test_trend_score_is_not_inflated_by_site_growth_or_repeat_views(spark):
    traffic = [(0, "/steady.html", 10), (7, "/steady.html", 20), (7, "/new.html", 4)]
    lines = [
        line(f"h{n}", day * SECONDS_PER_DAY, page)
        for day, page, host_count in traffic
        for n in range(host_count)
    ]
    lines += [line("eager", 7 * SECONDS_PER_DAY, "/mine.html")] * 99 + [
        line("h0", 21 * SECONDS_PER_DAY, "/later.html")
    ]
    result_df = trending_pages(make_log_df(spark, lines)).select(
        "rank", "page", "score"
    )
    assert sorted(result_df.collect()) == [(1, "/new.html", 4), (2, "/mine.html", 1)]


@pytest.mark.parametrize(("percent", "billed"), [(90, 0), (95, 8), (96, 800)])
def test_percentile_billing_excludes_peak_intervals(spark, percent, billed):
    log_df = make_log_df(
        spark, [line("a", 0, size=300), line("a", 19 * 300, size=30_000)]
    )
    result_df = monthly_bandwidth(log_df, percent).select(
        "intervals", "billed_bps", "peak_bps"
    )
    assert result_df.collect() == [(20, billed, 800)]
