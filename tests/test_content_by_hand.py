"""Boundary tests for the page, directory and file metrics, with hand-computed expected values."""

from tests.by_hand import make_page_views
from tests.made_up import COUNTRIES, at, line


def test_lift_baseline_counts_each_view_once(ask):
    lines = [
        *make_page_views("a.on.ca", "/a/?x", "/a/", "/A/"),
        *make_page_views("other.com", "/a/"),
    ]
    actual = ask("top_pages_per_country", lines, countries=COUNTRIES[1:3])
    assert [row[1:] for row in actual] == [
        (1, "/a/", 2, 1, 0.889),
        (2, "/A/", 1, 1, 1.333),
    ] * 2


def test_requests_roll_up_to_every_ancestor_directory(ask):
    lines = [
        *make_page_views("a", "/a/b/c.gif", "/a/b/", "//x"),
        line("", 0, "/a", 404),
        line("a", 0, "*"),
    ]
    assert ask("directory_bandwidth", [*lines, line("a", 0, "/a/b/", size="-")]) == [
        ("/", 0, 5, 4, 400, 100),
        ("//", 1, 1, 1, 100, 25),
        ("/a/", 1, 3, 2, 200, 50),
        ("/a/b/", 2, 3, 2, 200, 50),
    ]


def test_size_percentiles_are_not_interpolated(ask):
    lines = [line("a", 0, "/x.tar.GZ", size=size) for size in range(0, 100, 10)]
    lines += [line("a", 0, "/x.abcdef", size=7), line("a", 0, "/x.gz", 206, 999)]
    assert ask("reply_size_percentiles", lines) == [
        ("", 1, 7, 7, 7, 7, 7),
        ("gz", 10, 45, 40, 80, 90, 90),
    ]


def test_version_start_is_inclusive_and_ties_prefer_non_null_size(ask):
    versions = [(10, None), (10, 5), (20, None), (20, None)]
    site_files = [("/x", at(second), size, None) for second, size in versions]
    lines = [line(host, second, "/x", 404) for host, second in zip("aab", (9, 10, 19))]
    assert ask(
        "missing_paths", [*lines, line("", 20, "/x", 404)], site_files=site_files
    ) == [("/x", 4, 2, at(9), at(20), 1, 1, 2)]


def test_downloads_are_compared_with_largest_tied_version(ask):
    versions = [(10, 80), (10, 100), (10, 100), (20, None), (30, 50)]
    site_files = [("/x", at(second), size, None) for second, size in versions]
    downloads = [(9, 1), (10, 80), (11, 100), (12, 101), (20, 1), (30, 50)]
    lines = [line("a", second, "/x", size=size) for second, size in downloads]
    assert ask("incomplete_downloads", lines, site_files=site_files) == [
        ("/x", 4, 1, 20, 25)
    ]
    assert ask("repeat_downloads", lines, site_files=site_files) == [
        ("/x", 3, 1, 100, 33.333)
    ]


def test_file_with_only_failed_requests_is_unrequested(ask):
    site_files = [
        ("/idle", at(0), 5, media_type) for media_type in (None, "a/a", "b/b")
    ]
    site_files += [(path, at(0), 1, None) for path in ("/part", "/failed", "/gone")]
    lines = [
        line("", 0, "/part?x", 206),
        line("a", 0, "/failed", 500),
        line("a", 0, "/IDLE"),
    ]
    lines.append(line("a", 0, "/failed", "-"))
    actual = ask(
        "unrequested_files",
        lines,
        site_files=[*site_files, ("/gone", at(1), None, None)],
    )
    assert actual == [("/failed", at(0), 1, None, 2), ("/idle", at(0), 5, "b/b", 0)]


def test_asset_is_attributed_to_latest_page_view_within_10_seconds(ask):
    lines = [
        line("a", 5, "/x.CSS"),
        line("a", 5, "/first/"),
        line("a", 5, "/second/", size="-"),
    ]
    lines += [line("a", second, "/p.gif?v=2", 304, 7) for second in (4, 15, 15, 16)]
    lines += [
        line("b", 6, "/p.gif"),
        line("a", 6, "/p.svg"),
        line("a", 6, "/q.gif", 404),
    ]
    assert ask("page_load_weights", [*lines, line("c", 0, "/second/")]) == [
        ("/first/", 1, 100, 0, 0, 0, 100),
        ("/second/", 2, 100, 3, 2, 114, 107),
    ]
