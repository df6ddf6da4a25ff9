"""Hand-computed edge cases for the host, domain and IP address queries."""

from hitmill.functions.clock import SECONDS_PER_DAY
from tests.by_hand import make_page_views
from tests.made_up import at, line


def test_top_level_domain_ignores_case_and_one_trailing_dot(ask):
    hosts = [
        "a.de",
        "a.de",
        "A.DE",
        "a.de.",
        "a.de..",
        "plain",
        "1.2.3",
        "10.0.0.1.",
        "",
    ]
    assert ask("top_level_domain_league", map(line, hosts)) == [
        ("(numeric)", 2, 2, 2, 0, 25),
        ("(other)", 3, 2, 2, 0, 25),
        (".de", 1, 4, 3, 2, 50),
    ]


def test_network_is_suffix_after_first_dot_and_ties_break_by_name(ask):
    hosts = ["b.net.de", "a.net.de", "z.Net.de", "z.Net.de", "net.de"]
    assert [row[1:] for row in ask("top_networks_per_country", map(line, hosts))] == [
        (1, "Net.de", 2, 1, 40, "z.Net.de"),
        (2, "net.de", 2, 2, 40, "a.net.de"),
        (3, "de", 1, 1, 20, "net.de"),
    ]


def test_host_concentration_thresholds_are_inclusive(ask):
    skewed_lines = [line(f"{letter}.de") for letter in "aaaaabbccd"]
    assert ask("host_concentration", skewed_lines) == [("Germany", 4, 10, 1, 1, 3, 0.3)]
    uniform_lines = [line(f"{letter}.de") for letter in "abc"]
    assert ask("host_concentration", uniform_lines) == [("Germany", 3, 3, 3, 2, 3, 0)]


def test_ip_lookup_prefers_narrowest_block_and_ignores_reversed_ranges(ask):
    blocks = [(1, 0, 255, "Wide"), (3, 10, 20, "Later"), (2, 10, 20, "Narrow")]
    blocks += [(4, 30, 30, None), (5, 41, 39, "Reversed")]
    hosts = [
        "0.0.0.010",
        "0.0.0.20",
        "0.0.0.20",
        "0.0.0.30",
        "0.0.0.40",
        "0.0.1.0",
        "0.0.0.256",
    ]
    assert ask("numeric_host_countries", map(line, hosts), address_blocks=blocks) == [
        ("0.0.0.010", 1, 2, "Narrow"),
        ("0.0.0.20", 2, 2, "Narrow"),
        ("0.0.0.30", 1, 4, None),
        ("0.0.0.40", 1, 1, "Wide"),
        ("0.0.1.0", 1, None, None),
    ]


def test_host_profile_counts_lines_with_invalid_timestamps_but_omits_their_times(ask):
    lines = [
        *make_page_views("a", "/b/", "/a/"),
        *[line("a", SECONDS_PER_DAY, "/c/", status, "-") for status in (400, 599, 600)],
    ]
    assert ask("host_profiles", [*lines, 'b - - [soon] "GET / HTTP/1.1" 200 5']) == [
        ("a", 5, 2, 200, 3, 2, at(0), at(SECONDS_PER_DAY), "/a/"),
        ("b", 1, 0, 5, 1, 0, None, None, None),
    ]


def test_peak_rate_window_spans_midnight_and_excludes_upper_bound(ask):
    seconds = [
        SECONDS_PER_DAY - 30,
        SECONDS_PER_DAY - 30,
        SECONDS_PER_DAY + 29,
        SECONDS_PER_DAY + 30,
        2 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY + 1,
        2 * SECONDS_PER_DAY + 2,
    ]
    lines = [line("a", second) for second in seconds]
    assert ask("host_peak_rates", lines) == [("a", 7, 3, at(SECONDS_PER_DAY - 30))]
