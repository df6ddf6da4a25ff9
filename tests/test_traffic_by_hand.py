"""Edge-case tests for traffic time series and the log and feed data quality reports."""

from hitmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tests.by_hand import make_daily_lines, day
from tests.made_up import COUNTRIES, at, line


def test_daily_traffic_groups_by_logged_local_date(ask):
    lines = [
        *make_daily_lines("a.de", 0, 0, 7, 8),
        line("b.de", 7 * SECONDS_PER_DAY - 60, size="-", offset_minutes=60),
    ]
    actual = [
        row[1:]
        for row in ask("daily_country_traffic", [*lines, *make_daily_lines("b.de", 7)])
    ]
    assert len(actual) == 9 and actual[:2] + actual[7:] == [
        (day(0), 2, 1, 200, 2, None),
        (day(1), 0, 0, 0, 1, None),
        (day(7), 3, 2, 200, 0.429, 50),
        (day(8), 1, 1, 100, 0.571, None),
    ]


def test_local_heatmap_is_independent_of_logged_utc_offset(ask):
    lines = [
        line("a.ca", 0),
        line("b.on.ca", 0, offset_minutes=330),
        line("a.ca", 210 * 60),
    ]
    actual = ask("local_week_heatmap", lines, countries=COUNTRIES[:3])
    assert len(actual) == 2 * 168 and {
        row[5] for row in actual if row[0] == "Germany"
    } == {None}
    assert [row for row in actual if row[3]] == [
        ("Canada", 1, 0, 1, 1, 33.333),
        ("Canada", 7, 20, 2, 2, 66.667),
    ]


def test_cube_counts_distinct_hosts_per_subtotal(ask):
    lines = [
        line("a.de", 0),
        line("a.de", 11 * SECONDS_PER_DAY, method="get", status=600, size="-"),
    ]
    actual = {row[1:4]: row[4:] for row in ask("traffic_cube", lines)}
    assert len(actual) == 15 and actual["all", "all", "all"] == (2, 1, 100)
    assert actual["2024-02", "GET", "2xx"] == actual["all", "GET", "all"] == (1, 1, 100)
    assert actual["2024-03", "other", "other"] == (1, 1, 0)


def test_previous_rank_may_be_outside_top_ten_but_must_be_from_preceding_week(ask):
    lines = [line(f"{letter}.de") for letter in "abcdefghijk"]
    lines += [
        *make_daily_lines("k.de", 7, 8),
        *make_daily_lines("new.de", 13),
        *make_daily_lines("a.de", 14),
    ]
    actual = [row[1:] for row in ask("weekly_top_host_moves", lines)]
    assert actual[8:] == [
        (day(0), 9, "i.de", 1, None, 0),
        (day(7), 1, "k.de", 2, 11, 1),
        (day(7), 2, "new.de", 1, None, 0),
        (day(14), 1, "a.de", 1, None, 0),
    ]


def test_log_gap_must_exceed_600_seconds_regardless_of_utc_offset(ask):
    lines = [
        line("", 1201),
        line("a", 600, offset_minutes=120),
        line("a", 0),
        line("a", 0),
    ]
    assert ask("log_gaps", lines) == [(at(600), at(1201), 601)]


def test_error_episode_ends_at_empty_window_and_includes_20_percent_error_rate(ask):
    def make_window_lines(window_index, num_errors, num_other):
        error_lines = [
            line(f"h{n}", 600 * window_index + 599, status=500)
            for n in range(num_errors)
        ]
        return error_lines + [line("ok", 600 * window_index, status="-")] * num_other

    window_specs = [(0, 3, 12), (1, 4, 0), (3, 3, 0), (4, 3, 13), (5, 2, 0)]
    lines = [text for spec in window_specs for text in make_window_lines(*spec)]
    assert ask("error_episodes", [*lines, line("", 1800, status=599)]) == [
        (at(0), at(1200), 19, 7, 4),
        (at(1800), at(2400), 4, 4, 3),
    ]


def test_anomalies_use_interpolated_median_and_exclusive_thresholds(ask):
    counts_by_hour = {
        0: [1, 2, 5, 14],
        1: [4, 4, 0, 9],
        2: [3, 3, 3, 0],
        3: [4, 4, 4, 0],
        4: [0, 0, 0, 5],
    }
    lines = [
        line("a.de", day_index * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR)
        for hour, daily_counts in counts_by_hour.items()
        for day_index, num_requests in enumerate(daily_counts)
        for _ in range(num_requests)
    ]
    actual = ask("hourly_traffic_anomalies", lines)
    assert len(actual) == 77 and [row[2:] for row in actual[72:]] == [
        (14, 3.5, 2, 5.25, "spike"),
        (9, 4, 2, 2.5, "normal"),
        (0, 3, 0, -3, "normal"),
        (0, 4, 0, -4, "drop"),
        (5, 0, 0, 5, "normal"),
    ]


def test_line_is_late_when_over_300_seconds_out_of_order_within_its_file(ask):
    lines = [
        line("a", 1000),
        line("a", 700),
        line("a", 699),
        line("a", 699),
        "",
        "a - - cut",
    ]
    log_rows = [(line_id, "a.log", text) for line_id, text in enumerate(lines)]
    log_rows += [(6, "b.log", line("a", 0, size="-")), (7, "c.log", "")]
    assert ask("log_quality_report", access_log=log_rows) == [
        ("a.log", 6, 1, 1, 2, 2, 2, 1, 2, at(699), at(1000)),
        ("b.log", 1, 0, 0, 0, 0, 1, 0, 0, at(0), at(0)),
        ("c.log", 1, 1, 1, 1, 1, 1, 0, 0, None, None),
    ]


def test_delivery_received_before_event_time_is_excluded_from_lag(ask):
    deliveries = [
        (1, 5, line("a", 9)),
        (1, 19, line("a", 9)),
        (2, 30, "cut"),
        (3, SECONDS_PER_DAY, None),
    ]
    feed_rows = [
        (line_id, at(second), None, text) for line_id, second, text in deliveries
    ]
    assert ask("feed_quality_report", log_feed=feed_rows) == [
        (day(0), 3, 2, 0, 0, 10, 10),
        (day(1), 1, 1, 1, None, None, None),
    ]
