"""Boundary tests for the audience metrics, with hand-computed expected values."""

from hitmill.functions.clock import SECONDS_PER_DAY
from tests.by_hand import make_daily_lines, day
from tests.made_up import line


def test_host_leaves_weekly_and_monthly_active_counts_after_7_and_28_days(ask):
    lines = [
        *make_daily_lines("a.de", 0, 0),
        *make_daily_lines("b.de", 1, 3),
        *make_daily_lines("other.com", 28),
    ]
    counts_by_date = {row[1]: row[2:] for row in ask("daily_active_hosts", lines)}
    assert list(counts_by_date) == [day(offset) for offset in range(29)]
    assert [counts_by_date[day(offset)] for offset in (0, 1, 3, 6, 7, 10, 27, 28)] == [
        (1, 1, 1, 1),
        (1, 1, 2, 2),
        (1, 0, 2, 2),
        (0, 0, 2, 2),
        (0, 0, 1, 2),
        (0, 0, 0, 2),
        (0, 0, 0, 2),
        (0, 0, 0, 1),
    ]
    assert all(
        new <= daily <= weekly <= monthly
        for daily, new, weekly, monthly in counts_by_date.values()
    )


def test_weekly_flows_reconcile_and_weeks_end_on_sunday(ask):
    lines = [
        *make_daily_lines("kept.de", 6, 7),
        *make_daily_lines("back.de", 0, 14),
        *make_daily_lines("new.de", 20),
    ]
    actual = [
        row[1:]
        for row in ask(
            "weekly_host_flows", [*lines, *make_daily_lines("other.com", 21)]
        )
    ]
    assert actual == [
        (day(0), 2, 2, 0, 0, 0),
        (day(7), 1, 0, 1, 0, 1),
        (day(14), 2, 1, 0, 1, 1),
        (day(21), 0, 0, 0, 0, 2),
    ]
    for previous_week, (_, active, new, retained, reactivated, churned) in zip(
        actual, actual[1:]
    ):
        assert (new + retained + reactivated, retained + churned) == (
            active,
            previous_week[1],
        )


def test_cohort_counts_hosts_returning_after_an_inactive_week(ask):
    lines = [
        *make_daily_lines("a.de", 6, 14),
        *make_daily_lines("b.de", 0),
        *make_daily_lines("c.de", 7, 8),
    ]
    assert [row[1:] for row in ask("weekly_retention_cohorts", lines)] == [
        (day(0), 0, 2, 2, 100),
        (day(0), 1, 2, 0, 0),
        (day(0), 2, 2, 1, 50),
        (day(7), 0, 1, 1, 100),
        (day(7), 1, 1, 0, 0),
    ]


def test_lapsed_hosts_require_3_active_days_and_14_inactive_days(ask):
    lines = [
        *make_daily_lines("b.de", 0, 1, 2),
        *make_daily_lines("a.de", 0, 2, 6),
        *make_daily_lines("c.de", 0, 0, 1, 2),
    ]
    lines += [
        *make_daily_lines("recent.de", 0, 1, 7),
        *make_daily_lines("rare.de", 0, 0, 1),
        *make_daily_lines("", 20),
    ]
    assert [row[1:] for row in ask("lapsed_hosts", lines)] == [
        ("a.de", 2, 3, 3, day(6), 14),
        ("b.de", 3, 3, 3, day(2), 18),
        ("c.de", 1, 4, 3, day(2), 18),
    ]


def test_streaks_span_leap_day_and_break_ties_by_earliest_start(ask):
    lines = [
        *make_daily_lines("a", 0, 9, 10, 10, 11, 13, 14, 15),
        *make_daily_lines("b", 4),
    ]
    assert ask("host_streaks", lines) == [
        ("a", 7, 3, 3, day(9), 8),
        ("b", 1, 1, 1, day(4), 0),
    ]


def test_return_curve_keeps_censored_hosts_at_risk_on_their_last_day(ask):
    lines = [
        *make_daily_lines("a.de", 0, 2, 3),
        *make_daily_lines("b.de", 3),
        *make_daily_lines("c.de", 0, 5),
    ]
    assert [
        row[1:]
        for row in ask("return_time_curve", [*lines, *make_daily_lines("d.de", 5, 5)])
    ] == [
        (0, 4, 0, 1, 1),
        (2, 3, 1, 1, 0.667),
        (5, 1, 1, 0, 0),
    ]


def test_return_window_includes_day_7_and_excludes_day_8(ask):
    lines = [
        line("a.de", 0, status=500),
        line("b.de", 0, status=599),
        line("c.de", 0, status=600),
    ]
    lines += [
        line("a.de", 7 * SECONDS_PER_DAY),
        line("b.de", 8 * SECONDS_PER_DAY),
        *make_daily_lines("d.de", 1, 1, 1, 1),
    ]
    assert [
        row[1:]
        for row in ask("return_after_errors", [*lines, *make_daily_lines("late.de", 2)])
    ] == [
        (1, False, 1, 0, 0),
        (1, True, 2, 1, 50),
        (4, False, 1, 0, 0),
    ]
