"""Edge-case tests for sessionization and navigation path analysis."""

from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.lines.parsing import cached_log
from hitmill.visits.cutting import host_visits
from tests.by_hand import day, make_page_views
from tests.comparison import assert_tables_equal
from tests.made_up import at, line, make_log_df

HOME = "/"
SHOP = "/shop/"
BASKET = "/shop/basket.html"
THANKS = "/shop/thanks.html"


def test_1800_second_gap_continues_visit_and_median_is_interpolated(ask):
    lines = [line("a.de", 0), line("a.de", 1800), line("a.de", 3601)]
    lines += [
        *make_page_views("b.de", "/x.gif", "/y.gif"),
        line("c.de", 0),
        line("c.de", 4, "/x.gif"),
    ]
    assert ask("visit_summary_per_country", lines) == [
        ("Germany", 4, 3, 451.25, 2.5, 1, 66.667)
    ]


def test_non_page_requests_keep_visit_open_between_page_views(ask):
    lines = [
        line("a", 0),
        line("a", 0),
        line("a", 1500, "/x.gif"),
        line("a", 3000, SHOP),
    ]
    actual = ask(
        "page_engagement", [*lines, line("a", 4801, SHOP), line("b", 0, "/x.gif")]
    )
    assert actual == [(HOME, 2, 1, 0, 0, 1500), (SHOP, 2, 1, 2, 1, None)]
    assert sum(row[2] for row in actual) == sum(row[3] for row in actual) == 2


def test_visit_end_is_inclusive_and_concurrency_can_peak_at_midnight(ask):
    intervals = {
        "a": (SECONDS_PER_DAY - 20, SECONDS_PER_DAY - 10),
        "b": (SECONDS_PER_DAY - 10, SECONDS_PER_DAY + 5),
        "c": (SECONDS_PER_DAY + 6, SECONDS_PER_DAY + 6),
    }
    lines = [
        line(host, second)
        for host, interval in intervals.items()
        for second in interval
    ]
    assert ask("peak_concurrent_visits", lines) == [
        (day(0), 2, 2, at(SECONDS_PER_DAY - 10)),
        (day(1), 2, 1, at(SECONDS_PER_DAY)),
    ]


def test_funnel_requires_steps_in_order_within_one_visit(ask):
    lines = make_page_views(
        "a.de", SHOP, HOME, "/other/", SHOP, THANKS, BASKET
    ) + make_page_views("b.de", SHOP, HOME)
    lines += make_page_views("c.de", HOME, SHOP, HOME, SHOP) + make_page_views(
        "c.de", BASKET, THANKS, start=1804
    )
    assert [row[1:] for row in ask("page_funnel", lines)] == [
        (1, HOME, 3, None),
        (2, SHOP, 2, 66.667),
        (3, BASKET, 1, 50),
        (4, THANKS, 0, 0),
    ]


def test_page_trails_count_overlapping_sequences_and_deduplicate_reloads(ask):
    lines = make_page_views("a", HOME, SHOP, SHOP, HOME, SHOP, HOME)
    lines += make_page_views("b", SHOP, BASKET, THANKS) + make_page_views(
        "c", SHOP, BASKET, THANKS
    )
    assert ask("top_page_trails", lines) == [
        (1, SHOP, BASKET, THANKS, 2, 2),
        (2, HOME, SHOP, HOME, 1, 2),
        (3, SHOP, HOME, SHOP, 1, 1),
    ]


def test_association_rules_require_min_support_and_confidence(ask):
    baskets = [("/a/", "/b/", "/c/")] * 5 + [("/a/",)] * 15 + [("/b/", "/b/")] * 16
    baskets += [("/x/", "/y/")] * 4 + [("/no.page",)]
    lines = [
        text
        for i, pages in enumerate(baskets)
        for text in make_page_views(f"h{i}", *pages)
    ]
    assert ask("page_association_rules", lines) == [
        (["/a/"], "/b/", 5, 0.25, 0.476),
        (["/a/"], "/c/", 5, 0.25, 2),
        (["/a/", "/b/"], "/c/", 5, 1, 8),
        (["/a/", "/c/"], "/b/", 5, 1, 1.905),
        (["/b/", "/c/"], "/a/", 5, 1, 2),
        (["/c/"], "/a/", 5, 1, 2),
        (["/c/"], "/b/", 5, 1, 1.905),
    ]


def test_pages_are_grouped_by_bidirectional_transitions_across_visits(ask):
    lines = make_page_views("a", "/c/", "/b/", "/a/", "/z/") + make_page_views(
        "b", "/a/", "/b/", "/c/"
    )
    assert ask("page_groups", lines) == [
        *[(page, "/a/", 3) for page in ("/a/", "/b/", "/c/")],
        ("/z/", "/z/", 1),
    ]


def test_goal_must_be_reached_within_ten_transitions(ask):
    pages = [f"/{i:02}/" for i in range(11)]
    actual = ask(
        "goal_reach_probability",
        make_page_views("a", *pages, THANKS) + make_page_views("b", pages[-1]),
    )
    assert actual == [
        (pages[0], 1, 0),
        *[(page, 1, 0.5) for page in pages[1:-1]],
        (pages[-1], 2, 0.5),
        (THANKS, 1, 1),
    ]


def test_cached_log_yields_same_visits_as_raw_log(spark):
    log_df = make_log_df(spark, [line("a", 0, size=3_000_000_000), line("a", 5, SHOP)])
    cached_df = cached_log(log_df)
    assert_tables_equal(host_visits(cached_df), host_visits(log_df))
    cached_df.unpersist()
