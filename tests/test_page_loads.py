"""Test single-shuffle attribution of assets to page views across time blocks, on synthetic logs."""

from hitmill.content.links import SLOTS_PER_BLOCK, page_load_weights
from tests.costs import measured
from tests.made_up import line, make_log_df, table


def weights(log_df):
    return sorted(row[:-1] for row in page_load_weights(log_df).collect())


def test_views_and_assets_are_shuffled_once(spark):
    lines = [
        line(f"h{n % 4}", 7 * n, path) for n in range(1000) for path in ("/", "/p.gif")
    ]
    with measured(spark) as metrics:
        assert weights(make_log_df(spark, lines)) == [
            ("/", 1000, 100_000, 1000, 1, 100_000)
        ]
    assert 2000 <= metrics["shuffled_rows"] < 2500


def test_page_load_spanning_block_boundary_is_counted_once(spark):
    boundary = 10 * SLOTS_PER_BLOCK
    starts = range(boundary - 12, boundary + 2)
    lines = [line(f"h{start}", start, f"/{start}/") for start in starts]
    for delay in (-1, 0, 1, 10, 11):
        lines += [
            line(f"h{start}", start + delay, f"/{delay}.gif", size=1)
            for start in starts
        ]
    assert weights(make_log_df(spark, lines)) == sorted(
        (f"/{n}/", 1, 100, 3, 3, 3) for n in starts
    )


def test_handles_null_duplicate_and_malformed_rows(spark):
    rows = [
        (2, line("a", 0, "/new/", size="-")),
        (3, line("a", 1, "/p.gif", size=7)),
    ] * 2
    rows += [(1, line("a", 0, "/old/")), (None, line("a", 0, "/unnumbered/"))]
    rows += [(None, line("a", 2, "/q.gif", size="-"))]
    rows += [(None, line("a", 5, "/unnumbered/")), (4, line("a", 6, "/p.gif"))]
    rows += [
        (5, None),
        (6, ""),
        (7, line("", 0, "/new/")),
        (8, line("a", 1, "/p.gif")[:30]),
    ]
    log_df = spark.createDataFrame(
        table("access_log", [(line_id, None, value) for line_id, value in rows])
    )
    assert weights(log_df) == [
        ("/new/", 2, 0, 3, 2, 14),
        ("/old/", 1, 100, 0, 0, 0),
        ("/unnumbered/", 2, 200, 0, 0, 0),
    ]
    assert weights(log_df.limit(0)) == []
