"""Tests that sessionization and visitor assignment keep shuffle volume low."""

from hitmill.operators.running import assign_range_blocks
from hitmill.visits.cutting import build_view_sequences
from hitmill.visits.untangling import BrowsingModel, assign_visitor_ids
from tests.costs import measured
from tests.made_up import line, make_log_df


def test_page_views_of_non_skewed_hosts_are_shuffled_once(spark):
    log_df = make_log_df(
        spark, [line(f"h{n // 500}", 60 * n, f"/{n % 7}.html") for n in range(2000)]
    )
    with measured(spark) as metrics:
        view_counts = (
            build_view_sequences(log_df)
            .whole.groupBy("host", "visit_number")
            .count()
            .collect()
        )
    assert sorted(view_counts) == [(f"h{host}", 1, 500) for host in range(4)]
    assert 2000 <= metrics["shuffled_rows"] < 2100


def test_assigning_embedded_resources_to_visitors_has_bounded_shuffle_volume(spark):
    lines_df = spark.range(5000).selectExpr(
        "id AS line_id",
        "'proxy' AS host",
        "id AS second",
        "'/a/b/c' AS path",
        "id % 50 = 0 AS is_view",
        "'/a/b/' AS topic",
        "'/a/' AS section",
    )
    transition_types = ("same_topic", "same_section", "from_root", "elsewhere")
    lifts_df = spark.range(1).selectExpr(
        "'/a/b/' AS topic", *[f"1D AS {name}" for name in transition_types]
    )
    blocks = assign_range_blocks(
        lines_df.selectExpr("*", "line_id + 1 AS rank"), ["second"], 9
    )
    with measured(spark) as metrics:
        rows = assign_visitor_ids(
            blocks, lifts_df, BrowsingModel(0.9, 50.0, 2.0, 1800), attempts=4
        ).collect()
    assert sorted((row.line_id, row.visitor_id) for row in rows) == [
        (n, 0) for n in range(5000)
    ]
    assert 5000 <= metrics["shuffled_rows"] < 3 * 5000
