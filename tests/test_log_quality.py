"""Check that the log quality report keeps task sizes bounded as the input grows."""

import pytest

from hitmill.lines import quality
from hitmill.operators import running
from tests.costs import measured
from tests.made_up import at, line, make_log_df


def test_rows_per_task_stay_bounded_on_large_input(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 1000)
    log_df = make_log_df(spark, [line("a.de", second) for second in range(20_000)])
    with measured(spark) as metrics:
        report = quality.log_quality_report(log_df).collect()
    assert [row[:9] for row in report] == [("a.log", 20_000, 0, 0, 0, 0, 0, 0, 0)]
    assert 0 < metrics["rows_per_task"] <= 1100


@pytest.mark.parametrize("probed_share", [0.0, 1.0])
def test_counts_do_not_depend_on_hot_key_detection(spark, monkeypatch, probed_share):
    monkeypatch.setattr(quality, "_PROBED_SHARE", probed_share)
    log_df = make_log_df(
        spark, [""] * 300 + [line("a.de", 400), line("a.de"), line("a.de")]
    )
    [report_row] = quality.log_quality_report(log_df).toArrow().to_pylist()
    assert tuple(report_row.values()) == ("a.log", 303, *[300] * 6, 2, at(0), at(400))
