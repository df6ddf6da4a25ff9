"""Check the physical plan properties that determine whether a query scales."""

import re

import pytest

from hitmill import with_fields
from hitmill.catalogue import get_named_queries
from hitmill.sources.tables import access_log

QUERIES = get_named_queries()

# Queries that use the log in multiple plan branches or join it to a small table.
BRANCHING_QUERIES = [
    "country_host_ranking",
    "host_share_breakdown",
    "busiest_host_heatmap",
    "top_networks_per_country",
    "numeric_host_countries",
    "daily_country_traffic",
    "weekly_top_host_moves",
    "log_gaps",
    "error_episodes",
    "hourly_traffic_anomalies",
    "daily_active_hosts",
    "weekly_host_flows",
    "weekly_retention_cohorts",
    "return_time_curve",
    "top_pages_per_country",
    "directory_bandwidth",
    "reply_size_percentiles",
    "missing_paths",
    "incomplete_downloads",
    "visit_summary_per_country",
    "approx_section_overlap",
]


@pytest.fixture
def executed_plan(spark, small_tables, settings, capsys):
    """Return a function that runs a query and returns its final plan, excluding subquery plans."""
    settings("spark.sql.maxMetadataStringLength", 1000)

    def get_final_plan(name):
        result_df = QUERIES[name](spark, small_tables)
        result_df.collect()
        result_df.explain()
        lines, skip_indent = [], None
        for line in capsys.readouterr().out.splitlines():
            indent = len(line) - len(line.lstrip(" :+-"))
            if skip_indent is None or indent <= skip_indent:
                skip_indent = (
                    indent if re.search(r"- (Subquery|== Initial)", line) else None
                )
                if "== Initial Plan" in line:
                    break
                lines.append(line)
        return "\n".join(lines)

    return get_final_plan


@pytest.mark.parametrize("name", BRANCHING_QUERIES)
def test_log_is_scanned_once_and_joins_are_equi_joins(executed_plan, name):
    plan = executed_plan(name)
    scans = re.findall(r"FileScan .*access_log.*ReadSchema: (\S+)", plan)
    assert scans in (["struct<value:string>"], []) and (
        scans or "ReusedExchange" in plan
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "fields",
    [
        "host ts_text request status bytes size day hour log_date second method path page",
        "second status bytes day",
    ],
)
def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, capsys, fields
):
    with_fields(access_log(spark, small_tables), *fields.split()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_top_hosts_limit_is_applied_before_shuffle(executed_plan):
    assert re.search(
        r"WindowGroupLimit .* 9, Partial", executed_plan("host_share_breakdown")
    )


@pytest.mark.parametrize(
    "name", ["parse_log", "filter_by_suffix", "tag_country", "preview"]
)
def test_row_level_queries_do_not_shuffle(executed_plan, name):
    assert "ShuffleQueryStage" not in executed_plan(name)


@pytest.mark.parametrize(
    ("name", "test"),
    [("filter_by_host", "StartsWith"), ("filter_by_suffix", "Contains")],
)
def test_host_filters_are_pushed_down_to_scan(executed_plan, name, test):
    assert re.search(rf"PushedFilters: \[.*String{test}\(value", executed_plan(name))


def test_country_totals_do_not_shuffle_by_host(executed_plan):
    assert "hashpartitioning(host" not in executed_plan("requests_per_country")
