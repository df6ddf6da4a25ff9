"""Compare the shared operators with brute-force results on skewed data with one hot key."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hitmill import Countries
from hitmill.operators.deliveries import get_latest_deliveries
from hitmill.operators.pairs import generate_pairs_within_groups
from hitmill.operators.quantiles import add_cumulative_counts, median, percentile
from hitmill.operators.ranges import min_over_containing_ranges, range_join
from hitmill.operators.ranking import rank_all, top_k_per_group
from hitmill.operators.running import (
    add_prefix_max,
    assign_quantile_blocks,
    assign_range_blocks,
)
from hitmill.operators.sequences import PartitionedSequences
from tests.comparison import assert_tables_equal
from tests.made_up import at, table

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 6 + ["a", "b"]),
        row_id,
        _rng.choice([0, 1, 1, 7, row_id**3]),
    )
    for row_id in range(600)
] + [("alone", 2**62, 5)]
RANGES = [
    (
        _rng.choice(["hot", "a"]),
        range_id,
        low,
        low + _rng.choice([-1, 0, 15, 16, 255, 10**9]),
    )
    for range_id, low in enumerate(_rng.choices(range(-300, 600), k=80))
]
RANGE_SCHEMA = "key STRING, number INT, low BIGINT, high BIGINT"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "key STRING, id BIGINT, value BIGINT")


def get_group_rows(key):
    return [row for row in ROWS if row[0] == key]


def expected_rank(key, row_id, value):
    return 1 + sum(
        (-other_value, other_id) < (-value, row_id)
        for _, other_id, other_value in get_group_rows(key)
    )


def test_rank_all(rows):
    ranked_df = rank_all(rows, ["key"], [F.desc("value"), "id"])
    assert sorted(ranked_df.collect()) == sorted(
        (*row, expected_rank(*row)) for row in ROWS
    )


@pytest.mark.parametrize("group_limit", [1000, 2])
def test_top_k_per_group_below_and_above_window_group_limit(
    rows, settings, group_limit
):
    settings("spark.sql.optimizer.windowGroupLimitThreshold", group_limit)
    top_df = top_k_per_group(rows, ["key"], [F.desc("value"), "id"], 4)
    assert sorted(top_df.collect()) == sorted(
        (*r, expected_rank(*r)) for r in ROWS if expected_rank(*r) <= 4
    )
    with pytest.raises(ValueError, match="at least 1"):
        top_k_per_group(rows, ["key"], ["id"], 0)


def test_blocks_are_balanced_despite_hot_key_and_outlier_id(rows):
    for blocks_df in (
        assign_range_blocks(rows, ["key", "id"], 16),
        assign_quantile_blocks(rows, "id"),
    ):
        assert (
            max(Counter(row.block for row in blocks_df.collect()).values())
            < len(ROWS) / 10
        )


def test_add_prefix_max(rows):
    for row in add_prefix_max(
        assign_quantile_blocks(rows, "id"), ["key"], ["id"], "value"
    ).collect():
        preceding_values = [
            value for _, row_id, value in get_group_rows(row.key) if row_id < row.id
        ]
        assert row.before == max(preceding_values, default=None)


def test_exact_percentiles(rows):
    cumulative_df = add_cumulative_counts(
        rows.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    result = (
        cumulative_df.groupBy("key")
        .agg(percentile("value", 90), median("value"))
        .collect()
    )
    assert len(result) == 4
    for key, p90, p50 in result:
        values = sorted(row[2] for row in get_group_rows(key))
        assert p90 == values[-(-90 * len(values) // 100) - 1]
        assert p50 == statistics.median(values)


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_sliding_window_over_blocks_matches_unsplit_groups(rows, block_rows):
    def add_lag_and_lead(df, window):
        return df.withColumn(
            "near", F.array(*[F.lag("id", n).over(window) for n in (2, -2)])
        )

    unsplit = PartitionedSequences(("key",), ("id",), rows)
    split = unsplit.split_where("key IN ('hot', 'alone')", 450, block_rows)
    assert_tables_equal(
        split.slide(add_lag_and_lead, 2), unsplit.slide(add_lag_and_lead, 2)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_each_pair_is_generated_once_when_groups_are_split(rows, keys):
    pairs_df = generate_pairs_within_groups(
        rows.filter("id < 60"), keys, "id", strip_size=7
    ).select("a.id", "b.id")
    expected = [
        (a[1], b[1]) for a, b in combinations(ROWS[:60], 2) if a[0] == b[0] or not keys
    ]
    assert sorted(pairs_df.collect()) == expected


def test_leads_predicate_filters_left_side_of_pairs(rows):
    pairs_df = generate_pairs_within_groups(
        rows.filter("id < 60"), ["key"], "id", strip_size=3, leads="id % 7 = 0"
    )
    expected = [(a[1], b[1]) for a, b in combinations(ROWS[:60], 2) if a[0] == b[0]]
    assert sorted(pairs_df.select("a.id", "b.id").collect()) == [
        p for p in expected if p[0] % 7 == 0
    ]


def test_range_join(spark, rows):
    joined_df = range_join(
        rows, "id", spark.createDataFrame(RANGES, RANGE_SCHEMA), ["key"]
    )
    assert sorted(joined_df.select("id", "number").collect()) == [
        (point, range_id)
        for key, point, _ in ROWS
        for range_key, range_id, low, high in RANGES
        if low <= point <= high and key == range_key
    ]


def test_min_over_containing_ranges(spark):
    ranges = [row for row in RANGES if row[3] < 1000 or row[2] > 500]
    ranges_df = spark.createDataFrame(ranges, RANGE_SCHEMA)
    result_df = min_over_containing_ranges(
        spark.range(512), "id", ranges_df, "number", point_bits=9
    )
    assert dict(result_df.collect()) == {
        point: min(
            (n for _, n, low, high in ranges if low <= point <= high), default=None
        )
        for point in range(512)
    }


@pytest.mark.parametrize("max_broadcast", [100, 1])
@pytest.mark.parametrize(
    "suffixes", [[".ca", ".on.ca", ".ca", ".рф", ".%_"], ["", "a", ".ca"], []]
)
def test_host_is_tagged_with_every_country_matching_its_suffix(
    spark, suffixes, max_broadcast
):
    hosts = [
        "x.on.ca",
        "x.ca",
        "x.CA",
        "xca",
        "ca",
        ".ca",
        "x.ca.",
        "дом.рф",
        "x.%_",
        "x.ab",
        "",
    ]
    suffixes_df = spark.createDataFrame(
        list(enumerate(suffixes)), "country INT, suffix STRING"
    )
    hosts_df = spark.createDataFrame([(host,) for host in hosts], "host STRING")
    countries = Countries(suffixes_df, max_broadcast)
    tagged = sorted(countries.tag(hosts_df).collect())
    assert tagged == sorted(countries.tag(countries.blank_others(hosts_df)).collect())
    assert tagged == sorted(
        (host, country_id)
        for host in hosts
        for country_id, suffix in enumerate(suffixes)
        if host and host.endswith(suffix)
    )


def test_deduplication_keeps_latest_non_null_delivery(spark):
    deliveries = [
        *[(1, at(0), "z", "old"), (1, at(1), None, "new"), (1, at(2), "a", None)],
        *[
            (2, at(0), "z", "cut"),
            (2, at(0), None, "cut off"),
            (2, at(0), "a", "cut off"),
        ],
        (3, at(0), "a", None),
    ]
    latest_df = get_latest_deliveries(
        spark.createDataFrame(table("log_feed", deliveries))
    )
    assert sorted(latest_df.drop("received_at").collect()) == [
        (1, None, "new"),
        (2, "a", "cut off"),
    ]
