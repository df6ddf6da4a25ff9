"""Check the error bounds of sketches and samples on logs large enough to exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import sqrt

import pytest

from hitmill import TableStore
from hitmill.estimates import audiences, distributions
from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.hosts import similarity
from hitmill.hosts.panel import host_panel_sample
from hitmill.hosts.similarity import find_candidate_pairs, similar_hosts
from hitmill.sources.tables import access_log
from tests.made_up import START, line, make_log_df, write_tables


def _generate_requests():
    rng = random.Random(11)
    for _ in range(150_000):
        rank = (
            int(rng.paretovariate(0.7)) if rng.random() < 0.5 else -rng.randrange(10**5)
        )
        section = rng.choice(["news", "news", "shop", "News"]) if rank != 1 else "solo"
        yield f"h{rank}.de", rng.randrange(1, 10), section, int(
            rng.lognormvariate(8, 2)
        )


REQUESTS = list(_generate_requests())


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    lines = [
        line(host, day * SECONDS_PER_DAY, f"/{section}/", size=size)
        for host, day, section, size in REQUESTS
    ]
    lines += [line("first.com", 0, "/top.html"), line("first.com", 0, "//odd/"), ""]
    rows = [(line_id, "a.log", text) for line_id, text in enumerate(lines)]
    data_dir = write_tables(tmp_path_factory.mktemp("sketched"), access_log=rows)
    return access_log(spark, data_dir).repartition(5, "line_id")


def test_unique_hosts_from_overlapping_runs(spark, log, countries, tmp_path):
    store = TableStore(spark, tmp_path)
    for predicate in ("line_id < 100000", "line_id >= 50000"):
        audiences.store_host_sketches(log.filter(predicate), countries, store)
    exact_hosts = defaultdict(set)
    for host, day, *_ in REQUESTS:
        for period, start in (("day", day), ("week", day - day % 7), ("all", 0)):
            exact_hosts["Germany", period, START.date() + timedelta(start)].add(host)
    actual = {
        row[:3]: row.hosts_estimate
        for row in audiences.approx_unique_hosts(store).collect()
    }
    assert actual == pytest.approx(
        {key: len(hosts) for key, hosts in exact_hosts.items()}, rel=0.05
    )


def test_section_overlap(log):
    section_hosts = defaultdict(set)
    for host, _, section, _ in REQUESTS:
        section_hosts[section].add(host)
    actual = sorted(audiences.approx_section_overlap(log).collect())
    assert [row[:2] for row in actual] == list(combinations(sorted(section_hosts), 2))
    for a, b, union_size, overlap_size in actual:
        tolerance = max(0.05 * len(section_hosts[a] | section_hosts[b]), 2)
        assert abs(union_size - len(section_hosts[a] | section_hosts[b])) <= tolerance
        assert (
            abs(overlap_size - len(section_hosts[a] & section_hosts[b])) <= tolerance
            and 0 <= overlap_size <= union_size
        )


def test_heavy_hosts(log, countries):
    exact_counts = Counter(request[0] for request in REQUESTS)
    total = len(REQUESTS)
    actual = distributions.approx_heavy_hosts(log, countries).collect()
    assert {row.host for row in actual} >= {
        host for host in exact_counts if exact_counts[host] >= total / 100
    }
    for _, host, estimate, country_requests in actual:
        assert exact_counts[host] >= total / 200 >= abs(estimate - exact_counts[host])
        assert country_requests == total


def test_reply_size_quantiles(log, countries):
    actual = distributions.approx_reply_size_quantiles(log, countries).collect()
    assert len(actual) == 2 * 3
    for _, week_start, percentile, replies, estimate in actual:
        week = (week_start - START.date()).days // 7
        sizes = sorted(size for _, day, _, size in REQUESTS if day // 7 == week)
        assert replies == len(sizes) and estimate in sizes
        assert bisect_right(sizes, estimate) >= (percentile / 100 - 0.005) * replies
        assert bisect_left(sizes, estimate) <= (percentile / 100 + 0.005) * replies


def test_panel_samples_by_host_name_and_keeps_all_host_rows(log):
    line_counts = Counter(
        [*(request[0] for request in REQUESTS), "first.com", "first.com"]
    )
    panel_counts = Counter(row.host for row in host_panel_sample(log).collect())
    assert all(count == line_counts[host] for host, count in panel_counts.items())
    assert abs(len(panel_counts) - len(line_counts) / 10) <= 1 + 1.2 * sqrt(
        len(line_counts)
    )
    subset_hosts = {
        row.host for row in host_panel_sample(log.filter("line_id < 5000")).collect()
    }
    assert subset_hosts == set(panel_counts) & {
        request[0] for request in REQUESTS[:5000]
    }


@pytest.mark.parametrize("crowded", [similarity.CROWDED_BUCKET, 3, 1])
def test_similar_hosts_against_brute_force_jaccard(spark, monkeypatch, crowded):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded)
    rng = random.Random(4)
    page_sets = {
        "few a": set(range(9)),
        "few b": set(range(9)),
        "all": set(range(3000)),
    }
    for cluster in range(25):
        base_pages = rng.sample(range(3000), rng.choice([10, 12, 20, 60]))
        for member in range(6):
            shared_pages = base_pages[rng.choice([0, 0, 1, 3]) :]
            page_sets[f"h{cluster}-{member}"] = {
                0,
                *shared_pages,
                *rng.sample(range(3000), member // 2),
            }
    lines = [
        line(host, 0, f"/{page}.html")
        for host, pages in page_sets.items()
        for page in pages
    ]
    expected_pairs = {
        (
            a,
            b,
            len(page_sets[a] & page_sets[b]),
            len(page_sets[a] & page_sets[b]) / len(page_sets[a] | page_sets[b]),
        )
        for a, b in combinations(
            sorted(host for host in page_sets if len(page_sets[host]) >= 10), 2
        )
        if 10 * len(page_sets[a] & page_sets[b]) >= 7 * len(page_sets[a] | page_sets[b])
    }
    actual = similar_hosts(make_log_df(spark, lines + lines[::5])).collect()
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected_pairs)
    assert (
        {pair for pair in expected_pairs if pair[3] == 1}
        < set(actual)
        <= expected_pairs
    )


def test_candidate_pairs_exclude_hosts_sharing_only_popular_pages(spark):
    popular_pages = [f"/popular{i}.html" for i in range(8)]
    page_sets = {
        f"h{host}": [*popular_pages, f"/{host}a.html", f"/{host}b.html"]
        for host in range(3000)
    }
    page_sets["twin"] = [*page_sets["h0"], "/more.html"]
    rows = [
        (host, len(pages), page) for host, pages in page_sets.items() for page in pages
    ]
    set_pages_df = spark.createDataFrame(
        rows, "page_set STRING, pages BIGINT, page STRING"
    )
    assert find_candidate_pairs(set_pages_df, 29, 0.7).collect() == [("h0", "twin", 21)]


@pytest.mark.parametrize("size", [20, 1500])
def test_candidate_pairs_exclude_random_bucket_collisions(spark, size):
    rng = random.Random(8)
    page_sets = {f"h{host}": rng.sample(range(3 * size), size) for host in range(30)}
    page_sets["twin"] = [*page_sets["h0"], *range(-(3 * size // 7), 0)]
    rows = [
        (host, len(pages), f"/{page}.html")
        for host, pages in page_sets.items()
        for page in pages
    ]
    set_pages_df = spark.createDataFrame(
        rows, "page_set STRING, pages BIGINT, page STRING"
    )
    assert find_candidate_pairs(set_pages_df, 29, 0.7).collect() == [
        ("h0", "twin", 17 * size // 7)
    ]
