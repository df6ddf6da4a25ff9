"""Check that the hit curve computed from reuse distances matches an LRU cache simulation."""

import random
from collections import OrderedDict

import pytest

from hitmill.content.caching import cache_hit_curve
from tests.made_up import line, make_log_df

CAPACITIES = (1, 40, 300, 10**6)


def simulate_cache_hits(requests, capacity):
    cache, hit_sizes = OrderedDict(), []
    for path, size in requests:
        if size <= capacity:
            if cache.pop((path, size), None) is not None:
                hit_sizes.append(size)
            cache[path, size] = size
            while sum(cache.values()) > capacity:
                cache.popitem(last=False)
    return len(hit_sizes), sum(hit_sizes)


@pytest.mark.parametrize("block_lines", [10**6, 37])
def test_cache_hit_curve_matches_lru_simulation(spark, countries, block_lines):
    rng = random.Random(3)
    files = [
        (f"/{rng.randrange(40)}", rng.choice([0, 1, 10, 20, 40, 41])) for _ in range(70)
    ]
    requests = rng.choices(files, [1 / rank for rank in range(1, 71)], k=900)
    lines = [
        line("a.de", i // 3, path, size=size) for i, (path, size) in enumerate(requests)
    ]
    lines += [
        line("a.de", 9, status=304),
        line("a.de", 9, size="-"),
        line("a.de", method="HEAD"),
    ]
    lines += [
        line("b.ca", 5, "/1", size=0),
        line("b.ca", 4, "/1?x", size=0),
        line("c.com"),
    ]
    actual = cache_hit_curve(
        make_log_df(spark, lines), countries, CAPACITIES, block_lines
    ).collect()
    total_bytes = sum(size for _, size in requests)
    assert sorted(row[:6] for row in actual) == [
        *[("Canada", capacity, 2, 0, 1, 0) for capacity in CAPACITIES],
        *[
            (
                "Germany",
                capacity,
                900,
                total_bytes,
                *simulate_cache_hits(requests, capacity),
            )
            for capacity in CAPACITIES
        ],
    ]
    assert min(actual)[6:] == (50, None)
