"""Shared cache sizing based on request reuse distances (Mattson et al., 1970).

An LRU cache still holds an object if the distinct objects requested since its last access fit in
the cache, so no sequential simulation is needed. The distinct bytes equal all bytes requested since
that access minus the repeated requests, and these sums can be computed for all requests in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.totals import tag_country
from hitmill.functions.numbers import percent, total
from hitmill.operators.countries import Countries
from hitmill.operators.dominance import compute_dominance_sums
from hitmill.operators.fields import timed_lines
from hitmill.operators.ranking import rank_all
from hitmill.operators.running import add_prefix_max
from hitmill.sources.scratch import materialize

CACHE_CAPACITIES_BYTES = (10**6, 10**7, 10**8, 10**9)
LINES_PER_BLOCK = 1_000_000


def cache_hit_curve(
    log: DataFrame,
    countries: Countries,
    capacities: Sequence[int] = CACHE_CAPACITIES_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Compute LRU request and byte hit rates per country and cache capacity in bytes.

    Only ``GET`` requests with status 200 are counted, and objects are keyed by path and size. The
    cache starts empty and never stores an object larger than its capacity. ``lines_per_block`` is
    the number of a country's requests processed by one task; the result is exact for any value.
    """
    requests = _with_previous_rank(log, countries, lines_per_block)
    capacity_by_col = {f"bytes_{capacity}": capacity for capacity in capacities}
    # Each request adds its size at its own rank and cancels the previous request for its object.
    points = requests.selectExpr(
        "country",
        "size",
        "rank AS x",
        "stack(2, rank, size, previous, -size) AS (y, weight)",
    ).filter("y IS NOT NULL")
    weight_cols = {
        name: F.expr(f"IF(size <= {capacity}, weight, 0)")
        for name, capacity in capacity_by_col.items()
    }
    distances = compute_dominance_sums(
        points.withColumns(weight_cols),
        ["country"],
        list(capacity_by_col),
        lines_per_block,
    )

    stack_args = ", ".join(
        f"{capacity}L, sum_{name}" for name, capacity in capacity_by_col.items()
    )
    hits = (
        distances.selectExpr(
            "*", f"stack({len(capacity_by_col)}, {stack_args}) AS (capacity, distance)"
        )
        .filter("size <= capacity AND distance <= capacity")
        .groupBy("country", "capacity")
        .agg(F.count("*").alias("hits"), total("size").alias("hit_size"))
    )
    capacity_literals = ", ".join(
        f"{capacity}L" for capacity in capacity_by_col.values()
    )
    return (
        requests.groupBy("country")
        .agg(F.count("*").alias("requests"), total("size").alias("total_size"))
        .selectExpr("*", f"explode(array({capacity_literals})) AS capacity")
        .join(hits, ["country", "capacity"], "left")
        .fillna(0)
        .withColumn("hit_pct", percent("hits", "requests"))
        .withColumn("size_pct", percent("hit_size", "total_size"))
    )


def _with_previous_rank(
    log: DataFrame, countries: Countries, lines_per_block: int
) -> DataFrame:
    """Rank each country's cacheable requests by time.

    Returns ``country, size, rank`` and the rank of the ``previous`` request for the same object.
    """
    requests = (
        timed_lines(
            tag_country(log, countries), "second", "method", "status", "path", "size"
        )
        .filter(
            "method = 'GET' AND status = 200 AND path IS NOT NULL AND size IS NOT NULL"
        )
        .select("country", "second", "line_id", "path", "size")
    )
    ranked = rank_all(
        materialize(requests, "fetches"), ["country"], ["second", "line_id"]
    )
    blocks = ranked.drop("second", "line_id").withColumn(
        "block", F.expr(f"rank DIV {lines_per_block}")
    )
    with_previous = add_prefix_max(
        blocks, ["country", "path", "size"], ["rank"], "rank"
    )
    return materialize(
        with_previous.selectExpr("country", "size", "rank", "before AS previous"),
        "reuses",
    )
