"""Tests for dominance sums when a strip is passed to Python in many small Arrow batches."""

import random

import pytest

from hitmill.operators import dominance

BATCH_ROWS = 7


@pytest.mark.parametrize("strip", [1000, 8])
def test_dominance_sums_are_exact_with_one_batch_in_memory_per_task(
    spark, settings, monkeypatch, strip
):
    original_compare = dominance._earlier_and_greater

    def compare_with_batch_limit(values, weights):
        if len(values) > BATCH_ROWS:
            raise MemoryError(f"{len(values)} points are held at once")
        return original_compare(values, weights)

    monkeypatch.setattr(dominance, "_earlier_and_greater", compare_with_batch_limit)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    rng = random.Random(5)
    points = [
        (rng.choice("ab"), x, rng.randint(0, x), rng.randint(-(10**15), 10**15))
        for x in rng.choices(range(30), k=400)
    ]
    points_df = spark.createDataFrame(
        points, "key STRING, x BIGINT, y BIGINT, weight BIGINT"
    )
    assert sorted(
        dominance.compute_dominance_sums(
            points_df, ["key"], ["weight"], strip
        ).collect()
    ) == sorted(
        (
            key,
            x,
            y,
            weight,
            sum(p[3] for p in points if p[0] == key and p[1] <= x and p[2] > y),
        )
        for key, x, y, weight in points
        if y < x
    )
