"""Test that source targets follow capped water-filling and that sampling meets them."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from hitmill.llm import queries
from hitmill.llm.mixing import assign_round_robin_weights, mix_sources, repeat_documents
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_water_filling_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while uncapped := [source for source in sources if source not in targets]:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        level = remaining_budget / sum(weights[source] for source in uncapped)
        capped = {
            s: 2 * source_sizes[s]
            for s in uncapped
            if level * weights[s] > 2 * source_sizes[s]
        }
        targets |= capped or {source: level * weights[source] for source in uncapped}
    return targets


def assert_meets_targets(mixed_rows, input_rows):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in input_rows:
        source_sizes[source] += len(corpus.split_words(text))
    expected = Counter(
        (i, len(corpus.split_words(text)), source_sizes[source])
        for i, text, source in input_rows
    )
    assert (
        Counter((row.doc_id, row["size"], row.source_size) for row in mixed_rows)
        == expected
    )
    for row in mixed_rows:
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
        rows_by_source[row.source].append(row)
    for source, target in compute_water_filling_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = ["hot"] * 8 + ["Z", "a", "a", "ä", "\uffff", "𝔘", "", None, None]
    doc_rows = [
        (i, corpus.generate_random_text(rng, rng.randint(1, 80)), rng.choice(sources))
        for i in range(400)
    ]
    doc_rows += [
        (500 + i, text, "odd") for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    doc_rows += [doc_rows[0], (None, "no id", "a")]
    return doc_rows + [(600, None, "void"), (601, "x" * 3_000_000, "long")]


def test_mix_meets_targets_regardless_of_partitioning_and_join_strategy(spark, rows):
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, DOCUMENTS_SCHEMA, rows), "Size", "weight", "origin"
    )
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    mixed_rows = mix_sources(docs, weights).collect()
    assert_meets_targets(mixed_rows, rows)
    corpus.assert_conflicting_columns_preserved(mixed_rows, "weight", "origin")
    shuffled_df = mix_sources(docs.repartition(5), weights, broadcast_bytes=0)
    assert Counter(shuffled_df.collect()) == Counter(mixed_rows)
    assert Counter(mix_sources(docs, weights, seed=1).collect()) != Counter(mixed_rows)


def test_caps_at_max_epochs_and_drops_unweighted_sources(spark):
    docs = corpus.table(
        spark, DOCUMENTS_SCHEMA, [(1, "a b", "in"), (2, "c", "zero"), (3, "d", "other")]
    )
    weights = corpus.table(
        spark, WEIGHTS_SCHEMA, [("in", 1.0), ("zero", 0.0), ("absent", 9.0)]
    )
    repeated_df = repeat_documents(mix_sources(docs, weights, budget=10, max_epochs=3))
    assert sorted(repeated_df.select("doc_id", "epoch", "target").collect()) == [
        (1, epoch, 6.0) for epoch in (1, 2, 3)
    ]


def test_empty_input(spark):
    docs = corpus.table(spark, DOCUMENTS_SCHEMA, [])
    assert (
        mix_sources(docs, assign_round_robin_weights(docs, (5, 2, 1))).collect() == []
    )


def test_query_avoids_python_udfs_and_text_shuffle(spark, medium_tables):
    input_rows = corpus.read_table_rows(medium_tables, "documents")
    result = queries.source_mix(spark, medium_tables)
    assert_meets_targets(
        result.collect(), [(r["doc_id"], r["text"], r["source"]) for r in input_rows]
    )
    plan = corpus.get_executed_plan(result)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "ShuffleQueryStage")
    )
