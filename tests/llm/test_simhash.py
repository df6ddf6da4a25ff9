"""Test SimHash fingerprints and the trie join against a brute-force, all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from hitmill.llm import queries
from hitmill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from hitmill.llm.tries import find_spanning_edges
from tests.llm import corpus


def fingerprint(text):
    words = corpus.split_words(corpus.ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1 if words else 0))]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(
        values, find_pairs_within_distance(values, 3)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return sorted(
        ((i, value, min_doc_ids.get(components[value])) for i, value in fingerprints),
        key=repr,
    )


@pytest.mark.parametrize(
    "distance, leaves", [(3, 50_000), (3, 100), (0, 10), (1, 2), (6, 50_000)]
)
def test_spanning_edges_yield_same_components_as_brute_force(spark, distance, leaves):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    # Add skew: a third of the values share the same 20-bit prefix.
    values += [0xF0F0F << 44 | rng.getrandbits(16) << 28 for _ in range(350)]
    values = {value - 2**64 * (value >= 2**63) for value in values}
    fingerprints_df = corpus.table(
        spark, "fingerprint LONG", [(value,) for value in values]
    )
    edges = find_spanning_edges(fingerprints_df, distance, leaves).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_dense_cluster_yields_sparse_edges_instead_of_all_pairs(spark):
    fingerprints_df = corpus.table(
        spark, "fingerprint LONG", [(value,) for value in range(4096)]
    )
    edges = find_spanning_edges(fingerprints_df, 3).collect()
    assert len(edges) < 4 * 4096
    assert set(find_connected_components(range(4096), edges).values()) == {0}


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(4)
    long_text = corpus.generate_random_text(rng, 100_000)
    short_text = corpus.generate_random_text(rng, 50)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text.upper()} more"),
    ]
    rows.append((22, "two words"))
    return rows + [
        (30, short_text),
        (30, short_text),
        (None, short_text),
        (None, "all alone"),
        (30, "namesake"),
    ]


def test_groups_edge_case_rows(spark, odd_rows):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, odd_rows), "fingerprint", "identity"
    )
    actual = [
        (i, value % 2**64, group)
        for i, value, group in find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(actual, key=repr) == expected_groups(odd_rows)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, odd_rows), "fingerprint", "_identity"
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        0,
        20,
        3,
        30,
        30,
        4,
        5,
        6,
        7,
        8,
        None,
    ]
    corpus.assert_conflicting_columns_preserved(
        deduplicated, "fingerprint", "_identity"
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_table_rows(medium_tables, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in expected_groups(rows)
    ]
    assert sorted(queries.near_duplicates(spark, medium_tables).collect()) == sorted(
        expected
    )
