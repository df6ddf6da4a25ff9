"""Test automaton-based benchmark n-gram matching against a brute-force search."""

import random
import re

import pytest

from hitmill.llm import queries
from hitmill.llm.decontamination import find_contamination
from hitmill.statements import read_raw_statement
from tests.comparison import assert_tables_equal
from tests.llm import corpus

ITEMS_SCHEMA = "item_id LONG, text STRING"


def normalize_words(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
    )


def brute_force_contamination(text, items):
    ngram_index = {}
    for item_id, item_text in items:
        words = normalize_words(item_text)
        for start in range(max(len(words) - 12, 1 if words else 0)):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    words = normalize_words(text)
    hit_positions = set()
    matched_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ngram_index:
                hit_positions.update(range(start, start + width))
                matched_ids |= ngram_index[words[start : start + width]]
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("capacity", [200_000, 100])
def test_matches_brute_force_search(spark, capacity):
    rng = random.Random(5)
    items = [
        (i, corpus.generate_random_text(rng, rng.choice([2, 12, 13, 14, 40])))
        for i in range(25)
    ]
    items += [
        (100, items[3][1]),
        (3, "Größe"),
        (None, "two, words"),
        (101, None),
        (102, "?!"),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_random_text(rng, 350_000) + " " + items[0][1],
    ]
    for _ in range(80):
        excerpt_words = [
            rng.choice(items[:25])[1].split()[rng.randint(0, 2) :] for _ in range(2)
        ]
        excerpts = [
            rng.choice([" ", ",\n", "_"]).join(words).title() for words in excerpt_words
        ]
        texts.append(
            f" {corpus.generate_random_text(rng, rng.choice([0, 10, 900]))} ".join(
                excerpts
            )
        )
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-1]), (0, texts[-1])]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "n_hit", "digest", "_earlier"
    )
    benchmark = corpus.table(spark, ITEMS_SCHEMA, items)
    actual = find_contamination(
        docs, benchmark, windows_per_automaton=capacity
    ).collect()
    assert len(actual) == len(rows) and {row.contaminated for row in actual} == {
        True,
        False,
    }
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(row.text, items)
    corpus.assert_conflicting_columns_preserved(actual, "digest", "_earlier")


def test_question_and_answer_spans_index_original_text(spark):
    schema = "item_id STRING, question STRING, answer STRING"
    benchmark = corpus.table(spark, schema, [("q1", "Wie groß ist π?", "about 3.14")])
    text = "🙂 Frage: WIE  groß\nist π — and then:\tAbout 3,14!"
    docs = corpus.documents(spark, [(1, text), (2, "walkabout 3 14 wie groß ist πr")])
    hit, clean = sorted(
        find_contamination(docs, benchmark, ["question", "answer"]).collect()
    )
    assert [text[start:end] for start, end in hit.spans] == [
        "WIE  groß\nist π",
        "About 3,14",
    ]
    assert hit.item_ids == ["q1"] and clean.spans == []


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = corpus.documents(spark, [(n, "secret" + " x" * (n - 1)) for n in (20, 21)])
    actual = find_contamination(
        docs, corpus.table(spark, ITEMS_SCHEMA, [(1, "Secret")])
    ).collect()
    assert {row.doc_id: row.contaminated for row in actual} == {20: True, 21: False}


def test_empty_tables(spark):
    docs = corpus.documents(spark, [(1, "a b")])
    benchmark = corpus.table(spark, ITEMS_SCHEMA, [(1, "a")])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    (row,) = find_contamination(docs, benchmark.limit(0)).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_query_matches_sql_and_avoids_shuffle(spark, medium_tables):
    result = queries.benchmark_contamination(spark, medium_tables)
    sql = read_raw_statement(queries, "benchmark_contamination")
    assert_tables_equal(result, corpus.run_sql(sql, medium_tables))
    plan = corpus.get_executed_plan(result.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
