"""Test seed-and-extend substring deduplication against a brute-force n-gram comparison."""

import random
import re

import pytest

from hitmill.llm import queries
from hitmill.llm.substrings import remove_repeated_passages, winnow
from hitmill.llm.words import TokenizedTexts
from hitmill.statements import read_raw_statement
from tests.comparison import assert_tables_equal
from tests.llm import corpus


def expected_retained_words(rows, min_words):
    """Yield each row's ID, word counts and words not covered by an earlier document's n-grams."""
    tokenized_docs = [(doc_id, corpus.split_words(text)) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - min_words + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + min_words]), doc_id)
    for doc_id, words in tokenized_docs:
        removed = set()
        for start in range(len(words) - min_words + 1) if doc_id is not None else ():
            if min_id_by_ngram[tuple(words[start : start + min_words])] < doc_id:
                removed.update(range(start, start + min_words))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, min_words=13, partitions=3, **options):
    docs = corpus.documents(spark, rows, partitions)
    deduplicated = remove_repeated_passages(docs, min_words, **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, corpus.split_words(row.text))
        for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_retained_words(rows, min_words), key=repr
    )
    return deduplicated


@pytest.mark.parametrize(
    "min_words, anchor_words", [(13, None), (13, 3), (9, 9), (50, None)]
)
def test_documents_with_randomly_copied_passages(spark, min_words, anchor_words):
    rng = random.Random(min_words)
    texts = [corpus.generate_random_text(rng, 200).split()]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            words += source[start : start + rng.randint(5, 90)]
            words += corpus.generate_random_text(rng, rng.choice([0, 1, 40])).split()
        texts.append(words)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    deduplicated = assert_matches_brute_force(
        spark, rows, min_words, 8, anchor_words=anchor_words
    )
    assert any(0 < row.n_removed < row.n_words for row in deduplicated)


def test_small_vocabulary_where_every_anchor_is_a_hot_key(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(200)]
    assert_matches_brute_force(spark, rows, crowd=2)


def test_detects_match_between_later_documents_when_earliest_differs(spark):
    shared_words = [f"w{i}" for i in range(12)]
    rows = [
        (1, ["x", *shared_words, "y"]),
        (2, ["p", *shared_words, "q"]),
        (3, ["p", *shared_words, "r"]),
    ]
    deduplicated = assert_matches_brute_force(
        spark, [(i, " ".join(words)) for i, words in rows]
    )
    assert {row.doc_id: row.text for row in deduplicated}[3] == "r"


def test_periodic_texts(spark):
    rows = [
        (i, f"start{i} " + "tick tock " * (20 + 7 * (i % 9)) + f"end{i}")
        for i in range(40)
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = corpus.generate_random_text(rng, 400_000)
    short_text = corpus.generate_random_text(rng, 30)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS * 2),
        (50, long_text),
        (51, f"start {long_text[-2000:]}"),
    ]
    rows += [
        (None, short_text),
        (60, short_text),
        (60, short_text),
        (61, short_text),
        (61, "x " * 30),
        (None, short_text),
    ]
    deduplicated = assert_matches_brute_force(spark, rows)
    assert [row.text for row in deduplicated if row.doc_id == 0] == [None]


def test_spans_index_original_text_and_whitespace_is_preserved(spark):
    passage = " ".join(f"wörd{i}" for i in range(13))
    texts = [
        passage,
        f"Ünö\n\n{passage.replace(' ', '  ')} \tdos\ntres\n",
        f"  end:\n{passage}\n",
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate(texts)), "N_WORDS", "variant"
    )
    deduplicated = sorted(remove_repeated_passages(docs).collect())
    assert [row.text for row in deduplicated] == [
        passage,
        "Ünö\n\ndos\ntres\n",
        "  end:",
    ]
    for row in deduplicated[1:]:
        ((start, end),) = row.repeats
        assert re.sub(" +", " ", texts[row.doc_id][start:end]) == passage
    corpus.assert_conflicting_columns_preserved(deduplicated, "variant")


def test_empty_input(spark):
    assert remove_repeated_passages(corpus.documents(spark, [])).collect() == []


def test_winnowing_selects_about_a_quarter_of_ngrams():
    words = TokenizedTexts(
        [corpus.generate_random_text(random.Random(3), 20_000).encode()]
    )
    assert 0.23 < len(winnow(words, 13, 7)[0]) / len(words) < 0.27


def test_query_matches_sql_and_shuffles_text_once(spark, medium_tables):
    result = queries.repeated_passages(spark, medium_tables)
    sql = read_raw_statement(queries, "repeated_passages")
    assert_tables_equal(result, corpus.run_sql(sql, medium_tables))
    assert corpus.get_executed_plan(result).count("MapInArrow") == 2
