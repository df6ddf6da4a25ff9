"""Test the text metrics, and that rule order affects cost but not which documents are kept."""

import random
from collections import Counter

import numpy as np

from hitmill.llm import queries
from hitmill.llm.quality_rules import (
    RULES,
    Profile,
    Rule,
    apply_cascade,
    apply_quality_rules,
    order_rules,
    profile_rules,
)
from hitmill.llm.tables import read_table
from hitmill.llm.text_measures import (
    n_dup_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from tests.llm import corpus

REPORT_METRICS = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)


def compute_expected_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_row_metrics(row):
    return tuple(row[metric.__name__] for metric in REPORT_METRICS)


def test_metrics_on_edge_case_texts(spark):
    long_text = corpus.generate_random_text(random.Random(7), 400_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a\n\n \na\r\na\n \na\r",
        *["a b c d e"] * 2,
        long_text + long_text[:99],
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text in texts]), "KEPT"
    )
    verdicts = apply_quality_rules(docs, report=REPORT_METRICS).collect()
    assert [get_row_metrics(row) for row in verdicts] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert [row.kept for row in verdicts] == [False] * (len(texts) - 1) + [True]
    corpus.assert_conflicting_columns_preserved(verdicts)


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(8)
    words = corpus.generate_random_text(rng, 60).split()
    text_by_rule = {
        None: " ".join(words[:10]),
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words[:44] + words[:5]),
        "repeated_lines": "\nmenu\n".join(words),
        "symbols": " | ".join(words),
        "few_letters": " ".join(str(rng.getrandbits(20)) for _ in words),
        "shouting": " ".join(words).upper(),
        "word_length": " ".join(word * 9 for word in words),
    }
    at_repetition_threshold = " ".join(words[:45] + words[:5])
    docs = corpus.documents(
        spark, enumerate([*text_by_rule.values(), at_repetition_threshold])
    )
    assert [row.rejected_by for row in apply_cascade(docs, RULES).collect()] == [
        *text_by_rule,
        None,
    ]


def test_orders_rules_by_new_rejections_per_marginal_cost():
    cheap, same_metric = (Rule(name, (n_words,), bool) for name in ("cheap", "twin"))
    costly = Rule("costly", (n_repeat_words,), bool)
    redundant = Rule("redundant", (n_symbols,), bool)
    failed_rows = {
        costly: range(40, 100),
        redundant: range(30),
        same_metric: range(1),
        cheap: range(40),
    }
    profile = Profile(
        {n_words: 1.0, n_symbols: 1.0, n_repeat_words: 10.0},
        {rule: np.isin(np.arange(100), rows) for rule, rows in failed_rows.items()},
    )
    assert order_rules(profile) == [cheap, same_metric, costly, redundant]
    assert order_rules(profile, paid=[n_repeat_words])[0] == costly


def test_cascade_short_circuits_on_first_rejection(spark):
    def first_byte(texts):
        return np.array([text[0] for text in texts])

    rules = [
        RULES[0],
        Rule("starts_with_x", (first_byte,), lambda byte: byte == ord("x")),
    ]
    docs = corpus.documents(spark, enumerate(["", "x " * 10, "y " * 10]), partitions=1)
    verdicts = apply_cascade(docs, rules).collect()
    assert [row.rejected_by for row in verdicts] == ["too_short", "starts_with_x", None]


def test_sample_size_is_bounded_and_verdicts_are_order_independent(
    spark, medium_tables
):
    docs = read_table(spark, medium_tables, "documents")
    profile = profile_rules(docs, sample_size=200)
    assert all(
        150 < len(failure_mask) <= 200 for failure_mask in profile.failed.values()
    )
    ordered_rules = order_rules(profile)
    verdict_dfs = [
        apply_cascade(docs, rules).select("kept")
        for rules in (ordered_rules, ordered_rules[::-1])
    ]
    assert verdict_dfs[0].collect() == verdict_dfs[1].collect()


def test_empty_input(spark):
    assert apply_quality_rules(corpus.documents(spark, [])).collect() == []


def test_query_reports_exact_metrics_and_agrees_with_labels(spark, medium_tables):
    verdicts = queries.quality_rule_verdicts(spark, medium_tables).collect()
    verdict_by_id = {row.doc_id: row for row in verdicts}
    for doc in corpus.read_table_rows(medium_tables, "documents"):
        row, expected = verdict_by_id[doc["doc_id"]], compute_expected_metrics(
            doc["text"]
        )
        assert get_row_metrics(row) == expected
        assert row.base_failed == (expected[0] < 10 or 5 * expected[4] > expected[0])
        assert not (row.base_failed and row.kept)
    labels = corpus.read_table_rows(medium_tables, "labels")
    labelled = [(verdict_by_id[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [row.kept for row, is_good in labelled if is_good and not row.base_failed]
        )
        > 0.97
    )
    assert np.mean([row.kept for row, is_good in labelled if not is_good]) < 0.1
