"""Test language profiles against a dense-vector reference and check held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from hitmill.llm import queries
from hitmill.llm.languages import (
    identify_languages,
    train_language_profiles,
    letter_vector,
)
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING"
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "mirror": "ak ol im en us",
    "el": "κα λο μι νε σου",
}
DIMENSIONS = 512


def sum_text_vectors(texts):
    trigram_counts = Counter()
    for text in texts:
        normalized = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "")
        for word, n in Counter(normalized.split()).items():
            for i in range(len(word)):
                trigram_counts[f" {word} "[i : i + 3]] += n
    total = np.zeros(DIMENSIONS)
    for trigram, n in trigram_counts.items():
        signs = [
            1 - 2.0 * np.unpackbits(letter_vector(ord(c), DIMENSIONS)) for c in trigram
        ]
        total += round(n**0.5) * np.roll(signs[0], 16) * np.roll(signs[1], 8) * signs[2]
    return total


def test_profiles_and_scores_match_dense_vector_reference(spark):
    rng = random.Random(10)
    train_rows = [
        (1, corpus.generate_random_text(rng, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ] * 2
    train_rows += [(2, "unlabelled words", None), (3, None, "aa"), (4, "123", "digits")]
    profiles = train_language_profiles(
        corpus.table(spark, DOCUMENTS_SCHEMA, train_rows), DIMENSIONS
    )
    assert profiles.languages == sorted(SYLLABLES)
    for lang, prototype in zip(*profiles):
        assert (
            prototype
            == sum_text_vectors(text for _, text, label in train_rows if label == lang)
        ).all()

    texts = [
        corpus.generate_random_text(rng, 8, syllables).upper()
        for syllables in SYLLABLES.values()
    ]
    texts += [
        corpus.generate_random_text(rng, 300_000, SYLLABLES["aa"]),
        *corpus.EDGE_CASE_TEXTS,
        "one",
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text in texts]), "Score"
    )
    predictions = identify_languages(docs, profiles).collect()
    assert [row.lang_pred for row in predictions[:4]] == [*SYLLABLES, "aa"]
    for row in predictions:
        vector = sum_text_vectors([row.text])
        if not vector.any():
            assert (row.lang_pred, row.score) == ("und", 0)
            continue
        cosines = [
            vector @ p / np.linalg.norm(vector) / np.linalg.norm(p)
            for p in profiles.prototypes
        ]
        assert row.lang_pred == profiles.languages[np.argmax(cosines)]
        assert row.score == pytest.approx(max(0, *cosines))
    corpus.assert_conflicting_columns_preserved(predictions)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = corpus.table(
        spark, DOCUMENTS_SCHEMA, [(1, "same text", "b"), (2, "same text", "a")]
    )
    assert (
        identify_languages(docs, train_language_profiles(docs)).first().lang_pred == "a"
    )
    with pytest.raises(ValueError, match="more than 1"):
        train_language_profiles(docs, max_languages=1)


def test_unlabelled_training_data_and_empty_input(spark):
    docs = corpus.table(spark, DOCUMENTS_SCHEMA, [(1, "some text", None)])
    profiles = train_language_profiles(docs)
    assert identify_languages(docs, profiles).first()[-2:] == ("und", 0)
    assert identify_languages(docs.limit(0), profiles).collect() == []


def test_held_out_accuracy(spark, medium_tables):
    lang_by_id = {
        row["doc_id"]: row["lang"]
        for row in corpus.read_table_rows(medium_tables, "documents")
    }
    predictions = queries.language_predictions(spark, medium_tables).collect()
    held_out_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(lang_by_id)
        and 0.15 < len(held_out_correct) / len(predictions) < 0.25
    )
    assert np.mean(held_out_correct) > 0.95
