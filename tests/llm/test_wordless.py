"""Test that text operators handle partitions that contain no words or invalid UTF-8."""

import pytest

from hitmill.llm.decontamination import find_contamination
from hitmill.llm.languages import identify_languages, train_language_profiles
from hitmill.llm.quality_classifier import CoTrainingConfig, classify, co_train
from hitmill.llm.quality_rules import apply_quality_rules
from hitmill.llm.simhash import with_fingerprint
from hitmill.llm.substrings import remove_repeated_passages
from hitmill.llm.text_measures import n_repeat_words
from tests.llm import corpus


def run_text_operators(spark, docs):
    """Run each Python-based text operator on a single document and return one value from each."""
    reference_df = corpus.table(
        spark, "item_id LONG, text STRING, lang STRING", [(1, "ok", "en")]
    )
    labels = corpus.table(spark, "doc_id LONG, junk BOOLEAN", [(0, False)])
    results = {
        "n_words": remove_repeated_passages(docs),
        "n_repeat_words": apply_quality_rules(docs, report=[n_repeat_words]),
        "kept": classify(docs, co_train(docs, labels, CoTrainingConfig(rounds=1))),
        "lang_pred": identify_languages(docs, train_language_profiles(reference_df)),
        "fingerprint != 0": with_fingerprint(docs),
        "n_hit": find_contamination(docs, reference_df),
    }
    return [df.selectExpr(expr).collect()[0][0] for expr, df in results.items()]


# The second text is deliberately invalid UTF-8.
@pytest.mark.parametrize(
    "text, expected",
    [
        ("NULL", [0, 0, True, "und", False, 0]),
        ("X'FF80206F6B'", [2, 0, True, "en", True, 1]),
    ],
)
def test_single_null_or_invalid_utf8_document(spark, text, expected):
    docs = spark.range(1).selectExpr("id AS doc_id", f"STRING({text}) AS text")
    assert run_text_operators(spark, docs) == expected
