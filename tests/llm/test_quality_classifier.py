"""Test that co-training learns defects from labels and across views. All texts are synthetic."""

import random

import numpy as np
import pytest

from hitmill.llm import logistic, queries
from hitmill.llm.quality_classifier import CoTrainingConfig, classify, co_train
from hitmill.llm.tables import read_defect_labels, read_table
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, source STRING"
LABELS_SCHEMA = "doc_id LONG, junk BOOLEAN, toxic BOOLEAN"


def test_held_out_accuracy_and_calibration(spark, large_tables):
    docs = read_table(spark, large_tables, "documents")
    labels = read_defect_labels(spark, large_tables)
    model = co_train(docs, labels.where("doc_id % 4 != 0"))
    predictions = (
        classify(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    )
    for defect in ("junk", "toxic"):
        scores = predictions[f"{defect}_score"]
        assert (scores[predictions[defect]] > 0.5).mean() > 0.9
        assert abs(scores.mean() - predictions[defect].mean()) < 0.02
    assert predictions.kept[~predictions.junk & ~predictions.toxic].mean() > 0.98


def test_co_training_learns_unlabelled_junk_type_from_metadata_view(spark):
    rng = random.Random(11)

    def generate_text(kind):
        plain = corpus.generate_random_text(rng, 60)
        return {"symbols": plain.replace("a", "#"), "capitals": plain.upper()}.get(
            kind, plain
        )

    doc_specs = [("plain", "press")] * 400 + [("symbols", "farm")] * 400
    labels = [(i, kind != "plain", None) for i, (kind, _) in enumerate(doc_specs)]
    doc_specs += [("plain", "press")] * 300 + [("capitals", "farm")] * 300
    docs = corpus.table(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, generate_text(k), s) for i, (k, s) in enumerate(doc_specs)],
    )
    labels = corpus.table(spark, LABELS_SCHEMA, labels)
    new_source_docs = corpus.table(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, generate_text(k), "new") for k in ("capitals", "plain")],
    )
    baseline_rows, co_trained_rows = (
        classify(
            new_source_docs, co_train(docs, labels, CoTrainingConfig(rounds=rounds))
        ).collect()
        for rounds in (0, 2)
    )
    assert [row.kept for row in baseline_rows] == [True, True]
    assert [row.kept for row in co_trained_rows] == [False, True]
    assert all(row.toxic_score == 0 for row in co_trained_rows)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rng = random.Random(12)
    rows = [
        (i, corpus.generate_random_text(rng, 40) + " zorblat" * (i % 3 == 0), None)
        for i in range(150)
    ]
    rows += [(200 + i, text, "odd") for i, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, "zorblats abound", None),
        (300, corpus.generate_random_text(rng, 400_000), "long"),
    ]
    labels = [(i, False, i % 3 == 0) for i in range(120)]
    labels += [
        (0, None, False),
        (200, None, None),
        (201, False, None),
        (999, True, True),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, DOCUMENTS_SCHEMA, rows), "kept", "_views", "labels"
    )
    labels = corpus.table(spark, LABELS_SCHEMA, [*labels, (None, True, True)])
    config = CoTrainingConfig(rounds=1, max_labelled=100)
    scored = classify(docs, co_train(docs, labels, config)).collect()
    assert (
        classify(docs, co_train(docs.repartition(2), labels, config)).collect()
        == scored
    )
    assert all(0 <= row.junk_score <= 1 and 0 <= row.toxic_score <= 1 for row in scored)
    assert [row.toxic_score > 0.5 for row in scored] == [
        "zorblat" in (r[1] or "") for r in rows
    ]
    corpus.assert_conflicting_columns_preserved(scored, "_views", "labels")


def test_keeps_documents_without_labels_and_handles_empty_input(spark):
    docs = corpus.table(spark, DOCUMENTS_SCHEMA, [(1, "a", "b")])
    labels = corpus.table(spark, LABELS_SCHEMA, [])
    assert classify(docs, co_train(docs, labels)).first().kept
    assert classify(docs.limit(0), co_train(docs.limit(0), labels)).collect() == []


def test_logistic_regression_and_calibration_recover_true_weights():
    rng = np.random.default_rng(13)
    features = rng.normal(size=(20_000, 2))
    true_weights = np.array([2.0, -1.0, 0.5])
    labels = rng.random(20_000) < logistic.sigmoid(
        logistic.log_odds(true_weights, features)
    )
    assert logistic.fit(features, labels, 0.01) == pytest.approx(true_weights, abs=0.1)
    overconfident_weights = 3 * true_weights + [0, 0, 4]
    assert logistic.calibrate_weights(
        overconfident_weights, features, labels
    ) == pytest.approx(true_weights, abs=0.1)


def test_query_scores_every_document(spark, small_tables):
    scored = queries.quality_scores(spark, small_tables).collect()
    doc_ids = [
        row["doc_id"] for row in corpus.read_table_rows(small_tables, "documents")
    ]
    assert sorted(row.doc_id for row in scored) == sorted(doc_ids)
    assert 0.6 < np.mean([row.kept for row in scored]) < 0.95
