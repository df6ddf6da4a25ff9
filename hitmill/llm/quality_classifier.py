"""A document quality classifier co-trained on two views (Blum and Mitchell, 1998).

For each defect, such as junk or toxicity, one classifier uses a document's content and another its
metadata (see ``views``). In each round, both score all unlabelled documents, and each passes a
sample of its high-confidence predictions to the other as pseudo-labels. Their scores are calibrated
and blended on held-out labels, so a view with no signal for a defect gets no weight.

Features are extracted from the corpus once and reused in every round. The small logistic
regressions are fitted on the driver, using a bounded set of examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm import logistic
from hitmill.llm.batches import add_columns
from hitmill.llm.views import (
    NUM_STYLE_FEATURES,
    compute_views,
    select_prefix_features,
    to_feature_matrix,
    get_view_input_columns,
    with_views,
)
from hitmill.llm.words import TokenizedTexts, encode_utf8
from hitmill.sources.scratch import materialize, materialize_with_metrics

VIEWS = ("content", "metadata")

_HOLDOUT_INTERVAL = 5
_MINHASH_SHINGLE_WORDS = 5
_REGULARIZATION_STRENGTHS = (0.03, 0.3)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits and thresholds for co-training.

    Training uses at most ``max_labelled`` labelled documents and ``max_cues`` word-prefix features
    per defect. In each of the ``rounds``, a view pseudo-labels about ``pseudo_labels`` documents,
    sampled from its predictions that meet the ``confidence`` threshold and stratified to match the
    class balance of the labels. ``metadata`` lists the metadata columns; missing ones are skipped.
    """

    max_labelled: int = 20_000
    max_cues: int = 192
    rounds: int = 2
    pseudo_labels: int = 1000
    confidence: float = 0.98
    metadata: Sequence[str] = ("source", "lang")
    seed: int = 0


class DefectModel(NamedTuple):
    """Content feature indices (``reads``), calibrated per-view weights, and blending weights."""

    reads: np.ndarray
    weights: list[np.ndarray]
    blend: np.ndarray


class QualityModel(NamedTuple):
    """A model for each labelled defect, plus the word prefixes and metadata columns they use."""

    flaws: dict[str, DefectModel | None]
    cues: list[np.ndarray]
    metadata: list[str]


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on ``labels``, which has ``doc_id`` and one boolean column per defect, true if present.

    Null labels are ignored. If a document has conflicting labels, true takes precedence. Exact
    duplicates and most near-duplicates count as one example, so that a large duplicate cluster
    cannot bias feature selection towards its own words.
    """
    defect_names = [name for name in labels.columns if name != "doc_id"]
    metadata_cols = [name for name in config.metadata if name in docs.columns]
    docs = docs.select("doc_id", "text", *metadata_cols)
    examples, metrics = materialize_with_metrics(
        _examples(docs, labels, defect_names, config), "examples", examples=F.count("*")
    )
    if not metrics["examples"]:
        return QualityModel(dict.fromkeys(defect_names), [], metadata_cols)

    prefixes = select_prefix_features(examples, len(defect_names), config.max_cues)
    labelled = with_views(examples, prefixes, metadata_cols).select(
        "lot", "labels", *VIEWS
    )
    labelled = labelled.toArrow().sort_by("lot")
    views = [to_feature_matrix(labelled[view]) for view in VIEWS]
    label_matrix = np.array(labelled["labels"].to_pylist(), float).T
    feature_ends = NUM_STYLE_FEATURES + np.cumsum(
        [len(defect_prefixes) for defect_prefixes in prefixes]
    )
    learners = [
        _DefectLearner(
            np.r_[:NUM_STYLE_FEATURES, end - len(defect_prefixes) : end],
            views,
            defect_labels,
        )
        for defect_prefixes, end, defect_labels in zip(
            prefixes, feature_ends, label_matrix
        )
    ]
    models = [learner.fit() for learner in learners]
    if config.rounds:
        features = with_views(docs, prefixes, metadata_cols).select("doc_id", *VIEWS)
        unlabelled = materialize(
            features.join(labels.select("doc_id"), "doc_id", "anti"), "unlabelled"
        )
        for round_index in range(config.rounds):
            _exchange_pseudo_labels(unlabelled, learners, models, config, round_index)
            models = [learner.fit() for learner in learners]
    return QualityModel(dict(zip(defect_names, models)), prefixes, metadata_cols)


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each defect's probability as ``<defect>_score``, and ``kept``, true if none exceeds 0.5.

    A defect with no training labels scores 0. A null text is treated as empty, null metadata is
    treated as a regular value, and long texts are not truncated. Rows are scored independently.
    """
    score_cols = [f"`{name}_score`" for name in model.flaws]
    schema = ", ".join(f"{score} DOUBLE" for score in score_cols)
    predict = partial(_predict_blended_probabilities, model=model)
    scored = add_columns(docs, get_view_input_columns(model.metadata), predict, schema)
    return scored.withColumn(
        "kept", F.expr(" AND ".join(f"{score} <= 0.5" for score in score_cols))
    )


class _DefectLearner:
    """Trains one defect's model on its ground-truth examples and each view's pseudo-labels."""

    def __init__(
        self, feature_indices: np.ndarray, views: list[np.ndarray], labels: np.ndarray
    ) -> None:
        labelled_rows = np.flatnonzero(~np.isnan(labels))
        holdout_rows = labelled_rows[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]
        train_rows = np.setdiff1d(labelled_rows, holdout_rows)
        view_features = _select_view_features(feature_indices, views)
        self.reads = feature_indices
        self.flawed_share = (np.sum(labels[labelled_rows]) + 1) / (
            len(labelled_rows) + 2
        )
        self.true_examples = len(train_rows)
        self._examples = [
            (view[train_rows], labels[train_rows]) for view in view_features
        ]
        self._held_out = [view[holdout_rows] for view in view_features]
        self._answers = labels[holdout_rows]

    def hand_over(
        self, teacher: int, views: list[np.ndarray], labels: np.ndarray
    ) -> None:
        """Add examples pseudo-labelled by the ``teacher`` view to the other view's training set."""
        student = 1 - teacher
        features, existing_labels = self._examples[student]
        new_features = _select_view_features(self.reads, views)[student]
        self._examples[student] = np.vstack([features, new_features]), np.append(
            existing_labels, labels
        )

    def fit(self) -> DefectModel | None:
        if not self.true_examples:
            return None
        weights = [
            logistic.calibrate_weights(
                logistic.fit(*examples, penalty), held_out, self._answers
            )
            for examples, penalty, held_out in zip(
                self._examples, _REGULARIZATION_STRENGTHS, self._held_out
            )
        ]
        logits = np.transpose(list(map(logistic.log_odds, weights, self._held_out)))
        return DefectModel(
            self.reads, weights, logistic.fit(logits, self._answers, 4.0, [1, 0, 0])
        )


def _examples(
    docs: DataFrame,
    labels: DataFrame,
    defect_names: list[str],
    config: CoTrainingConfig,
) -> DataFrame:
    """Sample and deduplicate labelled documents, adding ``labels`` and a unique seeded ``lot`` hash."""
    merged_labels = F.array(*[F.max(f"`{name}`") for name in defect_names]).alias(
        "labels"
    )
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(merged_labels)
        .filter("exists(labels, label -> label IS NOT NULL)")
        .join(docs, "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"))
        .limit(config.max_labelled)
    )
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    sample = docs.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "lot", sample_hash
    )
    examples = add_columns(
        sample, {"text": F.col("text")}, _compute_minhash_signatures, "signature LONG"
    )
    for dedup_key in (F.coalesce("signature", F.xxhash64("text")), F.col("doc_id")):
        examples = (
            examples.groupBy(dedup_key)
            .agg(F.expr("min_by(struct(*), lot) AS one"))
            .select("one.*")
        )
    return examples.drop("signature")


def _compute_minhash_signatures(piece: pa.RecordBatch) -> list:
    """Return each text's MinHash (null without shingles), which near-duplicates usually share."""
    words = TokenizedTexts(encode_utf8(piece["text"]))
    starts = words.window_starts(_MINHASH_SHINGLE_WORDS)
    min_hashes = np.full(piece.num_rows, np.iinfo(np.int64).max)
    hashes = words.window_hashes(_MINHASH_SHINGLE_WORDS).view(np.int64)
    np.minimum.at(min_hashes, words.owner[starts], hashes[starts])
    return [pa.array(min_hashes, mask=words.counts < _MINHASH_SHINGLE_WORDS)]


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    learners: list[_DefectLearner],
    models: list[DefectModel | None],
    config: CoTrainingConfig,
    round_index: int,
) -> None:
    """Run one round, passing a sample of each view's confident predictions to the other view."""
    inputs = {view: F.col(view) for view in VIEWS}
    confident = (
        add_columns(
            unlabelled,
            inputs,
            partial(_predict_view_probabilities, models=models),
            "chances ARRAY<DOUBLE>",
        )
        .selectExpr("doc_id", *VIEWS, "posexplode(chances) AS (teacher, chance)")
        .filter(f"greatest(chance, 1 - chance) >= {config.confidence}")
        .selectExpr("doc_id", *VIEWS, "teacher", "INT(chance > 0.5) AS label")
    )
    sample_rates = np.zeros((len(learners) * len(VIEWS), 2))
    for teacher, label, num_candidates in (
        confident.groupBy("teacher", "label").count().collect()
    ):
        learner = learners[teacher // len(VIEWS)]
        class_prior = learner.flawed_share if label else 1 - learner.flawed_share
        # Pseudo-labels must not outnumber the ground-truth labels.
        target_count = min(config.pseudo_labels, learner.true_examples / config.rounds)
        sample_rates[teacher, label] = target_count * class_prior / num_candidates
    sample_rate = F.get(
        F.lit(sample_rates.ravel().tolist()), F.expr("2 * teacher + label")
    )
    sample_hash = F.xxhash64(
        F.lit(config.seed), F.lit(round_index), "teacher", "doc_id", *VIEWS
    )
    sampled = confident.withColumn("lot", sample_hash).filter(
        F.col("lot") / 2.0**64 + 0.5 < sample_rate
    )
    sampled = sampled.distinct().toArrow().sort_by("lot")
    teachers = sampled["teacher"].to_numpy()
    for teacher in np.unique(teachers):
        defect_index, view_index = divmod(teacher, len(VIEWS))
        pseudo_labelled = sampled.filter(teachers == teacher)
        views = [to_feature_matrix(pseudo_labelled[name]) for name in VIEWS]
        learners[defect_index].hand_over(
            view_index, views, pseudo_labelled["label"].to_numpy()
        )


def _select_view_features(
    feature_indices: np.ndarray, views: list[np.ndarray]
) -> list[np.ndarray]:
    content, metadata = views
    return [content[:, feature_indices], metadata]


def _compute_view_logits(model: DefectModel, views: list[np.ndarray]) -> np.ndarray:
    return np.transpose(
        list(
            map(
                logistic.log_odds,
                model.weights,
                _select_view_features(model.reads, views),
            )
        )
    )


def _predict_view_probabilities(
    piece: pa.RecordBatch, models: list[DefectModel | None]
) -> list:
    views = [to_feature_matrix(piece[view]) for view in VIEWS]
    zero_logits = np.zeros((piece.num_rows, len(VIEWS)))
    logits = [
        _compute_view_logits(model, views) if model else zero_logits for model in models
    ]
    return [list(logistic.sigmoid(np.hstack(logits)))]


def _predict_blended_probabilities(piece: pa.RecordBatch, model: QualityModel) -> list:
    views = [to_feature_matrix(view) for view in compute_views(piece, model.cues)]
    return [
        (
            logistic.sigmoid(
                logistic.log_odds(
                    defect_model.blend, _compute_view_logits(defect_model, views)
                )
            ).round(6)
            if defect_model
            else np.zeros(piece.num_rows)
        )
        for defect_model in model.flaws.values()
    ]
