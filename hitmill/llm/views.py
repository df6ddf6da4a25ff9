"""Compute the two feature views of a document used to train the quality classifier.

The *content* view holds style features and the densities of cues: word prefixes associated with a
quality flaw in the labelled examples. The *metadata* view is independent of the vocabulary: it holds
the page's hashed catalogue columns and binned layout statistics. Every feature is in [0, 1] and is
quantized to one byte.
"""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm import text_measures
from hitmill.llm.arrays import find_runs
from hitmill.llm.batches import add_columns, flat_map_batches
from hitmill.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    count_bytes,
    encode_utf8,
)
from hitmill.operators.ranking import top_k_per_group

NUM_STYLE_FEATURES = 11
PREFIX_LENGTHS = range(3, 9)

# Threshold for the likelihood-ratio (G-test) statistic, corresponding to a p-value of about 1e-5.
_MIN_EVIDENCE = 20
_NUM_SHAPE_BINS = 16
_NUM_CATEGORY_BUCKETS = 96


def select_prefix_features(
    examples: DataFrame, num_flaws: int, max_cues: int
) -> list[np.ndarray]:
    """For each flaw, select the word prefixes most significantly associated with positive examples.

    ``examples`` has columns ``text`` and ``labels``, an array with one nullable boolean per flaw.
    """
    # ``a`` and ``b`` count the positive (flawed) and negative examples that contain a prefix.
    texts = examples.select("text", "labels")
    prefix_counts = (
        flat_map_batches(
            texts, _count_prefixes_by_label, "flaw INT, cue LONG, a LONG, b LONG"
        )
        .groupBy("flaw", "cue")
        .agg(F.expr("DOUBLE(sum(a)) AS a"), F.expr("DOUBLE(sum(b)) AS b"))
    )
    label_totals = (
        examples.selectExpr("posexplode(labels) AS (flaw, flawed)")
        .groupBy("flaw")
        .agg(
            F.expr("count_if(flawed) AS all_a"), F.expr("count_if(NOT flawed) AS all_b")
        )
    )

    def entropy_expr(*counts: str) -> str:
        terms = [f"({n}) * ln(greatest({n}, 1))" for n in (" + ".join(counts), *counts)]
        return f"({' - '.join(terms)})"

    entropy_diff = f"{entropy_expr('all_a', 'all_b')} - {entropy_expr('a', 'b')}"
    g_statistic = f"2 * ({entropy_diff} - {entropy_expr('all_a - a', 'all_b - b')})"
    significant_prefixes = (
        prefix_counts.join(F.broadcast(label_totals), "flaw")
        .withColumn("evidence", F.expr(g_statistic))
        .filter(f"a * all_b > 2 * b * all_a AND evidence >= {_MIN_EVIDENCE}")
    )
    top_prefixes = top_k_per_group(
        significant_prefixes, ["flaw"], [F.desc("evidence"), "cue"], max_cues
    ).collect()
    return [
        np.sort(
            np.array([row.cue for row in top_prefixes if row.flaw == flaw], np.int64)
        )
        for flaw in range(num_flaws)
    ]


def get_view_input_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return the inputs to ``compute_views``: the text and the hashed catalogue ``columns``."""
    buckets = [
        F.pmod(F.xxhash64(F.lit(c), F.col(c)), F.lit(_NUM_CATEGORY_BUCKETS))
        for c in columns
    ]
    return {"text": F.col("text"), "slots": F.array(*buckets).cast("ARRAY<INT>")}


def compute_views(piece: pa.RecordBatch, cues: list[np.ndarray]) -> list[pa.Array]:
    """Return the serialized content and metadata views for a batch.

    The content view holds the style features, followed by the densities of each flaw's ``cues``.
    """
    texts = encode_utf8(piece["text"])
    category_buckets = piece["slots"].flatten().to_numpy().reshape(len(texts), -1)
    views = _compute_content_features(texts, cues), _metadata(texts, category_buckets)
    quantized = (np.rint(255 * view.clip(0, 1)).astype(np.uint8) for view in views)
    return [pa.array([row.tobytes() for row in view]) for view in quantized]


def with_views(
    docs: DataFrame, cues: list[np.ndarray], columns: Sequence[str]
) -> DataFrame:
    """Add the two views as the binary columns ``content`` and ``metadata``."""
    compute = partial(compute_views, cues=cues)
    return add_columns(
        docs,
        get_view_input_columns(columns),
        compute,
        "content BINARY, metadata BINARY",
    )


def to_feature_matrix(view: pa.Array) -> np.ndarray:
    """Decode a non-empty serialized view into a feature matrix with one row per document."""
    quantized = np.frombuffer(b"".join(view.to_pylist()), np.uint8)
    return quantized.reshape(len(view), -1) / np.float16(255)


def _encode_prefixes(vocab: list[bytes]) -> np.ndarray:
    """Encode word prefixes as integers, one row per length. A space marks the end of a word."""
    packed = np.array([word[:8] + b" " for word in vocab], "S8").view("<u8")
    return np.array(
        [packed & np.uint64(256**length - 1) for length in PREFIX_LENGTHS]
    ).view(np.int64)


def _count_words(
    words: TokenizedTexts,
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and sparse term counts as arrays of text ID, word ID and count."""
    vocab, word_ids = words.vocabulary()
    pair_keys = np.sort(words.owner * len(vocab) + word_ids)
    run_starts, run_ends = find_runs(pair_keys)
    return (
        vocab,
        *np.divmod(pair_keys[run_starts], max(len(vocab), 1)),
        run_ends - run_starts,
    )


def _count_prefixes_by_label(piece: pa.RecordBatch) -> list:
    """Count the positive and negative examples that contain each word prefix, per flaw."""
    words = TokenizedTexts(encode_utf8(piece["text"]), LETTERS_AND_DIGITS, lower=True)
    vocab, text_ids, word_ids, _ = _count_words(words)
    prefixes, prefix_ids = np.unique(_encode_prefixes(vocab), return_inverse=True)
    pair_keys = np.sort((prefix_ids[:, word_ids] * piece.num_rows + text_ids).ravel())
    prefix_ids, text_ids = np.divmod(pair_keys[find_runs(pair_keys)[0]], piece.num_rows)
    labels = np.array(piece["labels"].to_pylist(), float).T
    positives, negatives = (
        np.concatenate(
            [
                np.bincount(
                    prefix_ids[flaw_labels[text_ids] == value], None, len(prefixes)
                )
                for flaw_labels in labels
            ]
        )
        for value in (1, 0)
    )
    return [
        np.repeat(np.arange(len(labels)), len(prefixes)),
        np.tile(prefixes, len(labels)),
        positives,
        negatives,
    ]


def _compute_content_features(texts: list[bytes], cues: list[np.ndarray]) -> np.ndarray:
    words = TokenizedTexts(texts, LETTERS_AND_DIGITS, lower=True)
    vocab, text_ids, word_ids, counts = _count_words(words)
    lengths = np.fromiter(map(len, vocab), np.int64)[word_ids]
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(text_measures.word_chars(texts), 1)

    def average_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / n_words

    style_features = [
        text_measures.n_capitals(texts) / n_chars,
        text_measures.n_letters(texts) / n_chars,
        count_bytes(texts, string.digits.encode()) / n_chars,
        np.sqrt(text_measures.n_symbols(texts) / n_words),
        np.sqrt(count_bytes(texts, b"!?") / n_words),
        count_bytes(texts, b".,") / n_words,
        average_per_word(counts > 0),
        average_per_word(counts == 1),
        np.sqrt(average_per_word(counts * (counts - 1.0)) / n_words),
        average_per_word(counts * (lengths <= 3)),
        average_per_word(counts * lengths) / 20,
    ]
    prefixes, densities = _encode_prefixes(vocab), []
    for flaw_cues in cues:
        length_indices, pair_indices = np.nonzero(
            np.isin(prefixes, flaw_cues)[:, word_ids]
        )
        cue_indices = np.searchsorted(
            flaw_cues, prefixes[length_indices, word_ids[pair_indices]]
        )
        cue_counts = np.zeros((len(texts), len(flaw_cues)))
        np.add.at(
            cue_counts, (text_ids[pair_indices], cue_indices), counts[pair_indices]
        )
        # Scale so that the feature saturates when a cue matches 1% of the words.
        densities.append(np.sqrt(100 * cue_counts / n_words[:, None]))
    return np.hstack([np.transpose(style_features), *densities])


def _metadata(texts: list[bytes], category_buckets: np.ndarray) -> np.ndarray:
    codec = pa.Codec("lz4_raw")
    sizes = np.array([len(text) + 1 for text in texts])
    layout_stats = [
        np.log2(sizes),
        np.log2(sizes / (count_bytes(texts, b"\n") + 1)),
        sizes / (count_bytes(texts, b" \n") + 1),
        _NUM_SHAPE_BINS
        * np.array([len(codec.compress(text)) for text in texts])
        / (sizes + 32),
    ]
    features = np.zeros(
        (len(texts), _NUM_CATEGORY_BUCKETS + len(layout_stats) * _NUM_SHAPE_BINS)
    )
    bins = np.minimum(np.transpose(layout_stats), _NUM_SHAPE_BINS - 1).astype(int)
    layout_indices = (
        _NUM_CATEGORY_BUCKETS + _NUM_SHAPE_BINS * np.arange(len(layout_stats)) + bins
    )
    np.put_along_axis(
        features, np.hstack([category_buckets, layout_indices]), 1, axis=1
    )
    return features
