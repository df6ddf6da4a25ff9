"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram is encoded by binding (multiplying)
its letter vectors, each rotated by its distance from the end to preserve order. A text or language
is encoded as the bundle (weighted sum) of its trigram vectors. Each text is assigned the language
whose bundle has the highest cosine similarity.

Vectors are bit-packed, so binding is an XOR. They are derived from a hash of the letter, which
supports every script without shipping a lookup table. Each distinct trigram is encoded once and
weighted by the rounded square root of its count, so that very frequent trigrams do not dominate.
"""

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import find_runs
from hitmill.llm.batches import add_columns, flat_map_batches
from hitmill.llm.words import encode_utf8

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")

# Bundling costs O(texts * trigrams * dimensions), so small batches of texts are cheapest.
_SCORING_CHUNK_BYTES = 2**18
_TRIGRAM_BATCH_SIZE = 256


class LanguageProfiles(NamedTuple):
    """Sorted ``languages`` and a ``prototypes`` matrix with one row per language."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Build a prototype vector for each ``lang`` from all of its ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Only the prototypes are collected to the driver. Raises ``ValueError`` if there are more than
    ``max_languages`` of them.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")
    labelled = docs.filter("lang IS NOT NULL").select("lang", "text")
    counts = (
        flat_map_batches(
            labelled, _count_language_trigrams, "lang STRING, trigram LONG, n LONG"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
    )
    bundles = flat_map_batches(
        counts,
        partial(_bundle_by_language, dimensions=dimensions),
        "lang STRING, bundle ARRAY<LONG>",
    )
    profile_rows = (
        bundles.selectExpr("lang", "posexplode(bundle) AS (axis, value)")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(axis, value))).value AS prototype"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    prototypes = np.array([row.prototype for row in profile_rows], float).reshape(
        -1, dimensions
    )
    return LanguageProfiles([row.lang for row in profile_rows], prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the nearest language as ``lang_pred`` and its cosine similarity as ``score``.

    Negative scores are clipped to 0, and ties are broken alphabetically. Only ``text`` is read,
    without truncation, and rows are scored independently. A text that is null or has no letters
    gets ``und`` with score 0, as does every text if ``profiles`` has no languages.
    """
    predict = partial(_predict_nearest_language, profiles=profiles)
    schema = "lang_pred STRING, score DOUBLE"
    return add_columns(
        docs, {"text": F.col("text")}, predict, schema, _SCORING_CHUNK_BYTES
    )


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return the letter's random vector, packed eight signs per byte. A set bit represents -1."""
    return np.frombuffer(
        hashlib.shake_128(b"%d" % code_point).digest(dimensions // 8), np.uint8
    )


def _count_trigrams(
    texts: pa.Array, text_group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count trigrams per group of texts, returning arrays of group ids, trigrams and counts.

    Letters are lower-cased, and each run of other characters is treated as one word boundary.
    """
    padded = [f" {text.decode(errors='replace')} " for text in encode_utf8(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    lowercase_table = np.full(code_points.max() + 1, _WORD_BOUNDARY, np.int32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_table.take(code_points)
    group_ids = np.repeat(
        text_group_ids.astype(np.int32), [len(text) for text in padded]
    )
    is_letter = letters != _WORD_BOUNDARY
    is_middle_letter = is_letter[1:-1]
    # Each trigram is centred on a letter, so no trigram spans two words or two texts.
    trigrams = letters[:-2][is_middle_letter].astype(np.int64)
    for next_letters in (letters[1:-1], letters[2:]):
        trigrams <<= _CODE_POINT_BITS
        trigrams |= next_letters[is_middle_letter]
    encoded = pa.array(trigrams).dictionary_encode()
    num_groups = int(text_group_ids.max()) + 1
    keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * num_groups
        + group_ids[1:-1][is_middle_letter]
    )
    run_starts, run_ends = find_runs(keys)
    trigram_indices, group_ids = np.divmod(keys[run_starts], num_groups)
    return (
        group_ids,
        encoded.dictionary.to_numpy()[trigram_indices],
        run_ends - run_starts,
    )


def _make_trigram_encoder(trigrams: np.ndarray, dimensions: int):
    """Return a function that encodes a slice of ``trigrams`` as one row of bits per trigram."""
    shifts = _CODE_POINT_BITS * np.arange(3)
    letters, letter_indices = np.unique(
        (trigrams >> shifts[:, None]) % 2**_CODE_POINT_BITS, False, True
    )
    vectors = np.array(
        [letter_vector(letter, dimensions) for letter in letters.tolist()]
    )
    last, middle, first = (np.roll(vectors, rotation, axis=-1) for rotation in range(3))

    def encode(batch_slice: slice) -> np.ndarray:
        c, b, a = letter_indices[:, batch_slice]
        return np.unpackbits(first[a] ^ middle[b] ^ last[c], axis=1)

    return encode


def _bundle_trigrams(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Compute one bundle vector per group from the counts of its distinct trigrams."""
    order = np.argsort(trigrams)
    group_ids = group_ids[order]
    weights = np.rint(np.sqrt(counts[order]))
    run_starts, run_ends = find_runs(trigrams[order])
    trigram_indices = np.repeat(np.arange(len(run_starts)), run_ends - run_starts)
    encode = _make_trigram_encoder(trigrams[order[run_starts]], dimensions)
    totals = np.bincount(group_ids, weights, num_groups)
    # Pick a dtype that keeps integer sums exact, so results do not depend on how texts are batched.
    dtype = np.float32 if totals.max() < 2**24 else np.float64
    negative_sums = np.zeros((num_groups, dimensions), dtype)
    for start in range(0, len(run_starts), _TRIGRAM_BATCH_SIZE):
        bits = encode(slice(start, start + _TRIGRAM_BATCH_SIZE))
        entries = slice(run_starts[start], run_ends[start + len(bits) - 1])
        weight_matrix = np.zeros((num_groups, len(bits)), dtype)
        weight_matrix[group_ids[entries], trigram_indices[entries] - start] = weights[
            entries
        ]
        negative_sums += weight_matrix @ bits.astype(dtype)
    return totals[:, None] - 2.0 * negative_sums


def _count_language_trigrams(piece: pa.RecordBatch) -> list:
    languages = piece["lang"].dictionary_encode()
    language_ids, trigrams, counts = _count_trigrams(
        piece["text"], languages.indices.to_numpy()
    )
    return [languages.dictionary.take(language_ids), trigrams, counts]


def _bundle_by_language(piece: pa.RecordBatch, dimensions: int) -> list:
    languages = piece["lang"].dictionary_encode()
    arrays = (
        column.to_numpy()
        for column in (languages.indices, piece["trigram"], piece["n"])
    )
    bundles = _bundle_trigrams(*arrays, len(languages.dictionary), dimensions)
    return [languages.dictionary, list(bundles.astype(np.int64))]


def _predict_nearest_language(
    piece: pa.RecordBatch, profiles: LanguageProfiles
) -> list:
    languages, prototypes = profiles
    num_rows = piece.num_rows
    if not languages:
        return [[UNDETERMINED] * num_rows, np.zeros(num_rows)]
    bundles = _bundle_trigrams(
        *_count_trigrams(piece["text"], np.arange(num_rows)),
        num_rows,
        prototypes.shape[1],
    )
    norm_products = np.outer(
        np.linalg.norm(bundles, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    similarities = bundles @ prototypes.T / np.maximum(norm_products, 1)
    nearest = np.array(languages, object)[similarities.argmax(axis=1)]
    return [
        np.where(bundles.any(axis=1), nearest, UNDETERMINED),
        similarities.max(axis=1).clip(0, 1),
    ]
