"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Each text is read once and hashed to 64 bits. Fingerprints are deduplicated before the Hamming
distance search (see ``tries``), and groups are the connected components of the resulting edges.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.batches import add_columns
from hitmill.llm.columns import skew_safe_left_join, unique_column_name
from hitmill.llm.tries import LEAVES_PER_PAIR, find_spanning_edges
from hitmill.llm.words import TokenizedTexts, encode_utf8
from hitmill.operators.graphs import connected_components
from hitmill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Composite key that identifies and orders documents, even if their ids are null or duplicated.
_DOC_KEY_EXPR = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS variant)"


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint ``fingerprint`` column, the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. The words of a shingle are joined by
    spaces, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` forms a
    single shingle. Null text and text without words get the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return add_columns(
        docs, {"text": F.col("text")}, fingerprint_fn, "fingerprint LONG"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    leaves_per_pair: int = LEAVES_PER_PAIR,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and ``component_id``
    is the smallest id in the connected component. Null and empty texts are grouped like any other,
    long texts are not truncated, and duplicate rows are preserved. A row with a null id can connect
    other rows but never supplies the group's id, so a group of only such rows has a null
    ``component_id``.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    groups = _group_fingerprints(fingerprints, max_distance, leaves_per_pair)
    return skew_safe_left_join(
        fingerprints,
        groups.selectExpr("fingerprint", "first.doc_id AS component_id"),
        {"fingerprint": F.col("fingerprint")},
        F.col("identity"),
    ).select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    leaves_per_pair: int = LEAVES_PER_PAIR,
) -> DataFrame:
    """Keep only the row with the smallest id in each group (see ``find_near_duplicate_groups``).

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    groups = _group_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance, leaves_per_pair
    )
    key_col = unique_column_name(docs, "identity")
    row_num_col = unique_column_name(docs, "copy")
    # Cast the struct key to a string so that the join and the deduplication share one shuffle.
    canonical_keys = groups.filter("own = first").select(
        F.col("first").cast("string").alias(key_col)
    )
    return (
        docs.withColumn(key_col, F.expr(_DOC_KEY_EXPR).cast("string"))
        .join(canonical_keys, key_col)
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_num_col) == 1)
        .drop(key_col, row_num_col)
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select(F.expr(_DOC_KEY_EXPR).alias("identity"), "text")
    return materialize(
        with_fingerprint(texts, shingle_words).drop("text"), "fingerprints"
    )


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, leaves_per_pair: int
) -> DataFrame:
    """Return the minimum document key of each fingerprint (``own``) and of its group (``first``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("own")),
        "distinct-fingerprints",
    )
    edges = find_spanning_edges(distinct_fingerprints, max_distance, leaves_per_pair)
    symmetric_edges = edges.selectExpr(
        "stack(2, node, target, target, node) AS (node, target)"
    )
    components = connected_components(symmetric_edges.distinct()).toDF(
        "fingerprint", "component"
    )
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint"), "linked-fingerprints"
    )
    min_keys = members.groupBy("component").agg(F.min("own").alias("first"))
    with_min_key = skew_safe_left_join(
        members, min_keys, {"component": F.col("component")}, F.col("fingerprint")
    )
    return distinct_fingerprints.join(
        with_min_key.select("fingerprint", "first"), "fingerprint", "left"
    ).selectExpr("fingerprint", "own", "coalesce(first, own) AS first")


def _compute_fingerprints(piece: pa.RecordBatch, shingle_words: int) -> list:
    words = TokenizedTexts(encode_utf8(piece["text"]), lower=True)
    starts, ends = words.shingles(shingle_words)
    hashes = map(xxhash.xxh64_intdigest, words.phrases(starts, ends), repeat(HASH_SEED))
    hash_bytes = (
        np.fromiter(hashes, np.uint64, len(starts)).view(np.uint8).reshape(-1, 8)
    )
    row_indices = words.owner[starts]
    num_rows = piece.num_rows
    # Building a histogram per byte takes an eighth of the work of counting individual bits.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bin_offsets = row_indices * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=num_rows * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(num_rows, 256) @ bit_table for histogram in histograms]
    )
    majority_bits = (
        2 * bit_counts > np.bincount(row_indices, minlength=num_rows)[:, None]
    )
    return [np.packbits(majority_bits, axis=1).view(np.int64).ravel()]
