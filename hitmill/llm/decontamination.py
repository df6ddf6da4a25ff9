"""Detect benchmark contamination in training documents by n-gram matching.

All n-grams of the normalised benchmark are loaded into an Aho-Corasick automaton, which scans each
text once without a shuffle. It matches on words rather than characters, encoding each word as two
symbols. This keeps the automaton small, and a match position gives a word index that can be mapped
back to the original text.

A benchmark with too many n-grams for one automaton is sharded, at the cost of one scan per shard.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import merge_spans
from hitmill.llm.batches import add_columns, flat_map_batches
from hitmill.llm.columns import skew_safe_left_join, unique_column_name
from hitmill.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, encode_utf8
from hitmill.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# An automaton uses about 2 KB of memory per n-gram, in every Python worker.
WINDOWS_PER_AUTOMATON = 200_000

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_HITS_SCHEMA = f"n_words LONG, n_hit LONG, item_ids ARRAY<STRING>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    windows_per_automaton: int = WINDOWS_PER_AUTOMATON,
) -> DataFrame:
    """Flag the words in each document that match an n-gram of a benchmark item.

    ``benchmark`` must have ``item_id`` and the ``fields`` columns, such as a question and an
    answer. Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. An
    n-gram, or window, is ``window_words`` consecutive words of a field, or the whole field if it is
    shorter.

    Adds ``n_words``, ``n_hit``, the sorted matching ``item_ids`` (as strings), the merged matches
    as ``word_spans`` (word offsets) and ``spans`` (code point offsets in the original text), and
    ``contaminated``, which is true if there are hits and they cover at least ``min_hit_percent``
    percent of the words.

    Null texts and fields have no words, and long ones are not truncated. Rows are evaluated
    independently. Items with the same id are treated as one item; an item with a null id produces
    hits but is omitted from ``item_ids``.
    """
    benchmark_texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    extract_ngrams = partial(_extract_ngrams, window_words=window_words)
    ngrams, metrics = materialize_with_metrics(
        flat_map_batches(
            benchmark_texts, extract_ngrams, "item_id STRING, window BINARY"
        ).distinct(),
        "windows",
        windows=F.count("*"),
    )
    num_shards = max(math.ceil(metrics["windows"] / windows_per_automaton), 1)
    final_shard, *other_shards = (
        ngrams.filter(f"pmod(xxhash64(item_id, window), {num_shards}) = {shard_id}")
        for shard_id in range(num_shards)
    )
    inputs = {"text": F.col("text")}
    prior_hits_col = unique_column_name(docs, "earlier")
    if other_shards:
        join_key = F.md5("text")
        hits = _find_hits_by_text(docs, join_key, other_shards).toDF(
            "digest", prior_hits_col
        )
        docs = skew_safe_left_join(docs, hits, {"digest": join_key}, F.col("doc_id"))
        inputs["earlier"] = F.col(prior_hits_col)
    scanned = add_columns(
        docs,
        inputs,
        partial(_scan_batch, shared=_broadcast_automaton(final_shard)),
        _HITS_SCHEMA,
    )
    is_contaminated = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
    )
    return scanned.drop(prior_hits_col).withColumn("contaminated", is_contaminated)


def _extract_ngrams(piece: pa.RecordBatch, window_words: int) -> list:
    words = TokenizedTexts(encode_utf8(piece["text"]), LETTERS_AND_DIGITS, lower=True)
    starts, ends = words.shingles(window_words)
    return [
        piece["item_id"].take(words.owner[starts]),
        list(words.phrases(starts, ends)),
    ]


def _find_hits_by_text(
    docs: DataFrame, digest: Column, shards: list[DataFrame]
) -> DataFrame:
    """Scan the texts against one n-gram shard at a time and aggregate the hits by text digest."""
    texts = docs.select(digest.alias("digest"), "text")
    shard_hits = []
    for shard in shards:
        shared = _broadcast_automaton(shard)
        hits = add_columns(
            texts,
            {"text": F.col("text")},
            partial(_scan_batch, shared=shared),
            _HITS_SCHEMA,
        )
        hits = hits.filter("n_hit > 0").select("digest", "item_ids", "word_spans")
        shard_hits.append(materialize(hits.distinct(), "hits"))
        shared.destroy()
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("item_ids", "word_spans")
    ]
    return (
        reduce(DataFrame.union, shard_hits).groupBy("digest").agg(F.struct(*agg_exprs))
    )


def _broadcast_automaton(ngrams: DataFrame) -> Broadcast:
    """Broadcast 1-based word ids and an automaton that yields each match's length and item ids."""
    items_by_ngram, vocab = defaultdict(set), {}
    for item_id, ngram in ngrams.collect():
        word_ids = tuple(
            vocab.setdefault(w, len(vocab) + 1) for w in bytes(ngram).split()
        )
        items_by_ngram[word_ids].add(item_id)
    automaton = ahocorasick.Automaton()
    for word_ids, item_ids in items_by_ngram.items():
        pattern = _encode_word_ids(np.array(word_ids), len(vocab))
        automaton.add_word(pattern, (len(word_ids), tuple(item_ids - {None})))
    automaton.make_automaton()
    return ngrams.sparkSession.sparkContext.broadcast((vocab, automaton))


def _encode_word_ids(word_ids: np.ndarray, max_id: int) -> str:
    """Encode each id as two symbols from disjoint alphabets, so matches are word-aligned."""
    base = math.isqrt(max_id) + 1
    digits = np.stack([1 + word_ids % base, 1 + base + word_ids // base], axis=1)
    return digits.astype("<u2").tobytes().decode("utf-16-le")


def _scan_batch(piece: pa.RecordBatch, shared: Broadcast) -> list:
    vocab, automaton = shared.value
    words = TokenizedTexts(encode_utf8(piece["text"]), LETTERS_AND_DIGITS, lower=True)
    unique_words, word_indices = words.vocabulary()
    word_ids = np.array([vocab.get(word, 0) for word in unique_words], np.int32)
    symbols = _encode_word_ids(word_ids[word_indices], len(vocab))
    has_prior_hits = "earlier" in piece.column_names
    prior_hits_by_row = (
        piece["earlier"].to_pylist() if has_prior_hits else [None] * piece.num_rows
    )

    results = []
    for row, prior_hits in enumerate(prior_hits_by_row):
        spans, item_ids = [], set()
        if prior_hits:
            spans = [(span["start"], span["end"]) for span in prior_hits["word_spans"]]
            item_ids = set(prior_hits["item_ids"])
        encoded_text = symbols[2 * words.first[row] : 2 * words.first[row + 1]]
        for last_index, (length, matched_ids) in (
            automaton.iter(encoded_text) if vocab else ()
        ):
            end = last_index // 2 + 1
            spans.append((end - length, end))
            item_ids.update(matched_ids)
        results.append(_summarize_hits(words, row, spans, item_ids))
    return [words.counts, *zip(*results)]


def _summarize_hits(
    words: TokenizedTexts, row: int, spans: list[tuple[int, int]], item_ids: set[str]
) -> tuple:
    if not spans:
        return 0, [], [], []
    starts, ends = merge_spans(*np.array(spans).T)
    word_spans = list(zip(starts.tolist(), ends.tolist()))
    return (
        int(np.sum(ends - starts)),
        sorted(item_ids),
        word_spans,
        words.char_spans(row, starts, ends),
    )
