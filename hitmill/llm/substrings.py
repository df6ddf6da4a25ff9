"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

1. **Anchors.** Every window of ``min_words`` words selects its n-gram with the minimum hash
   (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor and
   neighbouring windows usually do, so few anchors are shuffled and no duplicate is missed.
2. **Seeds.** Each document containing an anchor is joined with the anchor's ``lead``, the earliest
   document that contains it. Seeds that are adjacent in both documents form a chain.
3. **Extension.** At the ends of a chain, both documents emit the anchor's context: the words on
   either side, up to the bounds of the windows that selected it. The match is extended word by
   word in both directions and is accepted if it has at least ``min_words`` words.
4. **Uncovered windows.** Two documents may match each other where both differ from the lead. To
   avoid a pairwise comparison of all documents that share an anchor, the windows not covered by an
   extension are compared in a second pass.
5. **Removal.** Each document's matches are merged into maximal spans, which are removed.

The texts are compressed and shuffled once. To avoid skew, a hot anchor (one found in very many
documents) is salted into buckets, each with its own lead. Those leads are compared in step 4.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.arrays import merge_spans, find_runs
from hitmill.llm.batches import add_columns, flat_map_batches
from hitmill.llm.columns import lane, unique_column_name, word_count
from hitmill.llm.words import TokenizedTexts
from hitmill.operators.reuse import add_optimizer_barrier, repartition_for_reuse

MIN_WORDS = 13
HOT_ANCHOR_THRESHOLD = 10_000

# An anchor found in this many documents of one batch is treated as hot without a global count.
_LOCAL_HOT_ANCHOR_THRESHOLD = 3
_COMPRESSED_CHUNK_BYTES = 2**19
_ANCHOR_SCHEMA = """anchor LONG, at INT, doc_id LONG, variant INT, weight LONG,
    local_lead STRUCT<doc_id: LONG, variant: INT, at: INT>"""
_CONTEXT_SCHEMA = """anchor LONG, doc_id LONG, variant INT, places ARRAY<INT>, before STRING,
    after STRING, crowded BOOLEAN"""
_RESULT_SCHEMA = "text STRING, n_words LONG, n_removed LONG, repeats ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int | None = None,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove passages of ``min_words`` or more words that occur in a document with a smaller id.

    Text is split on ASCII whitespace and words are compared exactly, always against the original
    input. All rows are returned, with the deduplicated ``text``, the original ``n_words``,
    ``n_removed`` and ``repeats`` (the removed spans, as code point offsets into the original text).
    ``anchor_words`` (default: half of ``min_words``) and ``crowd`` (the document count at which an
    anchor is considered hot and salted) affect only performance.

    Null text stays null and has no words. Long texts are not truncated. Repeats within a single
    document are kept. Rows that share an id are processed independently, and none counts as earlier
    than another. Rows with a null id are left unchanged and never cause removals from other rows.
    """
    anchor_words = (min_words + 1) // 2 if anchor_words is None else anchor_words
    if not 1 <= anchor_words <= min_words or crowd < 2:
        raise ValueError(
            "anchor_words must lie between 1 and min_words, and crowd be at least 2"
        )
    winnow_params = {"min_words": min_words, "anchor_words": anchor_words}

    texts = _prepare_texts(docs)
    chain_ends = _find_chain_ends(
        _find_seeds(texts, crowd, winnow_params), **winnow_params
    )
    extended_seeds = _extend_seeds(
        _get_anchor_contexts(texts, chain_ends, winnow_params)
    )
    matches = (
        _find_long_matches(chain_ends, extended_seeds, **winnow_params)
        .union(
            _find_duplicate_windows(
                _find_uncovered_windows(extended_seeds, **winnow_params), min_words
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_list("match").alias("matches"))
    )

    payload_col = unique_column_name(docs, "found")
    payload = F.expr(
        "struct(packed, filter(matches, match -> match.variant = variant) AS matches)"
    )
    matched = texts.join(matches, "doc_id", "left").select(
        "row.*", payload.alias(payload_col)
    )
    inputs = {name: F.col(payload_col)[name] for name in ("packed", "matches")}
    deduplicated = add_columns(
        matched, inputs, _remove_matches, _RESULT_SCHEMA, _COMPRESSED_CHUNK_BYTES
    ).drop(payload_col)
    null_id_defaults = {
        "n_words": word_count(F.col("text")),
        "n_removed": F.lit(0),
        "repeats": F.array(),
    }
    return deduplicated.union(
        docs.filter("doc_id IS NULL").withColumns(null_id_defaults)
    )


def winnow(
    words: TokenizedTexts, min_words: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash and word position, and the span of the windows that selected it."""
    hashes = words.window_hashes(anchor_words)
    # Pack the position into the low 32 bits to break ties leftmost-first and recover the argmin.
    sort_keys = (hashes >> 32 << 32) | np.arange(len(words), dtype=np.uint64)
    min_keys = sort_keys.copy()
    for offset in range(1, min(min_words - anchor_words + 1, len(words))):
        np.minimum(min_keys[:-offset], sort_keys[offset:], out=min_keys[:-offset])
    window_starts = words.window_starts(min_words)
    min_positions = min_keys[window_starts].astype(np.uint32).astype(np.int64)
    run_starts, run_ends = find_runs(min_positions)
    positions = min_positions[run_starts]
    return (
        hashes[positions].view(np.int64),
        positions,
        window_starts[run_starts],
        window_starts[run_ends - 1] + min_words,
    )


def _compress_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the compressed text (``packed``) and a ``row`` struct of other columns."""
    row_struct = F.struct("*").withField("text", F.lit(""))
    rows = docs.select("doc_id", "text", row_struct.alias("row"))
    return add_columns(
        rows, {"text": F.col("text")}, _compress_batch, "packed BINARY"
    ).drop("text")


def _compress_batch(piece: pa.RecordBatch) -> list:
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = piece["text"].cast(pa.large_binary()).to_pylist()
    return [[None if text is None else compress(text) for text in texts]]


def _decompress_batch(piece: pa.RecordBatch) -> list[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        decompress(compressed) if compressed else b""
        for compressed in piece["packed"].to_pylist()
    ]


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Compress the documents and shuffle them once for reuse by all steps.

    ``variant`` numbers the rows that share an id. The sort keeps batch boundaries, and therefore
    shuffle routing, deterministic when a task is retried.
    """
    variant = F.row_number().over(Window.partitionBy("doc_id").orderBy("packed"))
    return repartition_for_reuse(_compress_documents(docs), "doc_id").withColumn(
        "variant", variant
    )


def _find_seeds(
    texts: DataFrame, crowd: int, winnow_params: dict[str, int]
) -> DataFrame:
    """Return the anchors that are hot or also occur in an earlier document, with their ``lead``."""
    anchors = flat_map_batches(
        texts.select("doc_id", "variant", "packed"),
        partial(_extract_anchors, crowd=crowd, **winnow_params),
        _ANCHOR_SCHEMA,
        _COMPRESSED_CHUNK_BYTES,
    )
    anchor_window = Window.partitionBy("anchor", "aside")
    earliest_occurrence = F.min(F.struct("doc_id", "variant", "at")).over(anchor_window)
    return (
        anchors.withColumn("aside", F.expr("IF(local_lead IS NULL, NULL, doc_id)"))
        .withColumn("holders", F.sum("weight").over(anchor_window))
        .filter("holders > 1")
        .withColumn("lead", F.coalesce("local_lead", earliest_occurrence))
        .selectExpr(
            "anchor",
            "at",
            "doc_id",
            "variant",
            "lead",
            f"holders >= {crowd} AS crowded",
        )
        .filter("doc_id > lead.doc_id OR crowded")
    )


def _extract_anchors(
    piece: pa.RecordBatch, crowd: int, min_words: int, anchor_words: int
) -> list:
    """Return each document's distinct anchors. ``at`` is null if the anchor repeats within it.

    If an anchor is hot within this batch, one row represents all documents that contain it. The
    other rows use that row as their lead and are partitioned separately, which avoids hot keys.
    """
    words = TokenizedTexts(_decompress_batch(piece))
    anchors, positions, _, _ = winnow(words, min_words, anchor_words)
    distinct_anchors, anchor_indices = np.unique(anchors, return_inverse=True)
    anchor_indices, positions = np.divmod(
        np.sort(anchor_indices * len(words) + positions), max(len(words), 1)
    )
    run_starts, run_ends = find_runs(
        anchor_indices * piece.num_rows + words.owner[positions]
    )
    anchor_indices = anchor_indices[run_starts]
    row_indices = words.owner[positions[run_starts]]
    occurrences = {
        "doc_id": piece["doc_id"].take(row_indices),
        "variant": piece["variant"].take(row_indices),
        "at": pa.array(
            positions[run_starts] - words.first[row_indices],
            pa.int32(),
            mask=run_ends - run_starts > 1,
        ),
    }
    run_starts, run_ends = find_runs(anchor_indices)
    lead_indices = run_starts[anchor_indices]
    is_hot = (run_ends - run_starts >= _LOCAL_HOT_ANCHOR_THRESHOLD)[anchor_indices]
    has_local_lead = is_hot & (lead_indices != np.arange(len(anchor_indices)))
    local_leads = (
        pa.record_batch(occurrences)
        .to_struct_array()
        .take(pa.array(lead_indices, mask=~has_local_lead))
    )
    doc_ids, variants, positions = occurrences.values()
    return [
        distinct_anchors[anchor_indices],
        positions,
        doc_ids,
        variants,
        np.where(is_hot, crowd, 1),
        local_leads,
    ]


def _find_chain_ends(seeds: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return unchained seeds and those whose windows may cross their chain's ``start`` or ``end``."""
    aligned_seeds = seeds.selectExpr(
        "anchor",
        "at",
        "doc_id",
        "lead.doc_id AS lead_id",
        "IF(doc_id > lead.doc_id, at - lead.at, NULL) AS shift",
        "variant",
        "lead.variant AS lead_variant",
        "crowded",
    )
    alignment_keys = ["doc_id", "variant", "lead_id", "lead_variant", "shift"]
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("at")
    is_adjacent = F.col("at") - F.lag("at").over(alignment_window) <= anchor_words
    context_words = min_words - anchor_words
    return (
        repartition_for_reuse(aligned_seeds, "doc_id")
        .withColumn(
            "opens",
            F.when(is_adjacent | F.col("shift").isNull(), None).otherwise(F.col("at")),
        )
        .withColumn(
            "start",
            F.max("opens").over(
                alignment_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "end",
            F.max("at").over(Window.partitionBy(*alignment_keys, "start"))
            + anchor_words,
        )
        .filter(
            f"start IS NULL OR at - {context_words} <= start OR at + {min_words} > end"
        )
    )


def _get_anchor_contexts(
    texts: DataFrame, chain_ends: DataFrame, winnow_params: dict[str, int]
) -> DataFrame:
    """Return every occurrence of the chain-end anchors, with context, in a document and its lead."""
    requested_anchors = (
        chain_ends.selectExpr(
            "explode(IF(crowded, array(doc_id), array(doc_id, lead_id))) AS doc_id",
            "struct(anchor, crowded) AS wanted",
        )
        .groupBy("doc_id")
        .agg(F.collect_set("wanted").alias("wanted"))
    )
    candidate_docs = texts.join(requested_anchors, "doc_id").select(
        "doc_id", "variant", "packed", "wanted"
    )
    return flat_map_batches(
        candidate_docs,
        partial(_extract_contexts, **winnow_params),
        _CONTEXT_SCHEMA,
        _COMPRESSED_CHUNK_BYTES,
    )


def _extract_contexts(piece: pa.RecordBatch, min_words: int, anchor_words: int) -> list:
    words = TokenizedTexts(_decompress_batch(piece))
    winnowed = winnow(words, min_words, anchor_words)
    requested_anchors, is_hot = map(np.asarray, piece["wanted"].flatten().flatten())
    is_requested = np.isin(winnowed[0], requested_anchors)
    anchors, positions, starts, ends = (values[is_requested] for values in winnowed)
    row_indices = words.owner[positions]
    contexts = words.phrases(starts, positions), words.phrases(
        positions + anchor_words, ends
    )
    # Emit each distinct anchor and context once per document, with a list of its positions.
    positions_by_seed = defaultdict(list)
    for *seed, position in zip(
        anchors.tolist(),
        row_indices.tolist(),
        *contexts,
        positions - words.first[row_indices],
    ):
        positions_by_seed[tuple(seed)].append(position)
    anchors, row_indices, before, after = (
        zip(*positions_by_seed) if positions_by_seed else [()] * 4
    )
    row_indices = pa.array(row_indices, pa.int64())
    return [
        anchors,
        piece["doc_id"].take(row_indices),
        piece["variant"].take(row_indices),
        list(positions_by_seed.values()),
        _to_unvalidated_strings(before),
        _to_unvalidated_strings(after),
        np.isin(anchors, requested_anchors[is_hot]),
    ]


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``, the number of context words on each side that match the lead.

    The contexts become word arrays ordered outwards from the anchor. The lead of a salt bucket may
    not be the earliest document overall, so its document is marked as unmatched (-1) for now.
    """
    salt = F.when(F.col("crowded"), lane(seeds.sparkSession, F.col("doc_id")))
    anchor_window = Window.partitionBy("anchor", salt).orderBy(
        "doc_id", "before", "after"
    )
    lead = F.first(F.struct("doc_id", "before", "after"))
    with_lead = seeds.withColumn(
        "lead", lead.over(anchor_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    is_bucket_lead = F.expr("crowded AND doc_id = lead.doc_id")

    def split_context(side: str, context: Column) -> Column:
        tokens = F.when(context == "", F.array()).otherwise(F.split(context, " "))
        return F.reverse(tokens) if side == "before" else tokens

    def match_length(side: str) -> Column:
        context = F.col(side)
        lead_context = F.col("lead")[side]
        is_equal = F.zip_with(
            split_context(side, context),
            split_context(side, lead_context),
            lambda a, b: a.eqNullSafe(b),
        )
        return (
            F.when(is_bucket_lead, -1)
            .when(context == lead_context, F.size(split_context(side, context)))
            .otherwise(F.array_position(is_equal, False).cast("int") - 1)
        )

    return with_lead.select(
        "anchor",
        "doc_id",
        "variant",
        "places",
        F.expr("doc_id > lead.doc_id AS follows"),
        (is_bucket_lead | F.expr("before != lead.before OR after != lead.after")).alias(
            "differs"
        ),
        match_length("before").alias("left"),
        match_length("after").alias("right"),
        split_context("before", F.col("before")).alias("before"),
        split_context("after", F.col("after")).alias("after"),
    )


def _find_long_matches(
    chain_ends: DataFrame, extended_seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the chains and extensions that span at least ``min_words`` words."""
    chains = _build_matches(
        chain_ends.filter("at = start"), "array(at)", "0", "end - start"
    )
    extensions = _build_matches(
        extended_seeds.filter("follows"),
        "places",
        "left",
        f"left + {anchor_words} + right",
    )
    return add_optimizer_barrier(chains.union(extensions), "match").filter(
        f"match.length >= {min_words}"
    )


def _build_matches(
    df: DataFrame, positions_expr: str, left_expr: str, length_expr: str
) -> DataFrame:
    """Build a ``match`` of ``length`` words, starting ``left`` words before each of its ``places``."""
    match_expr = f"struct(variant, {positions_expr} AS places, {left_expr} AS left, {length_expr} AS length) AS match"
    return df.selectExpr("doc_id", match_expr)


def _find_uncovered_windows(
    extended_seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the windows that extend past a seed's match, keyed by hashes ``anchor`` and ``rest``."""
    context_words = min_words - anchor_words
    uncovered_offsets_expr = f"""filter(
        sequence({context_words} - size(after), size(before)), n -> n > left OR {context_words} - n > right
    )"""
    return (
        extended_seeds.filter("differs")
        .selectExpr("*", f"explode_outer({uncovered_offsets_expr}) AS n")
        .filter("n IS NOT NULL")
        .selectExpr(
            "anchor",
            f"xxhash64(n, slice(before, 1, n), slice(after, 1, {context_words} - n)) AS rest",
            "doc_id",
            "variant",
            "places",
            "n AS left",
        )
    )


def _find_duplicate_windows(uncovered_windows: DataFrame, min_words: int) -> DataFrame:
    """Find windows that occur in an earlier document, first per salt bucket, then across buckets."""

    def flag_duplicates(df: DataFrame, *extra_keys: Column) -> DataFrame:
        min_doc_id = F.min("doc_id").over(
            Window.partitionBy("rest", "anchor", *extra_keys)
        )
        return df.withColumn("follows", F.col("doc_id") > min_doc_id)

    within_buckets = flag_duplicates(
        uncovered_windows, lane(uncovered_windows.sparkSession, F.col("doc_id"))
    )
    across_buckets = flag_duplicates(within_buckets.filter("NOT follows"))
    return _build_matches(
        within_buckets.union(across_buckets).filter("follows"),
        "places",
        "left",
        str(min_words),
    )


def _remove_matches(piece: pa.RecordBatch) -> list:
    texts = _decompress_batch(piece)
    words = TokenizedTexts(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    removed_spans = [[] for _ in texts]
    for row in np.flatnonzero(piece["matches"].value_lengths().fill_null(0)):
        starts, ends = _merge_match_spans(piece["matches"][row].values)
        removed_counts[row] = np.sum(ends - starts)
        removed_spans[row] = words.char_spans(row, starts, ends)
        texts[row] = _remove_spans(texts[row], words.byte_spans(row, starts, ends))
    not_null_mask = piece["packed"].is_valid().to_pylist()
    cleaned_texts = _to_unvalidated_strings(
        text if not_null else None for text, not_null in zip(texts, not_null_mask)
    )
    return [cleaned_texts, words.counts, removed_counts, removed_spans]


def _merge_match_spans(matches: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Merge a document's matches into maximal word spans."""
    _, positions, left_offsets, lengths = matches.flatten()
    occurrence_counts = positions.value_lengths().to_numpy()
    starts = positions.flatten().to_numpy() - np.repeat(
        left_offsets.to_numpy(), occurrence_counts
    )
    return merge_spans(
        starts, starts + np.repeat(lengths.to_numpy(), occurrence_counts)
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span and the whitespace after it (also before it, if the span ends the text)."""
    starts, ends = zip(*spans)
    segments = [
        text[end:start].lstrip() for end, start in zip(ends, [*starts[1:], len(text)])
    ]
    cleaned_text = text[: starts[0]] + b"".join(segments)
    return cleaned_text if segments[-1] else cleaned_text.rstrip()


def _to_unvalidated_strings(values) -> pa.Array:
    """View bytes as Arrow strings. Spark strings may hold invalid UTF-8, which must be preserved."""
    return pa.array(list(values), pa.binary()).view(pa.string())
