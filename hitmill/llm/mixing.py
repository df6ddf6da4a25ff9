"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

The sampling plan is computed from one narrow row per document and has one row per source: its
number of full epochs, and a cutoff on the seeded hash (``lot``) up to which documents are sampled
one extra time. The texts are therefore not shuffled unless the plan is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.columns import skew_safe_left_join, unique_column_name, word_count
from hitmill.operators.ranking import rank_all
from hitmill.operators.running import add_prefix_sum
from hitmill.sources.scratch import materialize, materialize_with_metrics

BROADCAST_THRESHOLD_BYTES = 8 * 2**20

_PLAN_ROW_BYTES = 100


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    ranked = rank_all(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select("source", F.get(weights, weight_index).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Compute how many times each document is sampled into the mix.

    ``budget`` times the total word count is allocated to the sources in proportion to ``weights``
    (``source, weight``). Each source is capped at ``max_epochs`` times its own size. Any excess is
    redistributed to the other sources by weight, or left unused once all are capped.

    Adds the document's ``size`` in words, its source's ``source_size`` and ``target``, its number
    of ``copies``, and ``taken``, the total words in those copies. Each source ends up within half a
    document of its target. The result is deterministic for a given seed.

    A null source is treated as a regular source, and a source without a positive weight is not
    sampled. A null or empty text has size 0, and long texts are counted in full. Duplicate rows are
    counted each time and get the same number of copies. ``doc_id`` may be null.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    size = word_count(F.col("text"))
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source_key = F.struct("source").alias("origin")
    doc_hashes = materialize(
        docs.select(source_key, sample_hash.alias("lot"), size.alias("size")), "lots"
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    sources, metrics = materialize_with_metrics(
        doc_hashes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.expr("DOUBLE(coalesce(weight, 0))"))
        .withColumn("cap", F.col("source_size") * float(max_epochs)),
        "sources",
        words=F.expr("coalesce(sum(source_size), 0)"),
        largest=F.expr("coalesce(max(documents), 0)"),
        plan_bytes=F.expr(
            f"sum(coalesce(octet_length(origin.source), 0) + {_PLAN_ROW_BYTES})"
        ),
    )
    use_broadcast = (metrics["plan_bytes"] or 0) <= broadcast_bytes
    targets = (
        _allocate_word_budget(sources, budget * metrics["words"])
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )
    cutoffs = _find_sampling_cutoffs(
        doc_hashes, targets, metrics["largest"], use_broadcast
    )

    plan_col = unique_column_name(docs, "plan")
    plans = targets.join(cutoffs, "origin", "left").select(
        "origin.source",
        F.struct("source_size", "target", "epochs", "last_lot").alias(plan_col),
    )
    joined = skew_safe_left_join(
        docs,
        materialize(plans, "plans"),
        {"source": F.col("source")},
        sample_hash,
        use_broadcast,
    )
    plan = F.col(plan_col)
    copies = plan["epochs"] + F.when(sample_hash <= plan["last_lot"], 1).otherwise(0)
    new_columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
    }
    return (
        joined.withColumns({**new_columns, "copies": copies})
        .withColumn("taken", F.expr("size * copies"))
        .drop(plan_col)
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a 1-based ``epoch``."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )


def _allocate_word_budget(sources: DataFrame, word_budget: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until convergence."""
    level = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least("cap", F.col("weight") * level))
        level = next_level


def _find_sampling_cutoffs(
    doc_hashes: DataFrame, targets: DataFrame, max_source_docs: int, use_broadcast: bool
) -> DataFrame:
    """Find the hash cutoff at which each source's cumulative word count is closest to ``rest``.

    Documents are accumulated in hash order. For a source with n documents, the prefix sum is
    computed in about sqrt(n) blocks of sqrt(n) documents each.
    """
    block_bits = max(max_source_docs.bit_length() // 2, 1)
    remainders = targets.select("origin", "rest")
    candidates = (
        skew_safe_left_join(
            doc_hashes,
            remainders,
            {"origin": F.col("origin")},
            F.col("lot"),
            use_broadcast,
        )
        .filter("rest > 0")
        .groupBy("origin", "rest", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn("block", F.shiftright("lot", 64 - block_bits))
    )
    return (
        add_prefix_sum(candidates, ["origin"], ["lot"], "size")
        .filter("before + size / 2 < rest")
        .groupBy("origin")
        .agg(F.max("lot").alias("last_lot"))
    )
