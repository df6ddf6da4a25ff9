"""Convert chat logs to training text using only DataFrame operations.

A chat service that logs every request stores a new snapshot each time a conversation grows.
Training on every snapshot would duplicate the opening turns, so only the longest are rendered.

The input has one row per turn: ``conv_id, turn, role, text``. Conversations are compared by hash,
and the text of a short conversation is shuffled once. Long conversations are ranked, hashed and
rendered in parts, so no task has to hold an entire one, regardless of how its turns are numbered.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.operators.ranking import rank_all
from hitmill.operators.running import add_prefix_sum
from hitmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_table,
)

TURNS_PER_PART = 4096
MAX_BROADCAST_IDS = 500_000

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "digest")

# An 88-bit hash of a turn's position and content. Its cumulative sum forms a rolling hash.
_TURN_HASH_EXPR = """CAST(
    CAST(xxhash64(1, place, digest) AS DECIMAL(19, 0)) * 16777216
        + shiftrightunsigned(xxhash64(2, place, digest), 40)
    AS DECIMAL(27, 0)
)"""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Deduplicate conversations and render those that are not a prefix of a longer one.

    Conversations are compared by their (role, text) sequences, regardless of turn numbers. Among
    duplicates the smallest ID is kept, and ``n_copies`` counts them. Returns ``conv_id, part,
    n_copies, n_turns, text, trained_spans``. The spans are the loss mask: code point ranges that
    cover the trained role's text and closing tokens. The first ``turns_per_part`` turns form part
    0; longer conversations continue in additional rows, whose texts concatenate in ``part`` order.
    If more than ``max_broadcast_ids`` conversations are that long, all conversations take the
    long-conversation code path, which affects performance but not the result.

    Null text becomes an empty string, a null role becomes ``unknown``, and text is never truncated.
    Duplicate rows count once. Distinct turns with the same number are all kept and ordered
    deterministically by content, and turns with a null number sort last. Rows with a null
    ``conv_id`` and any extra columns are dropped.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    turns = turns.withColumn(
        "digest", F.expr("unhex(md5(concat(length(role), ':', role, text)))")
    )
    short_df, long_df = _split_by_length(turns, turns_per_part, max_broadcast_ids)
    short_df = _index_short_conversations(short_df)
    long_df = _index_long_conversations(long_df, turns_per_part)
    with temporary_table(
        _with_prefix_hashes(short_df).union(_with_partitioned_prefix_hashes(long_df))
    ) as prefix_hashes:
        maximal_convs = materialize(
            _find_maximal_conversations(prefix_hashes), "maximal"
        )
    parts = long_df.select("conv_id", "part").distinct().join(maximal_convs, "conv_id")
    return _render_conversations(
        short_df.join(maximal_convs, "conv_id"), template
    ).union(_render_conversations(long_df.join(parts, ["conv_id", "part"]), template))


def _split_by_length(
    turns: DataFrame, max_rows: int, max_broadcast_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split turns into conversations known to have at most ``max_rows`` rows, and the rest."""
    long_convs = turns.groupBy("conv_id").count().filter(F.col("count") > max_rows)
    long_ids, metrics = materialize_with_metrics(
        long_convs.select("conv_id"), "long-ids", ids=F.count("*")
    )
    if not metrics["ids"]:
        return turns, turns.limit(0)
    if metrics["ids"] > max_broadcast_ids:
        return turns.limit(0), turns
    long_ids = F.broadcast(long_ids)
    return turns.join(long_ids, "conv_id", "anti"), turns.join(
        long_ids, "conv_id", "semi"
    )


def _index_short_conversations(turns: DataFrame) -> DataFrame:
    """Deduplicate turns of short conversations and add ``part`` and a 0-based index, ``place``."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    return (
        turns.withColumn("place", F.dense_rank().over(turn_window).cast("long") - 1)
        .withColumn(
            "repeated", F.row_number().over(turn_window) > F.rank().over(turn_window)
        )
        .filter("NOT repeated")
        .selectExpr("conv_id", "0L AS part", "place", "digest", "role", "text")
    )


def _index_long_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Like ``_index_short_conversations``, but for conversations of any length."""
    ranked_turns = rank_all(
        turns.distinct(), ["conv_id"], _TURN_SORT_COLUMNS
    ).withColumn("place", F.col("rank") - 1)
    part_sql = f"place DIV {turns_per_part} AS part"
    indexed_turns = ranked_turns.selectExpr(
        "conv_id", part_sql, "place", "digest", "role", "text"
    )
    return materialize(indexed_turns, "long-turns")


def _with_prefix_hashes(indexed_turns: DataFrame) -> DataFrame:
    """Return, per turn, the hashes of the preceding ``prefix`` and the ``whole`` conversation."""
    conv_window = Window.partitionBy("conv_id")
    prefix_window = conv_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return indexed_turns.withColumn("step", F.expr(_TURN_HASH_EXPR)).select(
        "conv_id",
        "place",
        F.sum("step").over(prefix_window).alias("prefix"),
        F.sum("step").over(conv_window).alias("whole"),
    )


def _with_partitioned_prefix_hashes(indexed_turns: DataFrame) -> DataFrame:
    """Like ``_with_prefix_hashes``, but computed per part and offset by the preceding parts' sum."""
    turn_hashes = indexed_turns.selectExpr(
        "conv_id", "part AS block", "place", f"{_TURN_HASH_EXPR} AS step"
    )
    prefix_sums = add_prefix_sum(turn_hashes, ["conv_id"], ["place"], "step")
    return prefix_sums.selectExpr(
        "conv_id", "place", "before AS prefix", "total AS whole"
    )


def _find_maximal_conversations(prefix_hashes: DataFrame) -> DataFrame:
    """Return ``conv_id, n_copies`` for conversations that are not a prefix of a longer one.

    Both sides are deduplicated by hash before the anti-join.
    """
    distinct_convs = (
        prefix_hashes.filter("place = 0")
        .groupBy("whole")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = (
        prefix_hashes.filter("place > 0").selectExpr("prefix AS whole").distinct()
    )
    return distinct_convs.join(proper_prefixes, "whole", "anti").drop("whole")


def _render_conversations(
    indexed_turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    part_window = Window.partitionBy("conv_id", "part").orderBy("place")
    turn_body = F.concat("text", F.lit(template.closing))
    rendered_turn = F.concat(
        F.lit(template.opening), "role", F.lit(template.separator), turn_body
    )
    end_offset = F.sum(F.length("written")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.length(turn_body)).alias("start"), "end")
    ordered_turns = F.expr("sort_array(collect_list(struct(end, written))).written")
    return (
        indexed_turns.withColumn("written", rendered_turn)
        .withColumn("end", end_offset)
        .withColumn("span", F.when(F.col("role") == template.trained_role, span))
        .groupBy("conv_id", "part", "n_copies")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(ordered_turns, "").alias("text"),
            F.expr("sort_array(collect_list(span)) AS trained_spans"),
        )
    )
