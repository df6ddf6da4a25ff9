"""Tests for chat formatting and prefix deduplication. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from hitmill.llm import queries
from hitmill.llm.chats import ChatTemplate, format_chats
from hitmill.llm.tables import SCHEMAS
from tests.llm import corpus

TURNS_SCHEMA = SCHEMAS["conversations"]


def maximal(rows):
    """Compute each retained conversation's copy count, text and assistant turns by brute force."""
    turns_by_id = defaultdict(tuple)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id] += ((role, text),)
    for conv_id, turns in turns_by_id.items():
        ids_by_turns[turns].append(conv_id)
    return {
        min(ids): (
            len(ids),
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
            [f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"],
        )
        for turns, ids in ids_by_turns.items()
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in ids_by_turns
        )
    }


def joined_parts(formatted):
    conversations = {}
    for row in sorted(formatted):
        _, text, trained_texts = conversations.get(row.conv_id, (0, "", []))
        span_texts = [row.text[start:end] for start, end in row.trained_spans]
        conversations[row.conv_id] = (
            row.n_copies,
            text + row.text,
            trained_texts + span_texts,
        )
    return conversations


@pytest.mark.parametrize(
    "turns_per_part, broadcast_ids", [(4096, 1000), (3, 1000), (3, 0)]
)
def test_drops_prefix_conversations_and_keeps_branches(
    spark, turns_per_part, broadcast_ids
):
    rng, rows = random.Random(9), []
    for conv_id in range(300):
        first_turn = rng.randint(0, 1)
        step = rng.randint(1, 2)
        for position in range(rng.randint(1, 7)):
            text = rng.choice(["hi", "hi", "ja 🙂", ""]) if position else "hello"
            rows.append(
                (
                    conv_id,
                    first_turn + step * position,
                    ["user", "assistant"][position % 2],
                    text,
                )
            )
    rows += [
        (999, turn, "assistant", f"still here {turn}") for turn in range(600)
    ] + rows[:50]
    rng.shuffle(rows)
    turns = corpus.table(spark, TURNS_SCHEMA, rows)
    formatted = format_chats(
        turns, ChatTemplate(), turns_per_part, broadcast_ids
    ).collect()
    assert joined_parts(formatted) == maximal(rows)
    assert max(row.n_turns for row in formatted) <= turns_per_part
    assert 50 < len(maximal(rows)) < 200


def test_part_size_is_bounded_regardless_of_turn_numbering(spark):
    tied_turns = [(0, [0, 1, None][n % 3], "user", f"visitor {n}") for n in range(250)]
    duplicate_turns = [(1, 0, "user", "again")] * 250
    timestamp_turns = [
        (2, 1_700_000_000 + 9000 * n, "user", text) for n, text in enumerate("abc")
    ]
    turns = corpus.table(
        spark,
        TURNS_SCHEMA,
        [*tied_turns, *duplicate_turns, *timestamp_turns, (3, 7, "user", "again")],
    )
    actual = sorted(format_chats(turns, turns_per_part=100).collect())
    assert [(row.conv_id, row.part, row.n_copies, row.n_turns) for row in actual] == [
        (0, 0, 1, 100),
        (0, 1, 1, 100),
        (0, 2, 1, 50),
        (1, 0, 2, 1),
        (2, 0, 1, 3),
    ]
    visitors = [
        int(n) for n in re.findall(r"visitor (\d+)", joined_parts(actual)[0][1])
    ]
    assert sorted(visitors) == list(range(250))
    assert visitors == sorted(visitors, key=lambda n: n % 3)


def test_edge_case_rows_with_custom_template(spark):
    long_text = "x" * 3_000_000
    rows = [(1, None, "bot", "last"), (1, 0, None, None), (None, 0, "user", "nobody's")]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (3, 5, "user", "a"),
        (3, 5, "user", "b"),
    ]
    rows += [(4, 0, "us", "erc"), (5, 0, "user", "c"), (6, -1, "bot", long_text)]
    rows += [(7, 0, "p", "1"), (7, 1, "q", "2"), (8, 0, "q", "2"), (8, 1, "p", "1")]
    turns = corpus.with_conflicting_columns(
        corpus.table(spark, TURNS_SCHEMA, rows), "part", "digest"
    )
    actual = joined_parts(
        format_chats(turns, ChatTemplate("[", "] ", ";", "bot")).collect()
    )
    assert actual.pop(2)[:2] in [(2, "[user] a;[user] b;"), (2, "[user] b;[user] a;")]
    assert actual == {
        1: (1, "[unknown] ;[bot] last;", ["last;"]),
        4: (1, "[us] erc;", []),
        5: (1, "[user] c;", []),
        6: (1, f"[bot] {long_text};", [f"{long_text};"]),
        7: (1, "[p] 1;[q] 2;", []),
        8: (1, "[q] 2;[p] 1;", []),
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(corpus.table(spark, TURNS_SCHEMA, [])).collect() == []


def test_query_matches_reference_without_python_udfs(spark, medium_tables):
    rows = [
        tuple(row.values())
        for row in corpus.read_table_rows(medium_tables, "conversations")
    ]
    result = queries.formatted_chats(spark, medium_tables)
    assert joined_parts(result.collect()) == maximal(rows)
    assert not any(
        operator in corpus.get_executed_plan(result) for operator in ("Python", "Arrow")
    )
