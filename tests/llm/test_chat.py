"""Tests chat snapshot deduplication against an all-pairs comparison. All chat turns are synthetic."""

import random

from martwright.llm.chat import format_chats
from tests.llm.corpus import create_docs_df
from tests.support import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chat(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(5)
    choices = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    chats = [rng.choices(choices, [8, 1, 1], k=rng.randint(1, 7)) for _ in range(150)]
    rows = [
        (conv_id, conv_id + 3 * position, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = [
        (
            conv_id,
            start // 3,
            len(chat),
            chats.count(chat),
            render_chat(chat[start : start + 3]),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
        for start in range(0, len(chat), 3)
    ]
    assert_rows_equal(
        format_chats(create_docs_df(spark, rows, TURNS_SCHEMA), turns_per_part=3).drop(
            "trained_spans"
        ),
        expected,
    )


def test_renders_edge_case_turns_and_marks_assistant_spans_for_training(spark):
    long_text = "é📦" * 50_000
    rows = [
        (1, 2, "user", "tie"),
        (1, 2, "assistant", long_text),
        (1, None, None, "first"),
        (1, 9, "assistant", None),
    ]
    rows += [rows[0], (None, 0, "user", "lost"), (2, 0, "unknown", "first")]
    (chat,) = format_chats(create_docs_df(spark, rows, TURNS_SCHEMA)).collect()
    assert chat.text == render_chat(
        [
            ("unknown", "first"),
            ("assistant", long_text),
            ("user", "tie"),
            ("assistant", ""),
        ]
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        f"{long_text}<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_large_conversation_is_hashed_and_rendered_in_parts(spark):
    turns_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "id div 30000 AS conv_id", "id % 30000 AS turn", "'user' AS role"
    )
    parts = sorted(
        format_chats(turns_df.selectExpr("*", "string(turn) AS text")).collect()
    )
    assert [part[:2] for part in parts] == [(0, i) for i in range(30)]
    assert "".join(part.text for part in parts) == render_chat(
        [("user", str(i)) for i in range(30_000)]
    )


def test_empty_input_returns_no_chats(spark):
    assert not format_chats(create_docs_df(spark, [], TURNS_SCHEMA)).collect()
