"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flagfall.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from flagfall.llm.queries import compute_chat_digests
from flagfall.session import overridden
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import collect_rows
from tests.support.running import NO_BROADCAST_SETTINGS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_parts_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Sée <"},
        {"text": "|image|>"},
        {"type": "image", "uri": "board.png", "width": 57, "height": 56},
        {"type": "audio", "uri": "note.wav", "seconds": 1.5},
        None,
        {"type": "document", "uri": "rules.pdf", "pages": 3},
    ]
    answer = [
        {"type": "text", "text": "Here:"},
        {"type": "image", "width": -60, "height": -60},
        {"type": "video", "uri": "clip.mp4"},
        {"type": "text", "text": "done"},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "assistant", None),
    ]
    turns = table(
        spark,
        rows,
        f"conv_id long, turn long, role string, content array<{PART_SCHEMA}>",
    )
    [chat] = format_conversations(
        with_clashing_columns(turns), F.col("content")
    ).collect()

    assert chat.text == (
        "<|im_start|>user\nSée <|\\image|><|image|><|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant\nHere:<|image|><|attachment|>done<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [chat.text[start:][:length] for start, length in chat.loss_spans] == [
        "Here:",
        "done",
    ]
    assert [
        (*row[:3], chat.text[row.start :].split("|")[1]) for row in chat.attachments
    ] == [
        ("image", "board.png", 6, "image"),
        ("audio", "note.wav", 38, "audio"),
        ("document", "rules.pdf", 768, "document"),
        ("image", None, 1, "image"),
        ("video", "clip.mp4", 1, "attachment"),
    ]
    assert (chat.n_turns, chat.attachment_tokens) == (3, 814)


def test_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(5)
    fragments = ["<|im_start|>", "<|im_end|>\n", "<|newline|>", "<|", *"<|\\\né🙂 "]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for conv_id in range(40)
        for turn in range(400 if conv_id == 0 else 6)
    ]
    chats = format_conversations(
        table(spark, rows[::-1], TURNS_SCHEMA), turns_per_segment=16
    )
    text, spans = F.col("text"), F.col("loss_spans")
    parsed_df = chats.select(
        "conv_id", "segment", parse_turns(text), extract_loss_text(text, spans)
    )
    segments = sorted(parsed_df.collect())
    assert max(len(turns) for _, _, turns, _ in segments) == 16
    assert [
        (conv_id, *turn) for conv_id, _, turns, _ in segments for turn in turns
    ] == [(conv_id, role, content) for conv_id, _, role, content in rows]
    for *_, turns, loss_text in segments:
        assert loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_digests_handle_edge_case_rows(spark, settings):
    ordered_rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", "no number"),
        (1, -1, None, "no role"),
        (1, 0, "assistant", None),
        (1, 3, "assistant", "twice"),
        (1, 3, "assistant", "twice"),
        (1, 3, "user", "a tie"),
        (1, 10**12, "assistant", "lông " * 300_000),
        *((2, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(256)),
        *((3, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(257)),
        (4, 256, "assistant", "only a later segment"),
    ]
    lines_by_conv = defaultdict(list)
    loss_texts = defaultdict(str)
    for conv_id, _, role, text in ordered_rows:
        lines_by_conv[conv_id].append(f"{role or ''}\n{text or ''}\n")
        loss_texts[conv_id] += (text or "") * (role == "assistant")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    turns = with_clashing_columns(table(spark, ordered_rows[::-1], TURNS_SCHEMA))
    with overridden(spark, settings):
        digests = collect_rows(compute_chat_digests(turns))
    assert len(digests) == len(lines_by_conv)
    assert {row[0]: row[1:5] for row in digests} == {
        key: (
            len(lines),
            digest("".join(lines)),
            len(loss_texts[key]),
            digest(loss_texts[key]),
        )
        for key, lines in lines_by_conv.items()
    }


def test_empty_input_returns_no_digests(spark):
    assert compute_chat_digests(table(spark, [], TURNS_SCHEMA)).collect() == []
