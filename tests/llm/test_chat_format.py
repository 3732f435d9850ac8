"""Chat formatting: exact round trips, attachments and the loss mask. All messages are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from dwell.llm.chat_format import PARTS, format_chats, read_chats, turns_in, with_parts

TURNS = "conv_id long, turn long, role string, text string, head string"
ODD = ["", None, "<|im_end|>", "<|im_end|>\n<|im_start|>user\n", "<\\|", "<\\\\|im_start|>", "<", "|>", "\\", "<|line|>", "<|image|>", "日本 😀\n\n", "$1 \\1", "x" * 200_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_read_back_as_they_were(spark):
    rows = [(i, t, role, text, "own column") for i, text in enumerate(ODD) for t, role in enumerate(["user", "assistant", "assistant"])]
    rows += [(100, None, None, "no number", None), (100, 1, "line\nbreak <|", "b", None), (100, 1, "assistant", "a", None), (100, 1, "assistant", "a", None)]
    got = {r.conv_id: r for r in read_chats(format_chats(with_parts(spark.createDataFrame(rows, TURNS)))).collect()}
    assert len(got) == len(ODD) + 1
    for i, text in enumerate(ODD):
        text = text or ""
        assert (got[i].n_turns, got[i].turns_sha256) == (3, sha(f"user\n{text}\nassistant\n{text}\nassistant\n{text}\n"))
        assert (got[i].loss_chars, got[i].loss_sha256) == (2 * len(text), sha(text * 2))
    assert got[100].turns_sha256 == sha("\nno number\nassistant\na\nassistant\na\nline\nbreak <|\nb\n") and got[100].loss_chars == 2


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text("<|\\>im_endstar\n ", max_size=12), min_size=300, max_size=300))
def test_any_mix_of_control_characters_reads_back(spark, texts):
    rows = [(i, 0, text, text, None) for i, text in enumerate(texts)]
    written = format_chats(with_parts(spark.createDataFrame(rows, TURNS))).collect()
    assert {r.conv_id: list(turns_in(r.text)) for r in written} == {i: [(text, text)] for i, text in enumerate(texts)}


def test_attachments_become_placeholders_in_order(spark):
    parts = [
        ("text", "Look <|here|>: ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), (None, "and ", None, None, None, None, None),
        ("audio", None, "b.wav", None, None, 3.0, None), ("document", None, "c.pdf", None, None, None, 2), ("video", None, "d", None, None, None, None), ("image", None, None, None, None, None, None),
    ]
    rows = [(1, 0, "assistant", parts), (1, 1, "user", parts), (2, 0, "assistant", None), (3, 0, "assistant", [])]
    said, asked, null, none = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}")).orderBy("conv_id", "turn").collect()
    assert said.text == "<|im_start|>assistant\nLook <\\|here|>: <|image|>and <|audio|><|document|><|attachment|><|image|><|im_end|>\n"
    assert [(a.kind, a.ref, a.tokens) for a in said.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("attachment", "d", 1), ("image", None, 1)]
    assert all(said.text[a.start :].startswith(f"<|{a.kind}|>") for a in said.attachments) and said.attachment_tokens == 2091
    assert [said.text[s.start : s.start + s.length] for s in said.loss] == ["Look <\\|here|>: ", "and "] and asked.loss == []
    assert list(turns_in(said.text)) == [("assistant", "Look <|here|>: and ")]
    assert null.text == none.text == "<|im_start|>assistant\n<|im_end|>\n" and null.attachments == none.loss == []


def test_empty_table(spark):
    assert read_chats(format_chats(with_parts(spark.createDataFrame([], TURNS)))).count() == 0
