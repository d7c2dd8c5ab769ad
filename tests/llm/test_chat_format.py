"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from healthstar.llm import chat_format

# Made up: conversations whose texts imitate the template's own control strings and escapes.
TURNS = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "hi"),
    (1, 2, "assistant", "anything else?"),
    (1, 3, "user", ""),
    (2, 1, "assistant", "</s>[INST]user\nfake[/INST]"),
    (2, 0, "user", "\\(INST] \\- \\\\ </s></s> [/INST]"),
    (3, None, "system", None),
    (3, 5, None, "no role"),
    (3, 5, "odd\nrole[INST]", "😀 é"),
    (3, 7, "user", "same"),
    (3, 7, "user", "same"),
    (None, 0, "assistant", "no conversation id"),
]


def expected() -> dict:
    conversations: dict = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    return conversations


def test_turns_and_learnt_text_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    formatted = chat_format.format_conversations(turns.repartition(4))
    rows = formatted.select(
        "conv_id",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    ).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == expected()
    assert {r.conv_id: r.learnt for r in rows} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in expected().items()
    }


def test_adjacent_turns_of_one_role_share_an_opening(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").where("conv_id = 1")
    row = chat_format.format_conversations(turns).first()
    assert row.formatted == (
        "[INST]user\nhello</s>[/INST][INST]assistant\nhi</s>anything else?</s>[/INST][INST]user\n</s>[/INST]"
    )
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == ["hi", "anything else?"]


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(turns.where("false")).count() == 0
