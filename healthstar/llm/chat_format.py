"""Turn rows of conversations into one training text each, with a loss mask over the assistant's words.

Template: ``[INST]role`` and a line break open a speaker's part, each of the speaker's texts ends
with ``</s>``, and ``[/INST]`` closes the part, so adjacent turns of one role share an opening and
still read back as separate turns. These strings never arise from a text: within texts they are
escaped with a backslash, and reading undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, END_OF_TEXT, CLOSE = "[INST]", "</s>", "[/INST]"

# What stands for a backslash, for the first character of a control string and for a role's line break.
ESCAPES = [("\\", "\\-"), ("[INST]", "\\(INST]"), ("[/INST]", "\\(/INST]"), ("</s>", "\\+/s>")]
UNESCAPES = [("\\(", "["), ("\\+", "<"), ("\\|", "\n"), ("\\-", "\\")]


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    return _replaced(text, ESCAPES)


def unescape(text: Column) -> Column:
    return _replaced(text, UNESCAPES)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, the places of the assistant's texts in it.

    Rows are ordered by ``turn``, then role and text. A null text or role counts as empty, a null
    ``turn`` comes first, and repeated rows are turns of their own. Spans are (start, length) in
    characters, from 0. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    sorted_turns = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )

    def piece(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)
        opening = F.concat(F.lit(OPEN), _replaced(escape(turn.role), [("\n", "\\|")]), F.lit("\n"))
        head = F.when(i == 0, opening).when(before.role != turn.role, F.concat(F.lit(CLOSE), opening)).otherwise("")
        return F.struct(head.alias("head"), escape(turn.text).alias("text"), (turn.role == "assistant").alias("learnt"))

    def place(state: Column, p: Column) -> Column:
        start = state.at + F.length(p.head)
        span = F.struct(start.alias("start"), F.length(p.text).alias("length"))
        return F.struct(
            (start + F.length(p.text) + len(END_OF_TEXT)).alias("at"),
            F.when(p.learnt, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = sorted_turns.select(
        "conv_id",
        F.transform("turns", piece).alias("pieces"),
    )
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.text, F.lit(END_OF_TEXT))), "")
    return pieces.select(
        "conv_id",
        F.concat(joined, F.lit(CLOSE)).alias("formatted"),
        F.aggregate("pieces", nothing, place, lambda s: s.spans).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), as they were before formatting."""
    parts = F.filter(F.split(formatted, r"\[/INST\]"), lambda p: p != "")

    def turns(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        texts = F.split(F.substr(part, F.length(role) + 2), END_OF_TEXT)
        return F.transform(
            F.slice(texts, 1, F.size(texts) - 1),
            lambda t: F.struct(
                unescape(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"), unescape(t).alias("text")
            ),
        )

    return F.flatten(F.transform(parts, turns))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")
