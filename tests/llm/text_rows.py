"""Small document tables for the tests of text operators. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row string, spans int, kept string"


def frame(spark, rows: list[tuple]):
    """Rows (doc_id, text) in several partitions, with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(3)


def odd_rows() -> list[tuple]:
    """Nulls in any column, texts without words, and a row that occurs twice."""
    return [(901, None), (902, ""), (903, " \t\n "), (None, "a text without an id"), (904, "twice"), (904, "twice"), (905, "é 漢字 \x00 😀")]


def invented_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]
