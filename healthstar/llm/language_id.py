"""Name the language of texts by cross-parsing them with labelled text of each language.

A suffix automaton of a language's sample knows every string in it. A text is read from left to
right and divided into the longest phrases that the sample holds; a language's own texts need
few. The language with the fewest phrases per character wins.

Automata are tables of numbers, and a text is cut into lanes of equal length, so that numpy moves
all lanes of a block through all automata at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.llm.text_blocks import blocks

# A language is learnt from at most this many texts, and this many characters of each.
SAMPLE_TEXTS = 64
SAMPLE_CHARACTERS = 500

UNKNOWN = "und"
LANE = 512
PAD, SPACE, UNSEEN = 0, 1, 2
_BREAK = np.int32(-(2**31))


@dataclass
class Model:
    """``classes`` numbers each character; ``table`` holds all automata, ``roots`` where each begins."""

    languages: list[str]
    classes: np.ndarray
    width: int
    table: np.ndarray
    roots: np.ndarray


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``symbols``."""
    after: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for c in symbols:
        new = len(after)
        after.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        p = last
        while p >= 0 and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p >= 0:
            q = after[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                clone = len(after)
                after.append(dict(after[q]))
                link.append(link[q])
                longest.append(longest[p] + 1)
                while p >= 0 and after[p].get(c) == q:
                    after[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return after


def _symbols(text: str, classes: np.ndarray) -> np.ndarray:
    """A text's character classes, with each run of other characters than letters as one space."""
    found = classes[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != SPACE) | (found[:-1] != SPACE)
    return found[keep]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn every language of ``labelled`` from a sample of at most SAMPLE_TEXTS texts; null labels are left out."""
    order = F.xxhash64(text)
    sample = (
        labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        .groupBy(lang, F.pmod(order, F.lit(SAMPLE_TEXTS)).alias("slot"))
        .agg(F.min_by(F.substr(text, F.lit(1), F.lit(SAMPLE_CHARACTERS)), order).alias("piece"))
        .orderBy(lang, "slot")
        .collect()
    )
    pieces: dict[str, list[str]] = {}
    for row in sample:
        pieces.setdefault(row[0], []).append(row.piece.lower())
    letters = sorted({c for texts in pieces.values() for t in texts for c in t if c.isalpha()})
    classes = np.fromiter((UNSEEN if chr(i).isalpha() else SPACE for i in range(0x110000)), np.uint16, 0x110000)
    for i, c in enumerate(letters):
        classes[ord(c)] = UNSEEN + 1 + i
    width = UNSEEN + 1 + len(letters)
    tables, roots, size = [], [], 0
    for texts in pieces.values():
        after = suffix_automaton(_symbols(" ".join(texts), classes).tolist())
        first = np.full(width, size * width, np.int64)
        for c, to in after[0].items():
            first[c] = (size + to) * width
        # Where no transition fits, a phrase ends and the next begins with this character.
        table = np.tile(first.astype(np.int32) | _BREAK, (len(after), 1))
        table[:, PAD] = size * width
        table[0] = first
        table[0, UNSEEN] |= _BREAK
        for state, steps in enumerate(after[1:], 1):
            for c, to in steps.items():
                table[state, c] = (size + to) * width
        tables.append(table.ravel())
        roots.append(size * width)
        size += len(after)
    return Model(list(pieces), classes, width, np.concatenate(tables) if tables else np.zeros(0, np.int32), np.array(roots, np.int64))


def phrases(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """For each text and language, the phrases that the language's sample divides the text into."""
    lanes = [-(-len(t) // LANE) for t in texts]
    owner = np.repeat(np.arange(len(texts)), lanes)
    grid = np.zeros((len(owner), LANE), np.uint16)
    flat, at = grid.ravel(), 0
    for t, n in zip(texts, lanes, strict=True):
        flat[at : at + len(t)] = t
        at += n * LANE
    state = np.repeat(model.roots[:, None], len(owner), axis=1).astype(np.int32)
    count = np.ones(state.shape, np.int32)
    for column in np.ascontiguousarray(grid.T).astype(np.int32):
        state = model.table[state + column]
        count += state < 0
        state &= 0x7FFFFFFF
    total = np.zeros((len(texts), len(model.roots)), np.int64)
    np.add.at(total, owner, count.T)
    return total


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: how much fewer phrases it needs than the next language).

    A null text, or one without a letter, gets ``und`` and 0, as does every text if the model
    knows no language. Only the text is looked at. Columns of the added names are replaced.
    """
    given = docs.drop("lang_pred", "score")
    names = given.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batches, text):
            texts = [_symbols(t or "", model.classes) for t in block.batch.column(text).to_pylist()]
            lettered = np.array([bool((t > SPACE).any()) for t in texts]) & bool(model.languages)
            languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if lettered.any():
                cost = phrases(model, [t for t, x in zip(texts, lettered, strict=True) if x])
                languages[lettered] = np.array(model.languages, object)[cost.argmin(axis=1)]
                ranked = np.sort(cost, axis=1)
                scores[lettered] = 1 - ranked[:, 0] / ranked[:, 1] if cost.shape[1] > 1 else 1.0
            yield pa.RecordBatch.from_arrays(
                [*(block.batch.column(c) for c in names), pa.array(languages, pa.string()), pa.array(scores)],
                [*names, "lang_pred", "score"],
            )

    return given.mapInArrow(predict, given.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
