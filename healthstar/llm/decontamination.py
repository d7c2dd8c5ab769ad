"""Find benchmark questions in texts, also with other numbers, names or units in them.

Texts and questions are reduced to templates: numbers, names and units become placeholders of
their kind, other words are taken in lower case. Windows of template words are matched by hash
against all questions. As names are known by their capitals, windows that keep names as words in
lower case are matched too, so a copy counts in any case.

A match counts if its slots are consistent: wherever the question repeats a value, the text has
to repeat the value that it uses instead. What a text uses may be the question's own values, those
of its best copy of the question, or those it has most often, so that the same phrases with other
values elsewhere in the text don't hide a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.llm.text_blocks import Block, RangeHashes, Words, blocks

WINDOW = 5
LEAKED_SHARE = 0.8

# Questions are compared in portions of about this many, so that what is broadcast stays small.
PORTION = 20_000

NUMBER, NAME, UNIT = np.uint64(11), np.uint64(12), np.uint64(13)

# Units count as such directly after a number.
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles metres meters kilometres kilometers mg g kg t oz lb lbs grams kilograms "
    "pounds ounces tons ml l litres liters gallons ms s sec min h hr hrs seconds minutes hours days weeks months years "
    "mph kph w kw v hz khz mhz ghz kb mb gb tb c f degrees percent dollars euros pounds cents usd eur gbp"
).split()

_BYTES = np.arange(256)
_IS_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_IN_WORD = _IS_DIGIT | _IS_UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_ENDS_SENTENCE = np.isin(_BYTES, list(b".!?:\n\"#*|"))


def _words(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
    """Runs of letters and digits, hashes of them in lower case, and which begin in upper case."""
    data = block.data
    # Capital letters of Latin-1 are two bytes: C3 and 80 to 9E, with the small letter 20 later.
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    upper = _IS_UPPER[data] | accented
    small = data + np.uint8(32) * upper
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = block.bounds[:-1][block.lengths > 0]
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, block.bounds)
    owner = np.repeat(np.arange(len(block.bounds) - 1), np.diff(first))
    hashes = Block(block.batch, small, block.bounds).byte_hashes().of(start, end)
    capital = upper[start] | upper[np.minimum(start + 1, len(data) - 1)] & (data[start] == 0xC3) if len(start) else start > 0
    return Words(start, end, owner, first), hashes, capital


def _unit_hashes() -> np.ndarray:
    joined = " ".join(UNITS).encode()
    block = Block(None, np.frombuffer(joined, np.uint8), np.array([0, len(joined)]))
    return np.unique(_words(block)[1])


@dataclass
class Templates:
    """``names`` are the template words of some texts, ``values`` what their slots hold.

    ``windows`` are hashes of template words from each ``start``; windows that hold a name follow
    a second time, with their names as words.
    """

    words: Words
    names: np.ndarray
    values: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def templates(block: Block) -> Templates:
    """The template of every text, and its windows that lie within one text."""
    w, values, capital = _words(block)
    size = len(w)
    number = _IS_DIGIT[block.data[w.start]] if size else np.zeros(0, bool)
    after_number = np.zeros(size, bool)
    after_number[1:] = number[:-1] & (w.owner[1:] == w.owner[:-1])
    ended = np.append(0, np.cumsum(_ENDS_SENTENCE[block.data]))
    begins = np.ones(size, bool)
    begins[1:] = (w.owner[1:] != w.owner[:-1]) | (ended[w.start[1:]] > ended[w.end[:-1]])
    caseless = values.copy()
    follows = np.flatnonzero(after_number)
    caseless[follows[np.isin(values[follows], _unit_hashes())]] = UNIT
    caseless[number] = NUMBER
    names = np.where(capital & ~begins & (caseless > UNIT), NAME, caseless)
    start = np.arange(max(0, size - WINDOW + 1))
    start = start[w.owner[start] == w.owner[start + WINDOW - 1]]
    if not len(start):
        return Templates(w, names, values, start, values[:0])
    windows, plain = (RangeHashes(x).windows(WINDOW)[start] for x in (names, caseless))
    named = windows != plain
    return Templates(w, names, values, np.append(start, start[named]), np.append(windows, plain[named]))


@dataclass
class Questions:
    """Benchmark items by their template windows, sorted by hash: the item and the place in it of each."""

    ids: list
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    size: np.ndarray
    names: list[np.ndarray]
    values: list[np.ndarray]

    @staticmethod
    def of(ids: list, texts: list[str]) -> Questions:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        whole = 1 + sum(len(t or "") for t in texts) * 4
        (block,) = blocks([batch], "text", whole)
        t = templates(block)
        order = np.argsort(t.windows, kind="stable")
        item = t.words.owner[t.start]
        place = t.start - t.words.first[item]
        cuts = t.words.first[1:-1]
        return Questions(
            ids,
            t.windows[order],
            item[order],
            place[order],
            np.maximum(np.diff(t.words.first) - WINDOW + 1, 0),
            np.split(t.names, cuts),
            np.split(t.values, cuts),
        )


def _agreeing(group: np.ndarray, weight: np.ndarray, slot: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Windows whose slots all hold what most windows of their group, by weight, have for the same value."""
    olds, news = (np.unique(x, return_inverse=True)[1].reshape(x.shape) for x in (old, new))
    width = int(news.max()) + 1
    vote = (group * (int(olds.max()) + 1) + olds) * width + news
    kinds, number = np.unique(vote, return_inverse=True)
    number = number.reshape(vote.shape)
    votes = np.bincount(number[slot], np.broadcast_to(weight, vote.shape)[slot], len(kinds))
    asked = kinds // width
    order = np.lexsort((-votes, asked))
    wins = np.zeros(len(kinds), bool)
    wins[order[np.flatnonzero(np.diff(asked[order], prepend=-1))]] = True
    return (~slot | wins[number]).all(axis=0)


def _consistent(q: Questions, item: int, place: np.ndarray, at: np.ndarray, t: Templates) -> int:
    """How many of the item's windows the text holds, with each slot value always replaced by the same one."""
    shift = np.arange(WINDOW)[:, None]
    slots = q.names[item][place + shift] <= UNIT, q.values[item][place + shift], t.values[at + shift]
    even = np.ones(len(place))
    # Windows of one copy are as far from each other in the text as in the item.
    copy = np.unique(at - place, return_inverse=True)[1]
    # A window found both with and without its names counts once.
    once = np.zeros(len(place), bool)
    once[np.unique(np.column_stack([copy, place]), axis=0, return_index=True)[1]] = True
    best = np.bincount(copy[once & _agreeing(copy, even, *slots)], minlength=1).argmax()
    first = np.where(copy == best, WINDOW * len(place) + 1.0, 1.0)
    slot, old, new = slots
    unchanged = (~slot | (old == new)).all(axis=0)
    readings = [unchanged, *(_agreeing(np.zeros_like(copy), weight, *slots) for weight in (even, first))]
    return max(len(np.unique(place[good])) for good in readings)


def leaks_in(block: Block, q: Questions) -> list[list[tuple]]:
    """For each text the items it holds, with the share of their windows found."""
    found: list[list[tuple]] = [[] for _ in range(len(block.bounds) - 1)]
    t = templates(block)
    if not len(q.hashes) or not len(t.windows):
        return found
    low = np.searchsorted(q.hashes, t.windows)
    hit = np.flatnonzero(q.hashes[np.minimum(low, len(q.hashes) - 1)] == t.windows)
    if not len(hit):
        return found
    count = np.searchsorted(q.hashes, t.windows[hit], "right") - low[hit]
    entry = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
    at = np.repeat(t.start[hit], count)
    item, place = q.item[entry], q.place[entry]
    pair = t.words.owner[at] * len(q.ids) + item
    order = np.argsort(pair, kind="stable")
    pair, item, place, at = pair[order], item[order], place[order], at[order]
    begins = np.flatnonzero(np.diff(pair, prepend=-1))
    for a, b in zip(begins, [*begins[1:], len(pair)], strict=True):
        needed = LEAKED_SHARE * q.size[item[a]]
        if b - a >= needed and len(np.unique(place[a:b])) >= needed:
            share = _consistent(q, item[a], place[a:b], at[a:b], t) / q.size[item[a]]
            if share >= LEAKED_SHARE:
                found[t.words.owner[at[a]]].append((q.ids[item[a]], float(share)))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``leaks``: the items of ``benchmark`` (``item_id``, ``text``) that each text holds, and their share.

    A text holds an item if it has at least LEAKED_SHARE of the item's template windows with
    consistent slots. Null texts and items under WINDOW words match nothing; repeated items are
    all named. A column of the added name is replaced.
    """
    given = docs.drop("leaks")
    kind = "array<struct<item_id:long,share:double>>"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text"))
    portions = -(-items.count() // PORTION)
    out = given.withColumn("leaks", F.array().cast(kind))
    for portion in range(portions):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).collect()
        out = _add_leaks(out, Questions.of([r.item_id for r in part], [r.text for r in part]), text) if part else out
    return out


def _add_leaks(docs: DataFrame, questions: Questions, text: str) -> DataFrame:
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(questions)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            before = block.batch.column("leaks")
            new = leaks_in(block, shared.value)
            both = [a + [{"item_id": i, "share": s} for i, s in b] for a, b in zip(before.to_pylist(), new, strict=True)]
            columns = [pa.array(both, before.type) if c == "leaks" else block.batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(search, docs.schema)
