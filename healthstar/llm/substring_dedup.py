"""Remove long word passages that an earlier document already holds, found by recompression.

Every text is recompressed in rounds: maximal runs of one symbol become a symbol, then pairs of
neighbours do, where a bit of the left and of the right symbol's name allow it. Names are hashes
of what a symbol stands for, so all tasks name alike without talking to each other, and equal
substrings get the same symbols except near their borders. Each symbol carries its *context*,
the words that decide that it arises; wherever these words occur, so does the symbol.

A window of ``WINDOW`` words is filed under a high-level symbol whose context it contains, which
is the same symbol for all its occurrences. Only where texts share such a symbol do
neighbouring windows need a look: whole runs of windows are compared first, then single windows
of the runs that differ (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.llm.repeats import ASKED, HIT, RUN, block_spans, by_document, match_runs, with_row_keys
from healthstar.llm.text_blocks import Block, RangeHashes, binary_rows, blocks, covered, mix, words
from healthstar.session import written

WINDOW = 13
ROUNDS = 2
_NONE = np.uint64(2**64 - 1)


@dataclass
class Symbols:
    """Symbols of one level: name, first word, end, and the words ``low`` to ``high`` that decide them."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    owner: np.ndarray

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the next symbol is of the same text; the context reaching over the previous and the next one."""
        joined = np.zeros(len(self.name), bool)
        joined[:-1] = self.owner[1:] == self.owner[:-1]
        low, high = self.start - 1, self.end + 1  # at a text's edge: a word that no window holds
        low[1:] = np.where(joined[:-1], self.low[:-1], low[1:])
        high[:-1] = np.where(joined[:-1], self.high[1:], high[:-1])
        return joined, low, high


def name_runs(s: Symbols) -> Symbols:
    """One symbol for each maximal run of equal symbols."""
    joined, low, high = s.neighbours()
    same = np.zeros(len(s.name), bool)
    same[1:] = joined[:-1] & (s.name[1:] == s.name[:-1])
    first = np.flatnonzero(~same)
    last = np.append(first[1:], len(s.name)) - 1
    length = (last - first + 1).astype(np.uint64)
    name = np.where(length > 1, mix(s.name[first] + length), s.name[first])
    return Symbols(name, s.start[first], s.end[last], low[first], high[last], s.owner[first])


def name_pairs(s: Symbols, turn: int) -> Symbols:
    """One symbol for each pair whose left name has a 0 and whose right name a 1 in a bit of this round."""
    joined, low, high = s.neighbours()
    right = (s.name >> np.uint64(20 + turn)) & np.uint64(1) == 1
    pair = np.zeros(len(s.name), bool)
    pair[:-1] = joined[:-1] & ~right[:-1] & right[1:]
    kept = np.ones(len(s.name), bool)
    kept[1:] = ~pair[:-1]
    at = np.flatnonzero(kept)
    paired, second = pair[at], np.minimum(at + 1, len(s.name) - 1)
    name = np.where(paired, mix(s.name[at] * np.uint64(3) + s.name[second]), s.name[at])
    end = np.where(paired, s.end[second], s.end[at])
    # A single symbol depends on the neighbour that it might have been paired with.
    low = np.where(~paired & right[at], low[at], s.low[at])
    high = np.where(paired, s.high[second], np.where(right[at], s.high[at], high[at]))
    return Symbols(name, s.start[at], end, low, high, s.owner[at])


def _filed_under(s: Symbols, hashes: RangeHashes, window: np.ndarray, size: int) -> np.ndarray:
    """For each window (its first word) the smallest context hash of the symbols decided within it."""
    known = (s.low >= 0) & (s.high <= size)
    at = s.start[known]
    key, low, high = np.full(size, _NONE), np.full(size, -1), np.zeros(size, np.int64)
    key[at] = hashes.of(s.low[known], s.high[known])
    low[at], high[at] = s.low[known], s.high[known]
    best = np.full(len(window), _NONE)
    for shift in range(WINDOW):
        i = window + shift
        inside = (low[i] >= window) & (high[i] <= window + WINDOW)
        np.minimum(best, np.where(inside, key[i], _NONE), out=best)
    return best


def window_runs(block: Block) -> np.ndarray:
    """The windows of a block's texts as runs that are filed under the same symbol."""
    w = words(block)
    size = len(w)
    names = block.byte_hashes().of(w.start, w.end)
    hashes = RangeHashes(names)
    place = np.arange(size)
    window = place[: max(0, size - WINDOW + 1)]
    window = window[w.owner[window] == w.owner[window + WINDOW - 1]]
    if not len(window):
        return np.zeros(0, RUN)
    levels = [Symbols(names, place, place + 1, place, place + 1, w.owner)]
    for turn in range(ROUNDS):
        levels.append(name_pairs(name_runs(levels[-1]), turn))
    key = np.full(len(window), _NONE)
    for level in levels[::-1]:  # a word is a symbol too, so the last level files what is left
        open_ = np.flatnonzero(key == _NONE)
        if len(open_):
            key[open_] = _filed_under(level, hashes, window[open_], size)
    new = np.ones(len(window), bool)
    new[1:] = (key[1:] != key[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    start = window[first]
    return _runs(block, w, key[first], hashes.of(start, start + count - 1 + WINDOW), start, count)


def _runs(block: Block, w, key, content, start, count) -> np.ndarray:
    runs = np.zeros(len(start), RUN)
    owner = w.owner[start]
    runs["key"], runs["content"], runs["count"] = key, content, count
    runs["doc"], runs["row"] = block.column("doc")[owner], block.column("row")[owner]
    runs["start"] = start - w.first[owner]
    return runs


def asked_windows(block: Block) -> np.ndarray:
    """Every single window of the runs that are to be compared further."""
    w = words(block)
    spans, owner = block_spans(block)
    asked = spans[:, 2] & ASKED > 0
    spans, owner = spans[asked].astype(np.int64), owner[asked]
    count = spans[:, 1]
    start = np.repeat(spans[:, 0] + w.first[owner] - np.cumsum(count) + count, count) + np.arange(count.sum())
    hashes = RangeHashes(block.byte_hashes().of(w.start, w.end))
    name = hashes.of(start, start + WINDOW)
    return _runs(block, w, name, name, start, 1)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` less every word covered by a ``WINDOW``-word window that starts in an earlier document.

    Earlier means a smaller ``doc_id``; a null id is the largest, and rows that repeat an id do
    not take words from each other. Words are divided at ASCII white space. Adds ``n_words`` and
    ``n_removed``; kept words are joined by one space. Texts under ``WINDOW`` words, empty texts
    and nulls (read as empty) lose nothing. Columns of the added names are replaced; columns named ``doc``, ``row`` or ``spans`` are left out.
    """
    spark = docs.sparkSession
    given = docs.drop("n_words", "n_removed", "doc", "row", "spans")
    names = [*given.columns, "n_words", "n_removed"]
    keyed = with_row_keys(given, doc_id, text)
    runs = written(spark, match_runs(keyed, window_runs, earlier=True, text=text), "shared-runs")
    asked = keyed.join(by_document(runs), ["doc", "row"])
    found = match_runs(asked, asked_windows, earlier=True, text=text)
    spans = by_document(runs.unionByName(found))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            w = words(block)
            spans, owner = block_spans(block)
            hit = spans[:, 2] & HIT > 0
            start = spans[hit, 0] + w.first[owner[hit]]
            gone = covered(start, start + spans[hit, 1] - 1 + WINDOW, len(w))
            data, kept = block.data.copy(), np.flatnonzero(~gone)
            depth = np.zeros(len(data) + 1, np.int32)
            depth[w.start[kept]] += 1
            depth[w.end[kept]] -= 1
            shown = np.cumsum(depth[:-1]) > 0
            between = kept[:-1][w.owner[kept[1:]] == w.owner[kept[:-1]]]
            data[w.end[between]], shown[w.end[between]] = 0x20, True
            at = np.append(0, np.cumsum(shown))[block.bounds]
            columns = {
                text: binary_rows(data[shown], at).cast(pa.string()),
                "n_words": pa.array(np.diff(w.first)),
                "n_removed": pa.array(np.bincount(w.owner[gone], minlength=len(w.first) - 1)),
            }
            yield pa.RecordBatch.from_arrays([columns[c] if c in columns else block.batch.column(c) for c in names], names)

    schema = given.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return keyed.join(spans, ["doc", "row"], "left").select(*given.columns, "spans").mapInArrow(cut, schema)
