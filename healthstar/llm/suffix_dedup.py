"""Remove long byte strings that occur more than once, by sorting suffixes block by block.

``length`` is how many bytes must be equal. Suffixes are dealt out by content: the smallest hash among
the ``GRAM``-byte strings within a suffix's first ``length`` bytes is the same wherever these bytes occur. Neighbouring suffixes
mostly share it, so a text is described by few runs of suffixes, and whole runs are compared
across all texts first (see ``repeats``). Copies of a passage are settled there.

Where runs of one key differ, for instance at the edges of a copied passage, their text is
gathered by key and its suffixes are sorted: those at the places of a difference cover get
ranks first; then one bucket of suffixes at a time is sorted by its first bytes, and ties are
resolved by the ranks at the next places that two suffixes have in common in the cover.

A line that very many texts hold amid different text gives all their suffixes one key. The
suffixes of such a key are not gathered but dealt out by a hash of their whole ``length`` bytes:
equal ones still meet, and the others spread over all tasks. So what is gathered for one key is
bounded by ``KEY_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.llm.repeats import (
    ASKED,
    BUSY,
    FOUND,
    HIT,
    RUN,
    block_spans,
    by_document,
    match_runs,
    partitions,
    with_row_keys,
)
from healthstar.llm.text_blocks import SEPARATORS, Block, RangeHashes, binary_rows, blocks, covered
from healthstar.session import written

LENGTH = 400
GRAM = 32

# Places 0, 1, 3, 8, 12 and 18 of every 31: every distance modulo 31 lies between two of them.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_SHIFT = np.array([[next(s for s in range(PERIOD) if _IN_COVER[i + s] and _IN_COVER[j + s]) for j in range(PERIOD)] for i in range(PERIOD)])

BUCKET_SUFFIXES = 1 << 20
GATHERED_BYTES = 2 << 20

# The most text that is gathered for one key.
KEY_BYTES = 4 << 20


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over all windows of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return values if done == width else pick(values[: len(values) - (width - done)], values[width - done :])


def suffix_runs(block: Block, length: int) -> np.ndarray:
    """Suffixes with at least ``length`` bytes as runs of the same smallest hash."""
    size = len(block.data)
    if size < length:
        return np.zeros(0, RUN)
    hashes = block.byte_hashes()
    grams = hashes.windows(GRAM)
    owner = np.repeat(np.arange(len(block.bounds) - 1), block.lengths)
    smallest = sliding(np.minimum, grams, length - GRAM + 1)
    valid = np.arange(length, size + 1) <= block.bounds[1:][owner[: size - length + 1]]
    place = np.flatnonzero(valid)
    if not len(place):
        return np.zeros(0, RUN)
    key = smallest[place]
    new = np.ones(len(place), bool)
    new[1:] = (key[1:] != key[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    start, count = place[first], np.diff(np.append(first, len(place)))
    runs = np.zeros(len(start), RUN)
    runs["key"], runs["count"] = key[first], count
    runs["content"] = hashes.of(start, start + count - 1 + length)
    who = owner[start]
    runs["doc"], runs["row"] = block.column("doc")[who], block.column("row")[who]
    runs["start"] = start - block.bounds[who]
    runs["mark"][_periodic(grams, np.where(valid, smallest, 0), start, block.bounds[who], length - GRAM + 1)] = ASKED
    return runs


def _periodic(grams: np.ndarray, smallest: np.ndarray, start: np.ndarray, text_start: np.ndarray, width: int) -> np.ndarray:
    """Runs that hold their smallest string twice, and so may hold equal suffixes themselves."""
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, smallest, edge]), width) == grams)
    twice = (grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= width)
    last = chosen[1:][twice]
    run = np.searchsorted(start, chosen[:-1][twice], "right") - 1
    return np.unique(np.searchsorted(start, np.maximum(last - width + 1, text_start[run]), "right") - 1)


def busy_suffixes(block: Block, length: int) -> np.ndarray:
    """Every suffix of the busy runs as a run of its own, with its first ``length`` bytes as key and content."""
    spans, owner = block_spans(block)
    busy = spans[:, 2] & BUSY > 0
    spans, owner = spans[busy].astype(np.int64), owner[busy]
    if not len(spans):
        return np.zeros(0, RUN)
    count = spans[:, 1]
    start = np.repeat(spans[:, 0] - np.cumsum(count) + count, count) + np.arange(count.sum())
    who = np.repeat(owner, count)
    runs = np.zeros(len(start), RUN)
    runs["key"] = runs["content"] = block.byte_hashes().windows(length)[start + block.bounds[who]]
    runs["doc"], runs["row"] = block.column("doc")[who], block.column("row")[who]
    runs["start"], runs["count"] = start, 1
    return runs


def _ahead(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The ``PERIOD`` bytes from each place as four numbers, most significant first."""
    padded = np.concatenate([data, np.zeros(4 * 8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    numbers = [np.ascontiguousarray(eight[at + 8 * k]).view(">u8").ravel().astype(np.uint64) for k in range(4)]
    numbers[3] &= np.uint64(2**64 - 256)
    return numbers


def _sorted_by(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order by several numbers and, along it, the number of each group of equals."""
    order = np.lexsort(numbers[::-1])
    new = np.zeros(len(order), bool)
    for x in numbers:
        new[1:] |= x[order][1:] != x[order][:-1]
    return order, np.cumsum(new)


def cover_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks, by at least their first ``length`` bytes, of the suffixes at the cover's places; 0 elsewhere."""
    at = np.flatnonzero(_IN_COVER[np.arange(len(data)) % PERIOD])
    ranks = np.zeros(len(data) + 1, np.int64)
    order, group = _sorted_by(_ahead(data, at))
    ranks[at[order]] = group + 1
    depth = PERIOD
    while depth < length:
        both = (ranks[at] << 32) | ranks[np.minimum(at + depth, len(data))]
        ranks[at] = np.unique(both, return_inverse=True)[1] + 1
        depth *= 2
    return ranks


def sort_bucket(data: np.ndarray, ranks: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The suffixes of one bucket in the order of at least as many bytes as the ranks compare."""
    order, group = _sorted_by(_ahead(data, suffixes))
    out = suffixes[order]
    open_ = np.flatnonzero(np.bincount(group)[group] > 1)
    group = group[open_]
    while len(open_):
        part = out[open_]
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        number = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(group))))
        middle = (begins + np.append(begins[1:], len(group))) // 2
        pivot = part[middle][number]
        shift = _SHIFT[part % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[part + shift] - ranks[pivot + shift]) + 1
        finer = number * 3 + side
        order = np.argsort(finer, kind="stable")
        out[open_] = part[order]
        finer = finer[order]
        size = np.unique(finer, return_counts=True)[1]
        more = (np.repeat(size, size) > 1) & (finer % 3 != 1)
        open_, group = open_[more], finer[more]
    return out


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray, length: int, doc: np.ndarray | None = None) -> np.ndarray:
    """Those of the given suffixes whose first ``length`` bytes another of them has too.

    With ``doc``, the document of each suffix, only those that a smaller document has.
    """
    ranks = cover_ranks(data, length)
    names = RangeHashes(data.astype(np.uint64) + np.uint64(1)).windows(length)
    lead = data[suffixes].astype(np.int64) << 8 | data[suffixes + 1]
    sizes = np.cumsum(np.bincount(lead, minlength=1 << 16))
    bucket = (sizes // BUCKET_SUFFIXES)[lead]
    found = []
    for b in np.unique(bucket):
        out = sort_bucket(data, ranks, suffixes[bucket == b])
        first = np.flatnonzero(np.append(True, names[out[1:]] != names[out[:-1]]))
        size = np.diff(np.append(first, len(out)))
        if doc is None:
            hit = np.repeat(size > 1, size)
        else:
            owner = doc[np.searchsorted(suffixes, out)]
            hit = owner > np.repeat(np.minimum.reduceat(owner, first), size)
        found.append(out[hit])
    return np.sort(np.concatenate(found)) if found else suffixes[:0]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key in portions of some megabytes that never divide a key."""
    held, size = [], 0
    for batch in batches:
        for row in range(0, batch.num_rows, 1024):
            part = batch.slice(row, 1024)
            held.append(part)
            size += part.column("bytes").nbytes
            if size > GATHERED_BYTES:
                table = pa.Table.from_batches(held)
                key = table["key"].to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                if cut:
                    yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                size = sum(x.column("bytes").nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch], length: int, earlier: bool) -> Iterator[pa.RecordBatch]:
    for table in _gathered(batches):
        pieces = table["bytes"].to_pylist()
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(x) for x in pieces])
        begins = np.append(0, ends[:-1])
        count = ends - begins - length + 1
        suffixes = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())
        doc = np.repeat(table["doc"].to_numpy(), count) if earlier else None
        hit = repeated_suffixes(data, suffixes, length, doc)
        piece = np.searchsorted(ends, hit, "right")
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(piece) != 0)
        at = np.flatnonzero(new)
        who = piece[at]
        start = hit[at] - begins[who] + table["start"].to_numpy()[who]
        spans = np.column_stack([start, np.diff(np.append(at, len(hit))), np.full(len(at), HIT)]).astype(np.int32)
        doc, row = (table[c].to_numpy()[who] for c in ("doc", "row"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(row), binary_rows(spans, np.arange(len(at) + 1))], ["doc", "row", "spans"]
        )


def word_starts(block: Block) -> np.ndarray:
    """Where a word begins, and every other character.

    Digits, Latin letters and those of other alphabets below U+0800 make up words; characters
    beyond, as of Chinese, stand alone.
    """
    first = np.flatnonzero(block.data & 0xC0 != 0x80)
    lead = block.data[first]
    lower = lead | 0x20
    letter = ((lead >= 0x30) & (lead <= 0x39)) | ((lower >= 0x61) & (lower <= 0x7A)) | ((lead >= 0xC2) & (lead <= 0xDF))
    starts = np.append(True, ~(letter[1:] & letter[:-1]))
    return first[starts | np.isin(first, block.bounds)]


def remove_repeated_bytes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    whole_words: bool = False,
    length: int = LENGTH,
    keep_first: bool = False,
) -> DataFrame:
    """``docs`` with what is left of each text once every repeated string of ``length`` bytes is gone.

    Each byte covered by ``length`` bytes that also start anywhere else, in the same or another
    text, is removed; all copies go. With ``keep_first``, only what a document with a smaller id
    holds too is removed, so one document keeps its copy. ``length`` must be over 32. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the other bytes; binary, as a repeat may begin within a character). With
    ``whole_words``, words that are only partly covered stay, as do single characters where words have no spaces, and a space where the words around it would meet. A null text counts as
    empty; shorter texts lose nothing; rows that repeat an id count as texts of their own.
    Columns of the added names are replaced; columns named ``doc``, ``row`` or ``spans`` are left out.
    """
    spark = docs.sparkSession
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    given = docs.drop(*added, "doc", "row", "spans")
    names = given.columns
    keyed = with_row_keys(given, doc_id, text)
    found = match_runs(keyed, partial(suffix_runs, length=length), keep_first, text, KEY_BYTES, length)
    runs = written(spark, found, "shared-suffixes")

    width = length - GRAM + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            spans, owner = block_spans(block)
            asked = spans[:, 2] & ASKED > 0
            spans, owner = spans[asked].astype(np.int64), owner[asked]
            if not len(spans):
                continue
            start = spans[:, 0] + block.bounds[owner]
            grams = block.byte_hashes().windows(GRAM)
            edges = np.column_stack([start, np.minimum(start + width, len(grams) - 1)]).ravel()
            key = np.minimum(np.minimum.reduceat(grams, edges)[::2], grams[start + width - 1])
            held = block.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.view(np.int64)),
                    pa.array(block.column("doc")[owner]),
                    pa.array(block.column("row")[owner]),
                    pa.array(spans[:, 0].astype(np.int32)),
                    pa.array([held[a : a + n - 1 + length] for a, n in zip(start, spans[:, 1], strict=True)], pa.binary()),
                ],
                ["key", "doc", "row", "start", "bytes"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            spans, owner = block_spans(block)
            hit = spans[:, 2] & HIT > 0
            start = spans[hit, 0] + block.bounds[owner[hit]]
            gone = covered(start, start + spans[hit, 1] - 1 + length, len(block.data))
            if whole_words and len(gone):
                first = word_starts(block)
                gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(gone))))
                opens = np.flatnonzero(np.diff(gone, prepend=False) & gone)
                gone[opens[np.isin(block.data[opens], list(SEPARATORS))]] = False
            removed = np.append(0, np.cumsum(gone))[block.bounds]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = block.bounds[:-1][block.lengths > 0]
            begins[edges] = gone[edges]
            results = [
                pa.array(block.lengths),
                pa.array(np.diff(removed)),
                pa.array(np.diff(np.append(0, np.cumsum(begins))[block.bounds])),
                binary_rows(block.data[~gone], block.bounds - removed),
            ]
            yield pa.RecordBatch.from_arrays([*(block.batch.column(c) for c in names), *results], [*names, *added])

    asked = keyed.join(by_document(runs), ["doc", "row"])
    pieces = asked.mapInArrow(gather, "key long, doc long, row long, start int, bytes binary")
    sorted_pieces = pieces.repartition(partitions(docs), "key").sortWithinPartitions("key")
    compared = sorted_pieces.mapInArrow(partial(_compare, length=length, earlier=keep_first), FOUND)
    spread = match_runs(asked, partial(busy_suffixes, length=length), keep_first, text)
    spans = by_document(runs.unionByName(compared).unionByName(spread))
    schema = given.withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema
    return keyed.join(spans, ["doc", "row"], "left").select(*names, "spans").mapInArrow(cut, schema)
