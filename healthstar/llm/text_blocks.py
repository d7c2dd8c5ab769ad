"""Numpy views of Arrow text columns: blocks of whole texts, their words, and range hashes.

A block holds a few megabytes of whole texts, so the temporary arrays of a task stay small
whatever the batch size; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# The characters that separate words: space and the control characters tab to carriage return.
SEPARATORS = b" \t\n\v\f\r"

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result can serve as a bucket."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(max(n, 1 << 16), base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tuple(tables)
    return _powers


class RangeHashes:
    """64-bit hashes of any ranges of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` codes."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n] + np.uint64(width))


@dataclass
class Block:
    """Some whole texts: ``data`` holds their UTF-8 bytes, ``bounds`` where each one starts and ends."""

    batch: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def byte_hashes(self) -> RangeHashes:
        return RangeHashes(_BYTE_CODES[self.data])

    def column(self, name: str) -> np.ndarray:
        return self.batch.column(name).to_numpy(zero_copy_only=False)


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of all batches in blocks of about ``size`` text bytes; a null text counts as empty."""
    for batch in batches:
        column = pc.fill_null(batch.column(text), "" if pa.types.is_string(batch.column(text).type) else b"")
        if not len(column):
            continue
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(column)], strict=True):
            part = column.slice(a, b - a)
            offsets = np.frombuffer(part.buffers()[1], np.int32)[part.offset : part.offset + len(part) + 1].astype(np.int64)
            held = part.buffers()[2]
            data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
            yield Block(batch.slice(a, b - a), data, offsets - offsets[0])


@dataclass
class Words:
    """The words of a block: byte ranges, the text each belongs to, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def words(block: Block) -> Words:
    """Maximal runs of non-separator bytes; a word never crosses from one text into the next."""
    inside = ~_IS_SEPARATOR[block.data]
    edges = block.bounds[:-1][block.lengths > 0]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    last = edges[1:] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    first = np.searchsorted(start, block.bounds)
    owner = np.repeat(np.arange(len(block.bounds) - 1), np.diff(first))
    return Words(start, np.flatnonzero(ends) + 1, owner, first)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the given ranges."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    return np.cumsum(depth[:-1]) > 0


def binary_rows(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of ``values[cuts[i]:cuts[i + 1]]``."""
    values = np.ascontiguousarray(values)
    width = values.itemsize * int(np.prod(values.shape[1:], dtype=np.int64))
    offsets = np.ascontiguousarray((cuts * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
