"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A text is divided into pre-tokens by the vocabulary's pattern. A pre-token that is a token itself
is found with a minimal perfect hash: two array reads and one comparison, no search. Any other is
merged from its single bytes, kept as a linked list, with a heap that gives the next merge.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.llm.text_blocks import blocks

# How rank files of the GPT-2 family divide a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED = 300_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash of the tokens: each has a slot of its own among as many slots."""

    def __init__(self, tokens: list[bytes]):
        size = len(tokens)
        buckets: list[list[int]] = [[] for _ in range(size // 4 + 1)]
        hashes = [xxhash.xxh3_64_intdigest(t) for t in tokens]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.seeds, self.ids = [0] * len(buckets), [-1] * size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in (b for b in order if len(buckets[b]) > 1):
            seed = 0
            while True:
                slots = [self.slot(hashes[i], seed, size) for i in buckets[b]]
                if len(set(slots)) == len(slots) and all(self.ids[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for i, s in zip(buckets[b], slots, strict=True):
                self.ids[s] = i
        free = (s for s, i in enumerate(self.ids) if i < 0)
        for b in (b for b in order if len(buckets[b]) == 1):
            slot = next(free)  # a token alone in its bucket takes any free slot, noted as a negative seed
            self.seeds[b], self.ids[slot] = -slot - 1, buckets[b][0]
        self.tokens = tokens

    @staticmethod
    def slot(h: int, seed: int, size: int) -> int:
        return -seed - 1 if seed < 0 else ((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFFFFFF) % size

    def find(self, token: bytes) -> int:
        """The token's id, or -1 if it isn't in the vocabulary."""
        h = xxhash.xxh3_64_intdigest(token)
        i = self.ids[self.slot(h, self.seeds[h % len(self.seeds)], len(self.ids))]
        return i if self.tokens[i] == token else -1


def merge_bytes(piece: bytes, rank) -> list[bytes]:
    """Merge the pair of neighbours with the lowest rank, leftmost first, until no pair is a token."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = [rank(piece[i : i + 2], -1) for i in range(n - 1)] + [-1]
    heap = [r * n + i for i, r in enumerate(pair) if r >= 0]
    heapify(heap)
    while heap:
        r, i = divmod(heappop(heap), n)
        if pair[i] != r:
            continue  # one of the two has been merged since
        gone = after[i]
        end = after[gone]
        after[i] = end
        pair[gone] = pair[i] = -1
        if end < n:
            before[end] = i
            pair[i] = r = rank(piece[i : after[end]], -1)
            if r >= 0:
                heappush(heap, r * n + i)
        left = before[i]
        if left >= 0:
            pair[left] = r = rank(piece[left:end], -1)
            if r >= 0:
                heappush(heap, r * n + left)
    out, i = [], 0
    while i < n:
        out.append(piece[i : after[i]])
        i = after[i]
    return out


class Encoder(dict):
    """The ids of pre-tokens, as little-endian 32-bit numbers; remembers some of them."""

    def __init__(self, table: PerfectHash):
        self.table = table
        self.rank = {t: i for i, t in enumerate(table.tokens)}.get
        self.codes = np.arange(len(table.tokens), dtype="<u4").tobytes()

    def __missing__(self, pretoken: str) -> bytes:
        piece = pretoken.encode()
        i = self.table.find(piece)
        codes, rank = self.codes, self.rank
        if i >= 0:
            ids = codes[4 * i : 4 * i + 4]
        else:
            ids = b"".join([codes[4 * i : 4 * i + 4] for i in map(rank, merge_bytes(piece, rank))])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 64:
            self[pretoken] = ids
        return ids


def encode_texts(
    docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, each text's ids as little-endian 32-bit numbers, and ``n_tokens``.

    No string counts as a special token. A null text is encoded as an empty one, which has no
    tokens. With ``decode`` also ``decoded``, the bytes that the ids stand for, to check the
    round trip in the same pass. The vocabulary must hold every single byte. Columns of the
    added names are replaced.
    """
    added = {"n_tokens": "long", "token_ids": "binary"} | ({"decoded": "binary"} if decode else {})
    given = docs.drop("n_tokens", "token_ids", "decoded")
    names = given.columns
    shared = docs.sparkSession.sparkContext.broadcast(PerfectHash(read_ranks(ranks_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value.tokens
        ids_of, divide = Encoder(shared.value).__getitem__, regex.compile(pattern).findall
        for block in blocks(batches, text):
            column = block.batch.column(text).to_pylist()
            ids = [b"".join(map(ids_of, divide(t))) if t else b"" for t in column]
            results = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                results.append(pa.array([decoded(x, tokens) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays([*(block.batch.column(c) for c in names), *results], [*names, *added])

    return given.mapInArrow(encode, given.withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema)


def decoded(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that each row's ids stand for; null ids give null."""
    given = docs.drop("decoded")
    names = given.columns
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else decoded(x, shared.value) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.binary())], [*names, "decoded"])

    return given.mapInArrow(decode, given.withColumn("decoded", F.lit(None).cast("binary")).schema)
