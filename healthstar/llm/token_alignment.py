"""Align the tokens of two tokenizers, and count which tokens stand for the same text.

A is a byte-level BPE vocabulary (a ``tokenizers`` JSON file), B a SentencePiece model. Places where
tokens of both end cut a text into groups. A and B tokens of one group whose bytes overlap are
linked, and a pair of ids counts the documents that hold it linked.

Most groups are one token of each kind with the same bytes. An array gives the B id with the same bytes
for every A id, so these pairs are counted by their A id alone, in vectors as long as the vocabulary. Only
pairs from other groups are shuffled, summed up before. To look up the counts, the vectors and the most
frequent other pairs go to every task; rare pairs are joined, so no pair brings many rows to one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from healthstar.llm.byte_bpe import SPLIT_PATTERN, merge_bytes
from healthstar.llm.text_blocks import binary_rows, blocks
from healthstar.session import written

# Pairs that make up more than one in so many of all (document, pair) entries are sent to every
# task, as there are always fewer of them than this.
FREQUENT_PAIRS = 200_000

# Pairs whose counts a task holds before it passes them on.
HELD_PAIRS = 1 << 20

# The encoder of A can't divide texts with runs of white space much longer than this, so they are divided before.
LONG_SPACE = regex.compile(r"\s{100000}")

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ADDED = [*MEASURES, "n_best", "count_sum", "groups", "groups_sha256"]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_ranks(file: bytes) -> dict[bytes, int]:
    """The bytes of every token and its id, from a byte-level BPE file whose ids follow the order of its merges."""
    model, letters = json.loads(file)["model"], byte_letters()
    ids = model["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in ids.items() if letters.keys() >= set(t)}
    if merged != sorted(merged) or not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError("token ids don't follow the order of merges, or some bytes have none")
    return ranks


class TokenizerPair:
    """Both tokenizers with the bytes of their tokens; ``same`` holds the B id with an A id's bytes, or -1."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self.ranks = ranks = byte_level_ranks(a_file)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = b = SentencePieceProcessor(model_proto=b_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [
            bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(b.get_piece_size())
        ]
        # Where a single byte has a piece of its own beside the byte's fallback, the piece counts.
        of_bytes = {x: i for i, x in sorted(enumerate(self.b_bytes), key=lambda p: not b.is_byte(p[0]))}
        self.same = np.array([of_bytes.get(x, -1) for x in self.a_bytes])
        self.lengths = [np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes)]
        self.names = {(s, end): np.char.add(np.arange(len(n)).astype("S"), end) for s, n in enumerate(self.lengths) for end in (b",", b"|;"[s : s + 1])}

    def encode_a(self, text: str) -> list[int]:
        if len(text) < 100_000 or not LONG_SPACE.search(text):
            return self.a.encode_ordinary(text)
        pieces = (merge_bytes(p.encode(), self.ranks.get) for p in regex.findall(SPLIT_PATTERN, text))
        return [self.ranks[t] for piece in pieces for t in piece]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """The ids of both for each text with a space before it; none if both don't stand for the same bytes."""
        out = []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1), strict=True):
            # The bytes of A's tokens are always those of the text, as every byte is a token.
            same = text and f" {text}".encode() == b"".join(map(self.b_bytes.__getitem__, b))
            out.append((self.encode_a(f" {text}"), b) if same else ([], []))
        return out


@lru_cache(maxsize=1)
def tokenizer_pair(a_file: bytes, b_file: bytes) -> TokenizerPair:
    return TokenizerPair(a_file, b_file)


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each text's begin and end."""
    first = np.cumsum([0, *map(len, ids)])
    return np.fromiter(chain.from_iterable(ids), np.int64, first[-1]), first


def _counted(keys: np.ndarray, width: int, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys with their counts; a key is ``text * width + value``. Also where each text's begin and end."""
    keys, counts = np.unique(keys, return_counts=True)
    return keys % width, counts, np.searchsorted(keys, np.arange(texts + 1) * width)


def aligned(pair: TokenizerPair, ids: list[tuple[list[int], list[int]]]) -> list[pa.Array]:
    """Per text: the four measures, its groups as text, and its linked pairs with how often each occurs.

    The pairs come as ``own`` (A id, times), for pairs of the same bytes, and ``others`` (A id, B id, times).
    """
    # Both sides cover the same bytes in every text, so places in all texts put together agree as well.
    (a, a_first), (b, b_first) = _joined([x for x, _ in ids]), _joined([y for _, y in ids])
    a_end, b_end = np.cumsum(pair.lengths[0][a]), np.cumsum(pair.lengths[1][b])
    size = a_end[-1] if len(a) else 0
    ends = np.zeros((2, size + 1), bool)
    ends[0, a_end], ends[1, b_end] = True, True
    a_closes, b_closes = ends[1, a_end], ends[0, b_end]
    a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
    groups_before = np.append(0, np.cumsum(a_closes))[a_first]
    a_count, b_count = np.bincount(a_group), np.bincount(b_group)

    exact = (a_count == 1) & (b_count == 1) & (pair.same[a[a_closes]] == b[b_closes])
    text = np.repeat(np.arange(len(ids)), np.diff(a_first))
    plain = np.flatnonzero(exact[a_group])
    rest = np.flatnonzero(~exact[a_group])
    start = np.searchsorted(b_end, a_end[rest] - pair.lengths[0][a[rest]], "right")
    links = np.searchsorted(b_end, a_end[rest]) - start + 1
    link_a = np.repeat(rest, links)
    link_b = b[np.repeat(start - np.cumsum(links) + links, links) + np.arange(links.sum())]
    own = pair.same[a[link_a]] == link_b

    n_a, n_b = len(pair.a_bytes), len(pair.b_bytes)
    plain = np.concatenate([plain, link_a[own]])
    other = link_a[~own]
    i, times, cuts = _counted(text[plain] * n_a + a[plain], n_a, len(ids))
    code, other_times, other_cuts = _counted((text[other] * n_a + a[other]) * n_b + link_b[~own], n_a * n_b, len(ids))

    line = np.zeros(len(a) + len(b), max(x.dtype for x in pair.names.values()))
    at_a = np.arange(len(a)) + np.append(0, np.cumsum(b_count))[a_group]
    at_b = np.arange(len(b)) + np.cumsum(a_count)[b_group]
    line[at_a] = np.where(a_closes, pair.names[0, b"|"][a], pair.names[0, b","][a])
    line[at_b] = np.where(b_closes, pair.names[1, b";"][b], pair.names[1, b","][b])
    both = a_first + b_first
    groups = [line[x:y].tobytes().translate(None, b"\0")[:-1].decode() for x, y in zip(both, both[1:], strict=False)]
    return [
        pa.array(np.diff(a_first)),
        pa.array(np.diff(b_first)),
        pa.array(np.diff(groups_before)),
        pa.array(np.bincount(text[plain], minlength=len(ids)) + np.bincount(text[other], minlength=len(ids))),
        pa.array(groups, pa.string()),
        binary_rows(np.column_stack([i, times]).astype(np.int32), cuts),
        binary_rows(np.column_stack([code // n_b, code % n_b, other_times]).astype(np.int32), other_cuts),
    ]


def _entries(batch: pa.RecordBatch, column: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column and the row that each belongs to."""
    values = batch.column(column).to_pylist()
    entries = np.frombuffer(b"".join(values), np.int32).reshape(-1, width).astype(np.int64)
    return entries, np.repeat(np.arange(len(values)), [len(v) // (4 * width) for v in values])


def pair_counts(links: DataFrame, a_size: int) -> DataFrame:
    """Rows (a, b, documents) of every linked pair; b is -1 for the B id with the same bytes as a."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a, b, documents):
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, documents)], ["a", "b", "documents"])

        own = np.zeros(a_size, np.int64)
        pairs = np.zeros((0, 2), np.int64)
        for batch in batches:
            own += np.bincount(_entries(batch, "own", 2)[0][:, 0], minlength=a_size)
            for row in range(0, batch.num_rows, 1000):
                entries, _ = _entries(batch.slice(row, 1000), "others", 3)
                keys = np.append(pairs[:, 0], entries[:, 0] << 32 | entries[:, 1])
                keys, place = np.unique(keys, return_inverse=True)
                weights = np.append(pairs[:, 1], np.ones(len(entries)))
                pairs = np.column_stack([keys, np.bincount(place, weights, len(keys)).astype(np.int64)])
                if len(pairs) > HELD_PAIRS:
                    yield rows(pairs[:, 0] >> 32, pairs[:, 0] & 0xFFFFFFFF, pairs[:, 1])
                    pairs = pairs[:0]
        yield rows(pairs[:, 0] >> 32, pairs[:, 0] & 0xFFFFFFFF, pairs[:, 1])
        used = np.flatnonzero(own)
        yield rows(used, np.full(len(used), -1), own[used])

    counted = links.select("own", "others").mapInArrow(count, "a long, b long, documents long")
    return counted.groupBy("a", "b").agg(F.sum("documents").alias("documents"))


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, text: str = "text", digest: bool = False
) -> DataFrame:
    """Each row of ``docs``, without its text, with how its tokens under A and B align.

    A encodes the text with a space before it, B adds that space itself; neither knows special tokens. A text
    that is null, empty or not the same bytes under both has no tokens, and zeros for all counts. Adds

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and linked pairs of tokens;
    - ``n_best``: links whose pair no other pair of the same A id beats in documents;
    - ``count_sum``: the documents of each link's pair, added up;
    - ``groups``: ``a1,a2|b1;a3|b2,b3``, the ids of each group. With ``digest`` instead ``groups_sha256``, which
      is much smaller; it is empty for a text without tokens.

    Columns of these names are replaced, all others are kept whatever their names.
    """
    spark = docs.sparkSession
    with open(a_path, "rb") as a_file, open(b_path, "rb") as b_file:
        files = a_file.read(), b_file.read()
    a_size, shared = len(tokenizer_pair(*files).a_bytes), spark.sparkContext.broadcast(files)
    given = [c for c in docs.columns if c not in ADDED and c != text]
    packed = docs.select(F.struct(F.lit(0), *(docs[f"`{c}`"] for c in given)).alias("given"), docs[f"`{text}`"].alias("text"))
    made = {c: "long" for c in MEASURES} | {"groups": "string", "own": "binary", "others": "binary"}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*shared.value)
        for block in blocks(batches, "text"):
            results = aligned(pair, pair.encode(block.batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([block.batch.column("given"), *results], ["given", *made])

    schema = packed.select("given", *(F.lit(None).cast(t).alias(c) for c, t in made.items())).schema
    links = packed.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id())
    name = "groups"
    if digest:
        name = "groups_sha256"
        hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
        links = links.withColumn(name, hashed).drop("groups")
    links = written(spark, links, "token-links")

    pairs = written(spark, pair_counts(links, a_size), "token-pairs")
    best = pairs.groupBy("a").agg(F.max("documents").alias("best"))  # no more rows than A has tokens
    entries = pairs.where("b >= 0").agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    frequent = F.col("documents") * FREQUENT_PAIRS > entries
    known = pairs.where((F.col("b") < 0) | frequent).toArrow().sort_by([("a", "ascending"), ("b", "ascending")])
    highest = np.zeros(a_size, np.int64)
    found = best.toArrow()
    highest[found["a"].to_numpy()] = found["best"].to_numpy()
    codes = (known["a"].to_numpy() << 32) + known["b"].to_numpy()
    counts = spark.sparkContext.broadcast((codes, known["documents"].to_numpy(), highest))

    def look_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of each pair, 0 if it is a rare one, and whether that is the most for its A id."""
        codes, documents, highest = counts.value
        code = (a << 32) + b
        place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        count = np.where(codes[place] == code, documents[place], 0) if len(codes) else np.zeros(len(a), np.int64)
        return count, count == highest[a]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)
            for column, width in (("own", 2), ("others", 3)):
                entries, row = _entries(batch, column, width)
                count, is_best = look_up(entries[:, 0], entries[:, 1] if width == 3 else np.full(len(entries), -1))
                np.add.at(sums, (0, row), entries[:, -1] * is_best)
                np.add.at(sums, (1, row), entries[:, -1] * count)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[0]), pa.array(sums[1])], ["row", "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, row = _entries(batch, "others", 3)
            open_ = look_up(entries[:, 0], entries[:, 1])[0] == 0
            columns = [pa.array(x) for x in (batch.column("row").to_numpy()[row[open_]], *entries[open_].T)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "a", "b", "times"])

    looked_up = links.select("row", "own", "others").mapInArrow(score, "row long, n_best long, count_sum long")
    joined = links.select("row", "others").mapInArrow(rare, "row long, a long, b long, times long")
    joined = joined.join(pairs.where(~frequent), ["a", "b"]).join(F.broadcast(best), "a")
    joined = joined.select(
        "row",
        F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
        (F.col("documents") * F.col("times")).alias("count_sum"),
    )
    sums = looked_up.unionByName(joined).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return links.join(sums, "row").select(
        *(F.col("given")[c].alias(c) for c in given), *MEASURES, "n_best", "count_sum", name
    )
