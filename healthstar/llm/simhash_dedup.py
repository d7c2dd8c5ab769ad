"""Group texts whose SimHash fingerprints differ in few bits.

Fingerprints that differ in at most DISTANCE bits agree in at least two of six blocks of bits, so
they meet under one of fifteen pairs of blocks. There, a table holds every fingerprint's distances
to many reference fingerprints (pivots). By the triangle inequality two fingerprints can't be
closer than the largest difference between their rows of the table, which discards most pairs;
the others are verified bit by bit. Only links that join something new leave a task, so a large
group of near copies costs as many links as it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.llm.repeats import partitions, with_row_keys
from healthstar.llm.text_blocks import blocks
from healthstar.operators.components import connected_components
from healthstar.session import written

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42

PIVOTS = np.random.default_rng(7).integers(0, 2**63, 24, dtype=np.uint64) * np.uint64(2) + np.arange(24, dtype=np.uint64) % 2
_EDGES = (0, 11, 22, 33, 44, 54, 64)
_BLOCKS = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(_EDGES, _EDGES[1:], strict=False)]


def fingerprint(text: bytes) -> int:
    """Each bit is set if it is in over half of the hashes of all shingles; 0 if there is no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[SHINGLE_WORDS - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (64 bits, as a signed number). A null text has no words. Replaces a column of that name."""
    given = docs.drop("fingerprint")
    names = given.columns

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            held, b = block.data.tobytes(), block.bounds.tolist()
            found = np.array([fingerprint(held[x:y]) for x, y in zip(b, b[1:], strict=False)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(block.batch.column(c) for c in names), pa.array(found.view(np.int64))], [*names, "fingerprint"]
            )

    return given.mapInArrow(mark, given.withColumn("fingerprint", F.lit(0).cast("long")).schema)


def _root(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if (up == nodes).all():
            return nodes
        nodes = up


def near_links(key: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links (two fingerprints each) that connect all fingerprints within DISTANCE under one key, without cycles."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], key))
    key, prints, table = key[order], prints[order], table[order]
    parent, links = np.arange(len(key)), []
    at, ahead = np.arange(len(key)), 1
    while len(at):
        at = at[at + ahead < len(key)]
        # Sorted by the first distance, so once that is too far apart no later partner is nearer.
        at = at[(key[at + ahead] == key[at]) & (table[at + ahead, 0] - table[at, 0] <= DISTANCE)]
        pairs = at[np.abs(table[at + ahead] - table[at]).max(axis=1, initial=0) <= DISTANCE]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + ahead]) <= DISTANCE]
        pairs = pairs[_root(parent, pairs) != _root(parent, pairs + ahead)]
        for i in pairs.tolist():
            a, b = i, i + ahead
            while parent[a] != a:
                parent[a] = a = parent[parent[a]]
            while parent[b] != b:
                parent[b] = b = parent[parent[b]]
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + ahead))
        ahead += 1
    return prints[np.array(links, np.int64).reshape(-1, 2)]


def _whole_keys(batches: Iterator[pa.RecordBatch], size: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and their fingerprints in portions that never divide a key."""
    key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        key = np.concatenate([key, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
        cut = int(np.searchsorted(key, key[-1])) if len(key) > size else 0
        if cut:
            yield key[:cut], prints[:cut]
            key, prints = key[cut:], prints[cut:]
    if len(key):
        yield key, prints


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints that differ in at most DISTANCE bits."""
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit((x | y) - (1 << 64) if (x | y) >> 63 else x | y)))
        for i, (x, y) in enumerate(combinations(_BLOCKS, 2))
    ]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, prints in _whole_keys(batches):
            links = near_links(key, prints).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    keyed = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    return keyed.repartition(partitions(distinct), "key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, doc, row, fingerprint, component_id, first) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most DISTANCE bits; ``component_id``
    is the smallest id that links lead to. A null id counts as larger than any other and is null
    as a component's id. ``doc`` and ``row`` are the keys of ``with_row_keys``, and ``first`` marks the one
    document that stands for its component; rows with equal id and text are one document.
    """
    spark = docs.sparkSession
    keyed = with_row_keys(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    marked = written(spark, add_fingerprints(keyed).drop("text"), "fingerprints")
    least = F.min(F.struct("doc", "row")).alias("least")
    distinct = written(spark, marked.groupBy("fingerprint").agg(least), "distinct-fingerprints")
    joined = connected_components(link_fingerprints(distinct.select("fingerprint")))
    rooted = distinct.join(joined, distinct.fingerprint == joined.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root"), "least"
    )
    heads = rooted.groupBy("root").agg(F.min("least").alias("head"))
    groups = written(spark, rooted.join(heads, "root").select("fingerprint", "head"), "groups")
    unknown = F.lit(2**63 - 1)
    return marked.join(groups, "fingerprint").select(
        "doc_id",
        "doc",
        "row",
        "fingerprint",
        F.nullif(F.col("head.doc"), unknown).alias("component_id"),
        ((F.col("head.doc") == F.col("doc")) & (F.col("head.row") == F.col("row"))).alias("first"),
    )
