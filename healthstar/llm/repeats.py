"""Find content that several texts share, by comparing short names of it across all texts.

A text is described by *runs*: neighbouring windows that have the same key. The key depends on
the windows' own content alone, so equal windows of different texts always have equal keys, and
each run also has a name for its whole content. ``match_runs`` sends runs to the partition of
their key and decides there:

- a run whose whole content is repeated is a *hit*; nothing else has to be read for it;
- where runs of one key differ in content, only some of their windows may be equal. One run of
  each content is *asked* for, to be compared window by window in a second step. Where these are too many for one
  task they are *busy* instead, to be dealt out anew by what each window holds.

Before anything is shuffled, runs of equal content in the same block of texts are merged, so a
passage that a large share of all texts hold arrives once per block and not once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.llm.text_blocks import Block, binary_rows, blocks

HIT, ASKED, BUSY = 1, 2, 4

RUN = np.dtype(
    [("key", "u8"), ("content", "u8"), ("doc", "i8"), ("row", "i8"), ("start", "i4"), ("count", "i4"), ("mark", "i4")]
)
FIELDS = list(RUN.names)
SENT = "part int, " + ", ".join(f"{x} binary" for x in FIELDS)
FOUND = "doc long, row long, spans binary"


def with_row_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``doc`` (the id; a null id counts as the largest) and ``row``, which tells apart rows that repeat an id."""
    return docs.withColumns(
        {"doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)), "row": F.xxhash64(doc_id, text)}
    )


def partitions(docs: DataFrame) -> int:
    """Partitions for matching: four times those of a shuffle, as its arrays are held whole and sorted."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _judge(runs: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs in order, which of them stand for their content, and whether their key has other contents.

    Marks hits: with ``earlier`` a run is a hit if a smaller document has the same content, else
    if any other run has it.
    """
    runs = runs[np.lexsort((runs["row"], runs["doc"], runs["content"], runs["key"]))]
    new_key = np.ones(len(runs), bool)
    new_key[1:] = runs["key"][1:] != runs["key"][:-1]
    new = new_key.copy()
    new[1:] |= runs["content"][1:] != runs["content"][:-1]
    key, content = np.cumsum(new_key) - 1, np.cumsum(new) - 1
    if earlier:
        hit = runs["doc"] > runs["doc"][new][content]
        keeps = ~hit
    else:
        hit = np.bincount(content)[content] > 1
        keeps = new
    runs["mark"] |= np.where(hit, HIT, 0).astype(np.int32)
    # What does not stand for its content is a hit as a whole, so there is nothing left to ask.
    runs["mark"][~keeps] = HIT
    return runs, keeps, np.bincount(key[new])[key] > 1


def _found(runs: np.ndarray) -> pa.RecordBatch:
    """One row per document with its marked runs."""
    runs = runs[runs["mark"] > 0]
    runs = runs[np.lexsort((runs["row"], runs["doc"]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["row"][1:] != runs["row"][:-1])
    at = np.flatnonzero(new)
    spans = np.column_stack([runs["start"], runs["count"], runs["mark"]]).astype(np.int32)
    cuts = np.append(at, len(runs))
    return pa.RecordBatch.from_arrays(
        [pa.array(runs["doc"][at]), pa.array(runs["row"][at]), binary_rows(spans, cuts)], ["doc", "row", "spans"]
    )


def _divide(runs: np.ndarray, most: int, width: int) -> None:
    """Turn asked runs into busy ones where those of one key are longer than ``most``; runs are in order of keys."""
    asked = np.flatnonzero(runs["mark"] & ASKED)
    key = np.cumsum(np.diff(runs["key"][asked], prepend=np.uint64(0)) != 0)
    busy = asked[np.bincount(key, runs["count"][asked] + width - 1)[key] > most]
    runs["mark"][busy] ^= ASKED | BUSY


def match_runs(
    docs: DataFrame,
    runs_of: Callable[[Block], np.ndarray],
    earlier: bool,
    text: str = "text",
    most: int | None = None,
    width: int = 1,
) -> DataFrame:
    """Runs that are hits or asked for, as rows (doc, row, spans); several rows may be of one document.

    ``runs_of`` describes a block of rows as an array of ``RUN``. Read ``spans`` with ``read_spans``.
    With ``most``, runs are busy instead of asked for where those of one key are longer together,
    as windows of ``width``.
    """
    n = partitions(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            runs, keeps, _ = _judge(runs_of(block), earlier)
            local = runs["mark"] > 0
            part = np.where(keeps, (runs["key"] >> np.uint64(16)) % np.uint64(n), 0).astype(np.int32)
            # Hits known here travel with the others; key 0 marks those that need no comparison.
            part[~keeps] = (np.arange(len(runs)) % n)[~keeps]
            runs["key"][~keeps] = 0
            runs = runs[keeps | local]
            part = part[keeps | local]
            order = np.argsort(part, kind="stable")
            runs, part = runs[order], part[order]
            at = np.flatnonzero(np.diff(part, prepend=-1))
            cuts = np.append(at, len(runs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[at]), *(binary_rows(runs[x], cuts) for x in FIELDS)], ["part", *FIELDS]
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            columns = {x: [np.frombuffer(v, RUN[x]) for v in batch.column(x).to_pylist()] for x in FIELDS}
            part = np.empty(sum(map(len, columns["key"])), RUN)
            for x in FIELDS:
                part[x] = np.concatenate(columns[x]) if columns[x] else []
            known = part["key"] == 0
            if known.any():
                yield _found(part[known])
            held.append(part[~known])
        if not held:
            return
        runs, keeps, differ = _judge(np.concatenate(held), earlier)
        runs["mark"] |= np.where(keeps & differ, ASKED, 0).astype(np.int32)
        if most is not None:
            _divide(runs, most, width)
        yield _found(runs)

    sent = docs.mapInArrow(send, SENT)
    return sent.repartitionById(n, F.col("part")).mapInArrow(meet, FOUND)


def by_document(found: DataFrame) -> DataFrame:
    """All spans of each document in one row."""
    return found.groupBy("doc", "row").agg(F.collect_list("spans").alias("spans"))


def read_spans(value: list[bytes] | None) -> np.ndarray:
    """Rows (start, count, mark) of one document's spans."""
    return np.frombuffer(b"".join(value or ()), np.int32).reshape(-1, 3)


def block_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The spans of all documents of a block, and the document's place in the block for each."""
    each = [read_spans(v) for v in block.batch.column("spans").to_pylist()]
    owner = np.repeat(np.arange(len(each)), [len(x) for x in each])
    return np.concatenate(each) if each else np.zeros((0, 3), np.int32), owner
