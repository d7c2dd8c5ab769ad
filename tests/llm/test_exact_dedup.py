"""Equal texts against a plain grouping of the same rows. All texts are made up."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from text_rows import frame, odd_rows

from healthstar.llm import exact_dedup


def expected(rows: list[tuple]) -> dict:
    """By id and text: the id that stays, the size of the group and the digest."""
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    out = {}
    for i, t in rows:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
        ids = [x for x in groups[text] if x is not None]
        out[i, t] = (min(ids, default=None), len(groups[text]), hashlib.sha256(text.encode()).hexdigest())
    return out


def check(spark, rows: list[tuple]) -> None:
    found = exact_dedup.mark_repeats(frame(spark, rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(rows, key=str)
    wanted = expected(rows)
    kept = defaultdict(int)
    for r in found:
        assert (r.keep_id, r.group_size, r.text_sha256) == wanted[r.doc_id, r.text]
        assert (r.row, r.spans, r.kept) in (("x", 1, True), ("x", 1, False))
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) <= {1}


ROWS = [
    *((i, f"text {i % 70}") for i in range(300)),
    *((1000 + i, f"only {i}") for i in range(300)),
    *((2000 + i, "a common  text\n" if i % 2 else "a common text ") for i in range(400)),
    (5000, "long " * 300_000),
    (4999, "long\t" * 300_000),
    (7000, "no-break space"),
    (7001, "no-break\u00a0space"),
    *odd_rows(),
]


def test_equal_texts_are_found(spark):
    check(spark, ROWS)


def test_small_groups_and_a_full_filter_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUPS", 4)
    monkeypatch.setattr(exact_dedup, "FILTER_BITS", 1)
    monkeypatch.setattr(exact_dedup, "BITMAP_BITS", 64)
    check(spark, ROWS)


def test_empty_table(spark):
    marked = exact_dedup.mark_repeats(frame(spark, [(1, "a")]).where("false"), keep_text=False)
    assert marked.count() == 0
    assert marked.columns == ["doc_id", "row", "spans", "keep_id", "group_size", "kept", "text_sha256"]


@pytest.mark.parametrize("count", [1, 3000])
def test_unique_texts_mostly_pass_the_filter(spark, count):
    rows = spark.range(count).selectExpr("sha2(cast(id as string), 256) digest", "id")
    twice = rows.union(rows.where("id < 50")).selectExpr("unhex(digest) digest", "id")
    cells = exact_dedup.repeated_cells(twice, 2)
    tested = twice.selectExpr("*", "pmod(xxhash64(digest), 2) bitmap").join(cells, "bitmap", "left")
    open_ = {r.id for r in tested.where(exact_dedup.may_repeat(tested.digest, tested.bits)).collect()}
    assert open_ >= set(range(min(count, 50)))
    assert len(open_) <= 50 + count / 20
