"""Removal of repeated passages and strings, and SimHash groups, each against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from text_rows import frame, invented_words, odd_rows

from healthstar.llm import repeats, simhash_dedup, substring_dedup, suffix_dedup
from healthstar.operators.components import connected_components

LAST = 2**63


def copied_texts() -> list[tuple]:
    """Texts that share passages of many lengths, also with themselves and at their ends."""
    shared = [invented_words(s, n) for s, n in [(1, 12), (2, 13), (3, 14), (4, 60), (5, 200), (6, 700)]]
    rows = []
    for i in range(40):
        draw = random.Random(i)
        parts = [invented_words(100 + i, draw.randrange(30))]
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            cut = draw.randrange(5)
            parts += [passage[cut:], invented_words(1000 * i + len(parts), draw.randrange(40))]
        rows.append((i, draw.choice([" ", "  ", "\n"]).join(w for p in parts for w in p)))
    rows += [(50, rows[7][1]), (51, rows[7][1]), (52, "ha " * 900), (53, "ha " * 500), (54, "z" * 3000), (55, "yz" * 150 + "é" * 900)]
    return rows + odd_rows()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_of_earlier_documents_are_removed(spark):
    rows, size = copied_texts(), substring_dedup.WINDOW
    first: dict[tuple, int] = {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - size + 1):
            window = tuple(w[k : k + size])
            first[window] = min(first.get(window, LAST), LAST - 1 if i is None else i)
    expected = Counter()
    for i, text in rows:
        w = words(text)
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < (LAST - 1 if i is None else i):
                gone.update(range(k, k + size))
        expected[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    found = substring_dedup.remove_repeated_passages(frame(spark, rows))
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()) == expected
    assert any(removed for _, _, removed, _ in expected)


@pytest.mark.parametrize(("size", "keep_first"), [(suffix_dedup.LENGTH, False), (150, True), (33, True)])
def test_strings_found_elsewhere_are_removed(spark, size, keep_first):
    rows = copied_texts()
    distinct = list(dict.fromkeys(rows))  # a row that occurs twice has short text here
    holders = defaultdict(list)
    for i, text in distinct:
        data = (text or "").encode()
        for k in range(len(data) - size + 1):
            holders[data[k : k + size]].append(LAST if i is None else i)
    least = {string: min(ids) for string, ids in holders.items()}
    expected = Counter()
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - size + 1):
            string = data[k : k + size]
            if least[string] < (LAST if i is None else i) if keep_first else len(holders[string]) > 1:
                gone[k : k + size] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        expected[i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), kept] += 1
    found = suffix_dedup.remove_repeated_bytes(frame(spark, rows), length=size, keep_first=keep_first).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert any(removed for _, _, removed, _, _ in expected)


def test_lines_repeated_in_one_text_are_removed_whatever_their_length(spark):
    width = suffix_dedup.LENGTH - suffix_dedup.GRAM + 1
    sizes = range(width - 2, width + 3)
    rows = [(n, " ".join(invented_words(n, 90))[:n] * 5) for n in sizes]
    found = suffix_dedup.remove_repeated_bytes(frame(spark, rows)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {n: 5 * n for n in sizes}


def test_texts_around_a_common_line_are_not_gathered_in_one_task(spark, monkeypatch):
    line = " ".join(invented_words(8, 60))[:350]
    rows = [(i, " ".join([*invented_words(i % 290, 80), line, *invented_words(1000 + i % 280, 80)])) for i in range(300)]
    gathered = []
    keyed = repeats.with_row_keys(frame(spark, rows).select("doc_id", "text"))
    runs = partial(suffix_dedup.suffix_runs, length=400)
    whole = repeats.match_runs(keyed, runs, earlier=False)
    parted = repeats.match_runs(keyed, runs, earlier=False, most=20_000, width=400)
    for found in (whole, parted):
        spans = np.concatenate([repeats.read_spans([r.spans]) for r in found.collect()])
        gathered.append(int(spans[spans[:, 2] & repeats.ASKED > 0, 1].sum()))
    assert gathered[0] > 40_000 and gathered[1] < gathered[0] / 4

    def removed() -> Counter:
        return Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in suffix_dedup.remove_repeated_bytes(frame(spark, rows)).collect())

    expected = removed()
    monkeypatch.setattr(suffix_dedup, "KEY_BYTES", 20_000)
    assert removed() == expected
    assert any(n for _, n, _ in expected)


def test_words_are_removed_as_a_whole(spark):
    line = "one two three four five six seven"
    rows = [(1, f"a café {line} cab"), (2, f"b cafe {line} cat"), (3, f"漢字{line}漢字"), (4, f"字{line}漢b")]
    found = suffix_dedup.remove_repeated_bytes(frame(spark, rows), length=33, whole_words=True).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {1: "a café cab", 2: "b cafe cat", 3: "漢字", 4: "b"}
    found = suffix_dedup.remove_repeated_bytes(frame(spark, copied_texts()), whole_words=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in found)


def brute_fingerprint(text: str | None) -> int:
    w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[k : k + 4]) for k in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_share_a_component(spark):
    rows = odd_rows()
    for i in range(60):
        text = invented_words(i % 20, 150)
        draw = random.Random(i)
        for _ in range(draw.randrange(4)):
            text[draw.randrange(len(text))] = "Changed"
        rows.append((i, " ".join(text)))
    prints = [brute_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = defaultdict(lambda: LAST)
    for (i, _), r in zip(rows, root, strict=True):
        least[r] = min(least[r], LAST if i is None else i)
    expected = Counter((i, p, None if least[r] == LAST else least[r]) for (i, _), p, r in zip(rows, prints, root, strict=True))
    found = simhash_dedup.near_duplicate_groups(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    assert len(set(root)) < len(rows) - 10
    firsts = {(r.doc, r.row) for r in found if r.first}
    assert len(firsts) == len(set(root))


def test_links_connect_all_fingerprints_under_one_key():
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(30)]
    prints = np.unique(np.array([b ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for b in base for _ in range(10)], np.uint64))
    links = simhash_dedup.near_links(np.zeros(len(prints), np.int64), prints)
    root = {p: p for p in prints.tolist()}
    for a, b in links.tolist():
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    for a in prints.tolist():
        for b in prints.tolist():
            if (a ^ b).bit_count() <= simhash_dedup.DISTANCE:
                assert root[a] == root[b]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 240)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 240)}


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, [(1, "a")]).where("false")
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0
    assert simhash_dedup.near_duplicate_groups(empty).select(F.count("*")).first()[0] == 0
