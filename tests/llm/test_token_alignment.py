"""Aligned tokens against plain loops over the same ids. All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest
from text_rows import frame, odd_rows
from tokenizers import Tokenizer

from healthstar.llm import token_alignment

ROWS = [
    *((i, f"The {i}th  thing isn't café {i % 7}, naïveté\n\tand  so on ... don't 漢字{i} 😀") for i in range(60)),
    (100, "<|endoftext|> </s> <0x41> ▁ with the mark of a word's start"),
    (101, "<|endoftext|> </s> <s> <unk> <0x41>A"),
    (102, "interoperability " * 300),
    (103, "  leading and trailing  "),
    (104, "a" * 3000),
    (106, "far" + " " * 1_500_000 + "apart"),
    (105, "Straße; Zusammenhänge und überraschende Wörter, während niemand zusieht. " * 2000),
    *odd_rows(),
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return out


def plain_links(a: list[tuple], b: list[tuple]) -> list[tuple[int, int]]:
    out, first = [], 0
    for start, end, i in a:
        while first < len(b) and b[first][1] <= start:
            first += 1
        at = first
        while at < len(b) and b[at][0] < end:
            out.append((i, b[at][2]))
            at += 1
    return out


def plain_groups(a: list[tuple], b: list[tuple]) -> list[str]:
    ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    sides = [{e: [] for e in ends} for _ in "ab"]
    for side, tokens in zip(sides, (a, b), strict=True):
        k = 0
        for _, e, i in tokens:
            while ends[k] < e:
                k += 1
            side[ends[k]].append(str(i))
    return [f"{','.join(sides[0][e])}|{','.join(sides[1][e])}" for e in ends]


def expected(pair, rows: list[tuple]) -> list[tuple]:
    each, documents = [], defaultdict(int)
    for (i, _), (x, y) in zip(rows, pair.encode([t for _, t in rows]), strict=True):
        a, b = spans(x, pair.a_bytes), spans(y, pair.b_bytes)
        links, groups = plain_links(a, b), plain_groups(a, b)
        each.append((i, len(a), len(b), links, groups))
        for p in set(links):
            documents[p] += 1
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return [
        (i, a, b, len(g), len(ls), sum(documents[p] == best[p[0]] for p in ls), sum(documents[p] for p in ls), ";".join(g))
        for i, a, b, ls, g in each
    ]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 20])
def test_alignment_equals_plain_loops(spark, paths, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", frequent)
    found = token_alignment.align_tokens(frame(spark, ROWS), *paths)
    assert found.columns == ["doc_id", "row", "spans", "kept", *token_alignment.MEASURES, "n_best", "count_sum", "groups"]
    got = [(r.doc_id, *r[4:]) for r in found.collect()]
    wanted = expected(token_alignment.tokenizer_pair(*(open(p, "rb").read() for p in paths)), ROWS)
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_texts_that_differ_under_both_have_no_tokens(spark, paths):
    rows = {r.doc_id: r for r in token_alignment.align_tokens(frame(spark, ROWS), *paths, digest=True).collect()}
    assert [rows[i].n_a for i in (100, 901, 902)] == [0, 0, 0]
    assert rows[902].groups_sha256 == ""
    assert rows[101].n_a > 10
    assert len(rows[101].groups_sha256) == len(hashlib.sha256().hexdigest())


def test_tokens_hold_the_bytes_of_the_text(paths):
    pair = token_alignment.tokenizer_pair(*(open(p, "rb").read() for p in paths))
    (a, b), = pair.encode(["two  words\n漢"])
    assert b"".join(pair.a_bytes[i] for i in a) == b"".join(pair.b_bytes[i] for i in b) == " two  words\n漢".encode()
    same = [(i, j) for i, j in enumerate(pair.same) if j >= 0]
    assert len(same) > 5000
    assert all(pair.a_bytes[i] == pair.b_bytes[j] for i, j in same)


def test_empty_table(spark, paths):
    assert token_alignment.align_tokens(frame(spark, [(1, "a")]).where("false"), *paths).count() == 0


def test_ids_equal_those_of_the_tokenizers_library(paths):
    pair = token_alignment.tokenizer_pair(*(open(p, "rb").read() for p in paths))
    library = Tokenizer.from_file(paths[0])
    library.encode_special_tokens = True
    texts = [t for _, t in ROWS if t]
    for text, (a, _) in zip(texts, pair.encode(texts), strict=True):
        assert a in ([], library.encode(f" {text}", add_special_tokens=False).ids)
