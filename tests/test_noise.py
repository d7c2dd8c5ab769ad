"""Fault injection: rates within four binomial standard deviations, exact copies and permutations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from healthstar import jobs
from healthstar.operators import noise
from healthstar.schema import RAW_COLUMNS
from healthstar.sources import api, tables


def within(hits: int, n: int, p: float) -> bool:
    return abs(hits - n * p) <= 4 * math.sqrt(n * p * (1 - p))


@pytest.fixture(scope="module")
def records(spark, sf001):
    return {(r.run_id, r.record_no): r for r in api.map_api_fields(tables.api_pages(spark, sf001)).collect()}


def test_case_noise(spark, sf001, records):
    out = jobs.inject_case_noise(spark, sf001).collect()
    assert len(out) == len(records)
    lower = upper = n = 0
    for r in out:
        src = records[(r.run_id, r.record_no)].name
        assert r.name in (src, None if src is None else src.lower(), None if src is None else src.upper())
        if src is not None and src.lower() != src.upper() and src not in (src.lower(), src.upper()):
            n += 1
            lower += r.name == src.lower()
            upper += r.name == src.upper()
    assert n > 1000 and within(lower, n, 0.10) and within(upper, n, 0.09)


def test_blanks(spark, sf001, records):
    out = jobs.inject_blanks(spark, sf001).collect()
    for col, p in noise.BLANK_RATES.items():
        n = blanked = 0
        for r in out:
            src = getattr(records[(r.run_id, r.record_no)], col)
            if src is not None:
                n += 1
                blanked += getattr(r, col) is None
                assert getattr(r, col) in (None, src)
        assert within(blanked, n, p), col


def test_date_formats(spark, sf001, records):
    out = jobs.inject_date_formats(spark, sf001).collect()
    shares = Counter()
    n = 0
    for r in out:
        src = records[(r.run_id, r.record_no)].inspection_date
        try:
            day = dt.date.fromisoformat(src[:10]) if src and len(src) >= 10 and src[4] == "-" else None
        except ValueError:
            day = None
        if day is None:
            assert r.inspection_date == src
            continue
        n += 1
        for fmt, pattern in (("iso", "%Y-%m-%d"), ("dmy", "%d/%m/%Y"), ("mdy", "%m-%d-%Y")):
            if r.inspection_date == day.strftime(pattern):
                shares[fmt] += 1
                break
        else:
            raise AssertionError((src, r.inspection_date))
    assert within(shares["iso"], n, 0.6) and within(shares["dmy"], n, 0.2) and within(shares["mdy"], n, 0.2)


def test_duplicates(spark, sf001, records):
    out = jobs.inject_duplicates(spark, sf001).collect()
    originals = [r for r in out if not r.is_copy]
    copies = [r for r in out if r.is_copy]
    assert len(originals) == len(records)
    runs = Counter(k[0] for k in records)
    per_run = Counter(r.run_id for r in copies)
    assert per_run == Counter({run: 400 for run in runs})
    for r in copies:
        src = records[(r.run_id, r.record_no)]
        assert tuple(getattr(r, c) for c in RAW_COLUMNS) == tuple(getattr(src, c) for c in RAW_COLUMNS)
    times = Counter((r.run_id, r.record_no) for r in copies)
    for (run, _), k in times.items():
        if runs[run] > 1000:
            assert k <= 30


def test_no_copies_for_empty_input(spark):
    empty = spark.createDataFrame([], "run_id bigint, record_no int, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert noise.inject_duplicates(empty).count() == 0


def test_shuffle_is_a_permutation(spark, sf001, records):
    out = jobs.shuffle_rows(spark, sf001).collect()
    assert sorted((r.run_id, r.record_no) for r in out) == sorted(records)
    by_run = {}
    for r in out:
        by_run.setdefault(r.run_id, []).append(r.position)
    for run, positions in by_run.items():
        assert sorted(positions) == list(range(1, len(positions) + 1))
    assert any(r.position != r.record_no for r in out)


def test_corrupt_dataset(spark, sf001, records):
    out = jobs.corrupt_dataset(spark, sf001).collect()
    runs = Counter(k[0] for k in records)
    assert Counter(r.run_id for r in out) == Counter({run: n + 400 for run, n in runs.items()})
    for run in runs:
        lines = sorted(r.line_no for r in out if r.run_id == run)
        assert lines == list(range(1, runs[run] + 401))
    kept = ["restaurant_id", "borough", "violation_description", "critical_flag"]
    out_ids = Counter(tuple(getattr(r, c) for c in ["run_id", *kept]) for r in out)
    in_ids = Counter(tuple(getattr(r, c) for c in ["run_id", *kept]) for r in records.values())
    assert all(out_ids[k] >= n for k, n in in_ids.items())
    assert sum(out_ids.values()) - sum(in_ids.values()) == 400 * len(runs)


def test_same_seed_same_rows(spark, sf001):
    a = sorted(tuple(r) for r in jobs.corrupt_dataset(spark, sf001).collect())
    b = sorted(tuple(r) for r in jobs.corrupt_dataset(spark, sf001).collect())
    assert a == b
