"""Breaks in monthly scores against all ways to cut a series, and on planted changes."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from healthstar import jobs
from healthstar.plans.score_breaks import best_segments, monthly_score_breaks
from healthstar.schema import DIM_RESTAURANT_SCHEMA, FACT_SCHEMA


def _cost(means: list[float], cuts: tuple[int, ...]) -> float:
    n = len(means)
    wavering = sum((b - a) ** 2 for a, b in zip(means, means[1:], strict=False)) / (n - 1) / 2 if n > 1 else 0
    edges = [0, *cuts, n]
    parts = [means[a:b] for a, b in zip(edges, edges[1:], strict=False)]
    return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 3 * math.log(n) * wavering * len(parts)


@pytest.mark.parametrize("seed", range(12))
def test_segments_are_the_cheapest_of_all(seed):
    draw = random.Random(seed)
    means = [draw.choice([5, 5, 20]) + draw.random() * draw.choice([0, 1, 6]) for _ in range(1 + seed)]
    every = [cuts for k in range(len(means)) for cuts in combinations(range(1, len(means)), k)]
    found = best_segments(np.array(means))
    assert [a for a, _ in found] == [0, *[b for _, b in found[:-1]]] and found[-1][1] == len(means)
    least = min(_cost(means, cuts) for cuts in every)
    assert _cost(means, tuple(a for a, _ in found[1:])) == pytest.approx(least, abs=1e-9)


def test_constant_series_stays_whole():
    assert best_segments(np.full(40, 0.1)) == [(0, 40)]


def test_planted_changes_are_found(spark):
    draw = random.Random(2)
    restaurants = [("1", "A", "Thai"), ("2", "B", "Thai"), ("3", "C", None), ("4", "D", "Deli")]
    facts = []
    for month in range(48):
        day = dt.date(2020 + month // 12, month % 12 + 1, 5)
        for _ in range(30):
            facts += [("1", day, (10 if month < 20 else 25) + draw.randrange(-3, 4)), ("3", day, 12 + draw.randrange(-3, 4))]
        facts += [("2", day, None), ("4", dt.date(1900, 1, 1), 90)]
    facts.append(("4", dt.date(2021, 7, 1), 8))
    rows = [(i, r, 1, d, s, "A", "Cold food", None) for i, (r, d, s) in enumerate(facts)]
    found = monthly_score_breaks(spark.createDataFrame(rows, FACT_SCHEMA), spark.createDataFrame(restaurants, DIM_RESTAURANT_SCHEMA)).collect()
    assert {(r.category, r.segment_no, r.first_month, r.last_month, r.months, round(r.average_score)) for r in found} == {
        ("Thai", 1, "2020-01", "2021-08", 20, 10),
        ("Thai", 2, "2021-09", "2023-12", 28, 25),
        (None, 1, "2020-01", "2023-12", 48, 12),
        ("Deli", 1, "2021-07", "2021-07", 1, 8),
    }


def test_segments_cover_all_months_of_stored_facts(spark, sf001):
    found = jobs.monthly_score_breaks(spark, sf001).collect()
    by_category = {}
    for r in sorted(found, key=lambda r: (r.category or "", r.segment_no)):
        assert r.segment_no == len(by_category.setdefault(r.category, [])) + 1
        assert not by_category[r.category] or by_category[r.category][-1].last_month < r.first_month
        by_category[r.category].append(r)
    assert len(by_category) > 5
