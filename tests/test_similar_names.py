"""Restaurants under several ids against all pairs of names. All names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from healthstar import jobs
from healthstar.operators.similar_names import resolve_restaurant_ids, similar_names
from healthstar.schema import DIM_RESTAURANT_SCHEMA, FACT_SCHEMA


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _all_pairs(restaurants: list, facts: list) -> dict:
    counts = Counter((f.restaurant_id, f.location_id) for f in facts)
    place = {}
    for (rid, location), n in sorted(counts.items(), key=lambda x: (-x[1], x[0][1])):
        place.setdefault(rid, location)
    names = {r.restaurant_id: (r.name or "").lower().replace(" ", "") for r in restaurants}
    root = {rid: rid for rid in names}
    used = sorted(rid for rid, n in names.items() if rid in place and n not in ("nan", "unknown", ""))
    for i, a in enumerate(used):
        for b in used[:i]:
            longer = max(len(names[a]), len(names[b]))
            if place[a] == place[b] and root[a] != root[b] and _distance(names[a], names[b]) * 100 <= 15 * longer:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    sizes = Counter(root.values())
    return {rid: (same, sizes[same]) for rid, same in root.items()}


def _damaged(draw: random.Random, name: str) -> str:
    for _ in range(draw.randrange(5)):
        at = draw.randrange(len(name))
        name = name[:at] + draw.choice(["", "x", "y" + name[at], " " + name[at].upper()]) + name[at + 1 :]
    return name


def test_nearly_equal_names_at_one_place_are_one_restaurant(spark):
    draw = random.Random(6)
    bases = ["".join(draw.choice("aeiounrst") for _ in range(draw.choice([5, 7, 13, 14, 20, 27, 41]))) for _ in range(60)]
    names = [_damaged(draw, draw.choice(bases)) for _ in range(400)] + ["Nan", "nan", "Un known", "", " ", "café 漢字 bar", "cafe 漢字 bar"]
    restaurants = [(str(i), n, "Thai") for i, n in enumerate(names)]
    facts = [(i, str(i), draw.choice([1, 2]), dt.date(2025, 1, 1), 7, "A", "Cold food", None) for i in range(len(names)) if i % 17]
    facts += [(1000 + i, str(i % 300), 1 + i % 3, dt.date(2025, 1, 1), 7, "A", "Cold food", None) for i in range(700)]
    dim, facts = spark.createDataFrame(restaurants, DIM_RESTAURANT_SCHEMA), spark.createDataFrame(facts, FACT_SCHEMA)
    expected = _all_pairs(dim.collect(), facts.collect())
    assert sum(n > 1 for _, n in expected.values()) > 100
    assert {r.restaurant_id: (r.same_as, r.ids) for r in resolve_restaurant_ids(dim, facts).collect()} == expected


def test_stored_restaurants(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("dim_restaurant", "fact_inspection")]
    found = {r.restaurant_id: (r.same_as, r.ids) for r in jobs.resolve_restaurant_ids(spark, sf001).collect()}
    assert found == _all_pairs(*(t.collect() for t in tables))


def test_no_task_holds_the_parts_of_all_names(spark):
    names = spark.createDataFrame([(1, "goldenlotuscafe"), (1, "goldenlotuscafé"), (2, "goldenlotuscafe")], "place long, name string")
    pairs = similar_names(names)
    assert [tuple(r) for r in pairs.collect()] == [(1, "goldenlotuscafe", "goldenlotuscafé")]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
