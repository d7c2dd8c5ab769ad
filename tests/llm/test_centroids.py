"""Clusters against plain exact rounds over the same vectors. All vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from healthstar.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, dimensions: int) -> list[tuple]:
    kept = [(i, v) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in kept]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest() if r[0] is not None else "none", r[1]))
    middle = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middle))

    for _ in range(rounds):
        members = [[] for _ in middle]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else m for g, m in zip(members, middle, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in found if c == k) for k in range(len(middle))]
    return [(i, c, d, inertia[c], sum(inertia), middle[c]) for i, d, c in found]


def vectors(seed: int, count: int, dimensions: int) -> list[tuple]:
    """Few different values, so that many distances are equal."""
    draw = np.random.default_rng(seed)
    return [(i, (draw.integers(-4, 5, dimensions) / 8).tolist()) for i in range(count)]


ODD = [
    (900, None), (901, []), (902, [0.5]), (903, [0.1, None, 0.2]), (904, [0.1, float("nan"), 0.2]), (905, [0.1, float("-inf"), 0.2]),
    (None, [0.3, -0.3, 0.1]), (906, [0.25, 0.25, 0.25]), (906, [0.25, 0.25, 0.25]), (907, [60.0, -60.0, 0.0]),
]


@pytest.mark.parametrize("clusters", [1, 8, 40])
def test_clusters_equal_plain_rounds(spark, clusters):
    rows = vectors(clusters, 300, 3) + ODD
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    found = centroids.cluster_vectors(table, clusters, rounds=4, dimensions=3).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(plain_clusters(rows, clusters, 4, 3), key=str)


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(*r, "x") for r in vectors(1, 3, 5)], SCHEMA)
    assert {r.distance for r in centroids.cluster_vectors(table, 8, dimensions=5).collect()} == {0}
    assert centroids.cluster_vectors(table.where("false"), 8, dimensions=5).collect() == []


@pytest.mark.parametrize(("count", "dimensions"), [(1, 2), (30, 1), (50, 4), (9, 64)])
def test_search_finds_the_nearest_and_of_equals_the_first(count, dimensions):
    draw = np.random.default_rng(count)
    middle, own = draw.integers(-5, 6, (count, dimensions)), draw.integers(-7, 8, (500, dimensions))
    exact = ((own[:, None] - middle[None]) ** 2).sum(axis=2)
    nearest, distance = centroids.SortedLists(middle).nearest(own)
    assert nearest.tolist() == exact.argmin(axis=1).tolist()
    assert distance.tolist() == exact.min(axis=1).tolist()
