"""Cluster vectors around centroids, in whole numbers, so that every run gives the same clusters.

The nearest centroid is found with the threshold algorithm: each dimension has a list of the
centroids sorted by their value there. From a vector's own value each list is walked outward, one
centroid a step, and every centroid met is compared exactly. A centroid not met yet lies at
least as far off in each dimension as the list has been walked, so the search ends once the sum of
these squared distances exceeds the best exact one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.session import written

# A component is taken as the whole number of 1/SCALE below it.
SCALE = 1024

# Scaled components up to this keep squared distances within 64 bits.
LARGEST = 1 << 26

BLOCK_VECTORS = 2048

FAR = np.iinfo(np.int64).max


class SortedLists:
    """The centroids, sorted along each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        edge = np.full((1, centroids.shape[1]), FAR)
        self.values = np.concatenate([edge, np.take_along_axis(centroids, self.order, axis=0), edge])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and its squared distance; of equally near ones the first."""
        count, dimensions = len(self.centroids), np.arange(vectors.shape[1])
        inner = self.values[1:-1]
        above = 1 + np.column_stack([np.searchsorted(inner[:, d], vectors[:, d]) for d in dimensions])
        below = above - 1
        best, distance = np.full(len(vectors), count), np.full(len(vectors), FAR)
        met = np.zeros((len(vectors), count), bool)
        open_ = np.arange(len(vectors))
        for _ in range(count):
            own = vectors[open_]
            down, up = self._gap(own, below[open_], dimensions), self._gap(own, above[open_], dimensions)
            lower = down <= up
            place = np.where(lower, below[open_], above[open_])
            below[open_] -= lower
            above[open_] += ~lower

            new = np.zeros((len(open_), count), bool)
            new[np.arange(len(open_))[:, None], self.order[place - 1, dimensions]] = True
            new &= ~met[open_]
            met[open_] |= new
            for c in np.flatnonzero(new.any(axis=0)):
                who = open_[new[:, c]]
                exact = ((vectors[who] - self.centroids[c]) ** 2).sum(axis=1)
                nearer = (exact < distance[who]) | ((exact == distance[who]) & (c < best[who]))
                best[who[nearer]], distance[who[nearer]] = c, exact[nearer]

            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            open_ = open_[frontier <= distance[open_]]
            if not len(open_):
                break
        return best, distance

    def _gap(self, own: np.ndarray, place: np.ndarray, dimensions: np.ndarray) -> np.ndarray:
        """How far the centroids at these places of the lists are from the vectors; beyond a list's ends, far."""
        value = self.values[place, dimensions]
        return np.where(value == FAR, FAR, np.abs(own - np.where(value == FAR, 0, value)))


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for row in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(row, BLOCK_VECTORS)
            vectors = part.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            if np.abs(vectors).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST // SCALE} are too large for exact distances")
            yield part, vectors


def whole_vectors(vectors: DataFrame, dimensions: int, vec_id: str, vector: str) -> DataFrame:
    """Rows (id, vector) of all usable vectors, in whole numbers."""
    given = F.col(f"`{vector}`")
    usable = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(given, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where((F.size(given) == dimensions) & usable).select(F.col(f"`{vec_id}`").alias("id"), scaled.alias("vector"))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean, rounded down, of the vectors nearest to them; those without any stay."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedLists(centroids)
        totals, members = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for _, part in _blocks(batches, dimensions):
            nearest, _ = lists.nearest(part)
            members += np.bincount(nearest, minlength=count)
            for c in np.unique(nearest):
                totals[c] += part[nearest == c].sum(axis=0)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(used, dimensions), pa.int32()),
                pa.array(np.tile(np.arange(dimensions), len(used)), pa.int32()),
                pa.array(totals[used].ravel()),
                pa.array(np.repeat(members[used], dimensions)),
            ],
            ["cluster", "dimension", "total", "members"],
        )

    sums = vectors.select("vector").mapInArrow(add_up, "cluster int, dimension int, total long, members long")
    out = centroids.copy()
    for r in sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        out[r.cluster, r.dimension] = r.total // r.members
    return out


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, vec_id: str = "vec_id", vector: str = "embedding", seed: int = 3
) -> DataFrame:
    """Every usable vector's cluster after ``rounds`` rounds of moving the centroids, and one last assignment.

    Usable are vectors with exactly ``dimensions`` components, none of them null, infinite or NaN;
    others have no row in the result. The first centroids are the vectors with the smallest
    hashes of ``seed`` and id, fewer if there are fewer vectors; a null id comes last. Returns the id,
    ``cluster``, ``distance`` (squared, in 1/1024), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid``. Rows that repeat an id are vectors of their own;
    other columns are left out.
    """
    spark = vectors.sparkSession
    whole = written(spark, whole_vectors(vectors, dimensions, vec_id, vector), "whole-vectors")
    rank = F.coalesce(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), F.lit("none"))
    first = whole.orderBy(rank, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        last, centroids = centroids, moved(whole, centroids)
        if (last == centroids).all():
            break  # further rounds would change nothing

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedLists(centroids)
        for rows, part in _blocks(batches, dimensions):
            nearest, distance = lists.nearest(part)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"]
            )

    schema = whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    assigned = written(spark, whole.mapInArrow(assign, schema), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    each = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = assigned.join(F.broadcast(each), "cluster")
    return joined.select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
