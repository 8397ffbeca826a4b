"""Clustering of vectors around centroids, with distances to fixed pivots that rule centroids out.

Each vector's distances to a few pivots are worked out and stored once. By the
triangle inequality, a centroid is at least as far from a vector as their
distances to any pivot differ. So each round first bounds all centroids with a
few subtractions, and only those that may still be the nearest get their exact
distance. All arithmetic that decides is on integers, so results don't depend
on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import stored
from flightmart.llm.vectors import lists, matrix, whole_numbers

PIVOTS = 8
RESULT = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the points, or all, each as far as possible from those chosen before it."""
    chosen = points[:1]
    while len(chosen) < min(n, len(points)):
        nearest = np.min([_squared(points, p) for p in chosen], axis=0)
        chosen = np.concatenate([chosen, points[[int(nearest.argmax())]]])
    return chosen


def _squared(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its squared distance; of equally near ones, the first."""
    bounds = np.zeros((len(centroids), len(rows)))
    for number, pivot in enumerate(pivots):
        np.maximum(bounds, np.abs(np.sqrt(_squared(centroids, pivot))[:, None] - to_pivots[:, number]), out=bounds)
    # Roots are rounded, so bounds give way by more than their rounding errors.
    bounds = np.square(np.maximum(0, bounds * (1 - 1e-9) - 1e-6))
    guess = bounds.argmin(axis=0)
    apart = rows - centroids[guess]
    best, least = guess.copy(), np.einsum("ij,ij->i", apart, apart)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[number] <= least) & (guess != number))
        exact = _squared(rows[left], centroid)
        better = (exact < least[left]) | ((exact == least[left]) & (number < best[left]))
        best[left[better]], least[left[better]] = number, exact[better]
    return best, least


def cluster(vectors: DataFrame, seed: int = 2, n_clusters: int = 40, rounds: int = 5, width: int = 64,
            n_pivots: int = PIVOTS) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding; others are ignored).

    Vectors that haven't exactly ``width`` components, or have a null or
    non-finite one, are left out. The first centroids are the vectors whose
    ids, hashed with ``seed``, come first; with fewer vectors there are fewer
    centroids. Each round moves every centroid to the mean of its vectors,
    rounded down; one without vectors stays. Rows that repeat an id count one
    by one; a null id is hashed as an empty one.

    Returns a row per vector: vec_id, cluster, distance (squared, in units of
    1/SCALE), cluster_inertia, inertia and centroid_sha256. Squared distances
    must fit 64 bits, so components should stay below about a million.
    """
    kept = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where(F.size("x") == width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "x").limit(n_clusters).select("x").collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT)
    centroids = np.array([row[0] for row in first], np.int64)
    pivots = spread_out(centroids, n_pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["x"], width)
            far = np.sqrt(np.stack([_squared(rows, p) for p in pivots], axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(far)], ["vec_id", "x", "to_pivots"])

    rows = stored(kept.mapInArrow(measured, "vec_id bigint, x array<bigint>, to_pivots array<double>"), "pivot-table")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch["x"], width)
        to_pivots = batch["to_pivots"].flatten().to_numpy().reshape(len(x), len(pivots))
        return x, *nearest(x, to_pivots, centroids, pivots)

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The centroids after a round. Tasks return one row per cluster, so a crowded one is no trouble."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                x, best, _ = assigned(batch, centroids)
                np.add.at(total, best, x)
                count += np.bincount(best, minlength=len(count))
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(count[used]), lists(total[used])], ["cluster", "n", "total"])

        of = lambda i: F.sum(F.col("total")[i].cast("decimal(38,0)"))
        found = rows.mapInArrow(sums, "cluster bigint, n bigint, total array<bigint>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[of(i) for i in range(width)]).alias("total")).collect()
        after = centroids.copy()
        for number, n, total in found:
            after[number] = [int(t) // n for t in total]
        return after

    for _ in range(rounds):
        centroids = moved(centroids)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, least = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(best.astype(np.int32)), pa.array(least)], ["vec_id", "cluster", "distance"])

    result = stored(rows.mapInArrow(placed, "vec_id bigint, cluster int, distance bigint"), "clustered")
    inertia = dict(result.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))
    return result.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )

