"""Cluster vectors around centroids, skipping centroids that a table of pivot distances rules out.

The distances of every vector to a few fixed pivots are computed once and stored
beside it. By the triangle inequality, a vector is at least as far from a
centroid as their distances to any pivot differ. Each round compares these
differences first, and only the centroids that may still be the nearest get an
exact distance in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import stored
from reelsync.llm.vectors import matrix, whole_vectors

#: Far above the rounding error of a difference of two distances.
SLACK = 1e-12


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    gaps = left.astype(np.int64) - right
    return np.einsum("...i,...i->...", gaps, gaps)


def spread_out(candidates: np.ndarray, count: int) -> np.ndarray:
    """Pivots far from each other: the first candidate, then always the one farthest from those taken."""
    taken, nearest = [], np.full(len(candidates), np.iinfo(np.int64).max)
    while len(taken) < min(count, len(candidates)):
        taken.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(candidates, candidates[taken[-1]]))
    return candidates[taken]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its exact squared distance."""
    least = np.zeros((len(vectors), len(centroids)))
    for own, pivot in zip(to_pivots.T, pivots):
        other = np.sqrt(squared(centroids, pivot))
        least = np.maximum(least, np.abs(own[:, None] - other) - SLACK * (own[:, None] + other))
    least *= least
    cluster = least.argmin(axis=1)
    distance = squared(vectors, centroids[cluster])
    first = cluster.copy()
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, number] <= distance) & (first != number))
        exact = squared(vectors[left], centroid)
        closer = (exact < distance[left]) | (exact == distance[left]) & (number < cluster[left])
        cluster[left[closer]], distance[left[closer]] = number, exact[closer]
    return cluster, distance


def moved(centroids: np.ndarray, table: DataFrame, pivots: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; those without vectors stay.

    Every task sends one sum per centroid and component, whatever its number of vectors.
    """
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts
        for batch in batches:
            vectors = matrix(batch.column("embedding"), width)
            cluster, _ = nearest_centroids(vectors, matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)
            for number in np.unique(cluster):
                own = vectors[cluster == number]
                sums[number] += np.append(own.sum(axis=0, dtype=np.int64), len(own))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    totals = (table.mapInArrow(add_up, "place bigint, total bigint")
              .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    after = centroids.copy()
    sums = {row.place: int(row.total) for row in totals}
    for number in range(len(centroids)):
        first = number * (width + 1)
        if count := sums.get(first + width):
            after[number] = [sums[first + at] // count for at in range(width)]
    return after


def cluster_vectors(vectors: DataFrame, count: int = 16, rounds: int = 3, scale: int = 64, length: int = 64,
                    seed: int = 1, pivot_count: int = 8, pivot_sample: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Columns vec_id, cluster and distance (squared) of every vector, and the final centroids.

    Takes the columns vec_id and embedding. Components are scaled and rounded
    down; vectors of another length or with null or non-finite components are
    left out. The first centroids are the vectors with the smallest hash of seed
    and vec_id; with fewer vectors than ``count`` there are fewer centroids. The
    pivots come from ``pivot_sample`` vectors in the same order; they only decide
    how many distances can be skipped. Repeated rows are vectors of their own, a
    null vec_id is kept, and an empty table gives an empty result.
    """
    whole = whole_vectors(vectors.select("vec_id", "embedding"), scale, length=length)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "embedding").limit(max(count, pivot_sample)).collect()
    sample = np.array([row.embedding for row in first], np.int64).reshape(-1, length)
    centroids, pivots = sample[:count], spread_out(sample[:pivot_sample], pivot_count)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("embedding"), length)
            far = np.sqrt(np.stack([squared(own, pivot) for pivot in pivots], axis=1)) if len(own) else np.zeros((0, 1))
            ends = np.arange(len(own) + 1, dtype=np.int32) * far.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(far.ravel()))],
                names=["vec_id", "embedding", "to_pivots"])

    table = stored(whole.mapInArrow(measure, "vec_id bigint, embedding array<int>, to_pivots array<double>"), "pivots")
    for _ in range(rounds):
        centroids = moved(centroids, table, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(
                matrix(batch.column("embedding"), length), matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids
