"""Exact k-means on integer vectors that skips distances its bounds can rule out.

Every vector remembers, for each centroid, the last distance computed and the
round it was computed in.  A centroid that has moved since can have come closer
by at most the length of its total displacement between the two rounds.  The
centroids of all rounds are kept, so that this is one straight distance and not
the longer sum of the moves in between.  Where a bound cannot decide, the
distance is computed again from the integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components from here on are left out: squared distances between them do not fit in 64 bits.
LARGEST = 1 << 27
#: Relative slack of bounds, far above the rounding error of square roots.
SLACK = 1e-9
STATE = "vec_id long, point binary, cluster int, distance binary, computed binary"


def scaled_points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``: the components of each usable vector as floor(``scale`` * x), in 32-bit integers."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1)
            fitting = np.flatnonzero(own.value_lengths().fill_null(0).to_numpy() == size)
            values = own.take(pa.array(fitting)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            whole = np.floor(values.reshape(-1, size) * scale)  # nulls have become NaN
            usable = (np.abs(whole) < LARGEST).all(axis=1)
            rows = whole[usable].astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(fitting[usable])), pa.array([row.tobytes() for row in rows], pa.binary())],
                names=["vec_id", "point"],
            )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(points, "vec_id long, point binary")


def table(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """A binary column of equally long values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the centroid beside it."""
    apart = points.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


def reassign(
    points: np.ndarray, cluster: np.ndarray, distance: np.ndarray, computed: np.ndarray, history: np.ndarray
) -> np.ndarray:
    """Nearest centroid of the last round in ``history`` for every point; ties go to the smaller number.

    ``history`` is rounds x clusters x components.  ``distance`` and
    ``computed`` (points x clusters) are updated where a distance was computed.
    """
    now, rows = len(history) - 1, np.arange(len(points))
    moved = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(axis=2))

    def compute(which: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        exact = squared(points[which], history[-1][centroid])
        distance[which, centroid], computed[which, centroid] = np.sqrt(exact), now
        return exact

    centroids = np.arange(history.shape[1])
    shift = moved[computed, centroids]
    least = (distance - shift) * (1 - SLACK) - SLACK
    least[rows, cluster] = np.inf
    open_ = np.flatnonzero(least.min(axis=1) <= (distance + shift)[rows, cluster] * (1 + SLACK))
    nearest = cluster.copy()
    best = compute(open_, cluster[open_])
    for centroid in centroids:
        closer = np.flatnonzero(least[open_, centroid] <= np.sqrt(best) * (1 + SLACK))
        exact = compute(open_[closer], np.full(len(closer), centroid))
        old = nearest[open_[closer]]
        won = (exact < best[closer]) | ((exact == best[closer]) & (centroid < old))
        nearest[open_[closer[won]]], best[closer[won]] = centroid, exact[won]
    return nearest


def assign(state: DataFrame, centroids: Sequence[np.ndarray]) -> DataFrame:
    """``state`` brought to the last of the given rounds of centroids; without a ``cluster``, from nothing."""
    history, first = np.stack(centroids), "cluster" not in state.columns
    clusters, size = history.shape[1:]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = table(batch.column(1), "<i4", size)
            if first:
                cluster = np.zeros(len(points), np.int32)
                distance, computed = np.zeros((len(points), clusters)), np.zeros((len(points), clusters), np.uint16)
            else:
                cluster = batch.column(2).to_numpy()
                distance = table(batch.column(3), float, clusters).copy()
                computed = table(batch.column(4), np.uint16, clusters).copy()
            cluster = reassign(points, cluster, distance, computed, history)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(cluster, pa.int32()), *(
                    pa.array([row.tobytes() for row in own], pa.binary()) for own in (distance, computed))],
                names=["vec_id", "point", "cluster", "distance", "computed"],
            )

    return state.mapInArrow(step, STATE)


def updated(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's componentwise mean; a cluster without vectors keeps its centroid."""
    clusters, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            points, cluster = table(batch.column(0), "<i4", size), batch.column(1).to_numpy()
            for own in np.unique(cluster):
                total[own] += points[cluster == own].sum(axis=0, dtype=np.int64)
            count += np.bincount(cluster, minlength=clusters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(clusters), size)), pa.array(np.tile(np.arange(size), clusters)),
             pa.array(total.ravel()), pa.array(np.repeat(count, size))], names=["cluster", "component", "total", "n"])

    parts = state.select("point", "cluster").mapInArrow(sums, "cluster long, component long, total long, n long")
    exact = parts.groupBy("cluster", "component").agg(
        *(F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("total", "n")))
    fresh = centroids.copy()
    for row in exact.where("n > 0").collect():  # clusters x components numbers
        fresh[row["cluster"], row["component"]] = int(row["total"]) // int(row["n"])
    return fresh


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster, squared distance and inertia of every vector after ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Rows
    whose embedding is null, has another length than ``size``, or holds a null,
    non-finite or immense component are left out; repeated rows all count.  The
    first centroids are the vectors whose ids have the smallest digests; with
    fewer vectors than ``clusters`` there are fewer clusters.

    Rounds read and write the state in memory or on the executors' disks.  It
    derives from the input by steps within partitions, so a lost executor costs
    those partitions only.
    """
    spark = vectors.sparkSession
    points = scaled_points(vectors, size, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select(digest.alias("digest"), "point").orderBy("digest", "point").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    history = [np.stack([np.frombuffer(row["point"], "<i4") for row in first]).astype(np.int64)]
    state = assign(points, history).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        history.append(updated(state, history[-1]))
        before, state = state, assign(state, history).persist(StorageLevel.MEMORY_AND_DISK)
        state.select("cluster").write.format("noop").mode("overwrite").save()
        before.unpersist()
    return with_inertia(state, history[-1])


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def with_inertia(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The result's columns from the last state: exact distances and their sums over clusters and over all."""
    size = centroids.shape[1]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = squared(table(batch.column(1), "<i4", size), centroids[batch.column(2).to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(exact)],
                                             names=["vec_id", "cluster", "distance"])

    measured = state.select("vec_id", "point", "cluster").mapInArrow(distances, "vec_id long, cluster int, distance long")
    sums = {row["cluster"]: int(row["n"]) for row in measured.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("n")).collect()}
    about = state.sparkSession.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest())
         for i, own in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return measured.join(F.broadcast(about), "cluster").select(*(part.split()[0] for part in RESULT.split(", ")))
