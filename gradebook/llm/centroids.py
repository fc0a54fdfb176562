"""K-means over integer vectors whose distances are looked up, not computed.

Components are scaled and floored to integers, so few different values occur. In every round, each dimension gets a
table of the squared difference between each value that occurs and each centroid. The distance of a vector is then a sum
of table rows, gathered with numpy. All sums are exact integers, so the result doesn't depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.texts import stage

# Components below this size keep sums of squares over thousands of dimensions within 64 bits.
LARGEST = 1 << 25


def integer_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64,
                    scale: int = 64) -> DataFrame:
    """``key`` and ``point``, the floor of ``scale`` times each component, of the usable vectors.

    Left out are vectors that are null, have another number of components, or hold one that is null, infinite, not a
    number, or of :data:`LARGEST` or more once scaled.
    """
    scaled = F.transform(F.col(vector), lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(usable).select(key, F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("point"))


def first_centroids(points: DataFrame, count: int, seed: int, key: str = "vec_id") -> np.ndarray:
    """The points whose SHA-256 of ``seed:key`` is smallest. Points without a key are never chosen."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    chosen = points.where(F.col(key).isNotNull()).select("point", mark.alias("mark")).orderBy("mark", "point").limit(count)
    return np.array([row["point"] for row in chosen.collect()], np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each point; the smaller number wins ties."""
    total = np.zeros((len(points), len(centroids)), np.int64)
    for dimension in range(points.shape[1]):
        values, place = np.unique(points[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[None, :, dimension]) ** 2
        total += table[place]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(points)), best]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("point").flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(batch.num_rows, -1)


def move(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of the points nearest to each; one without points stays.

    A task sends one row for each centroid, whatever it has read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch)
                cluster, _ = nearest(own, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    total[number] += own[cluster == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(count), pa.array(list(total))],
                                         ["cluster", "points", "total"])

    parts = points.select("point").mapInArrow(run, "cluster long, points long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("points").alias("points"), *(
        F.sum(F.col("total")[d]).alias(f"total_{d}") for d in range(centroids.shape[1])))
    moved = centroids.copy()
    for row in sums.where("points > 0").collect():
        moved[row["cluster"]] = [row[f"total_{d}"] // row["points"] for d in range(centroids.shape[1])]
    return moved


def assign(points: DataFrame, centroids: np.ndarray, key: str = "vec_id") -> DataFrame:
    """``key``, ``cluster`` and squared ``distance`` of every point."""
    schema = T.StructType([points.schema[key], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 schema.names)

    return points.mapInArrow(run, schema)


def checksum(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64,
                    count: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds, one row each, repeated keys included.

    ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its sums over the vector's cluster and over all,
    and ``centroid_sha256`` is of the final centroid's components joined by commas. :func:`integer_vectors` says which
    vectors are left out. With fewer vectors than ``count`` there are as many clusters as vectors with a key; without
    any, the result is empty.
    """
    points = stage(integer_vectors(vectors, key, vector, size, scale), "integer-vectors")
    centroids = first_centroids(points, count, seed, key)
    if not len(centroids):
        return assign(points.limit(0), np.zeros((1, size), np.int64), key).select(
            key, "cluster", "distance", F.lit(0).cast("long").alias("cluster_inertia"), F.lit(0).cast("long").alias("inertia"),
            F.lit("").alias("centroid_sha256"))
    for _ in range(rounds):
        centroids = move(points, centroids)
    placed = stage(assign(points, centroids, key), "clustered-vectors")
    sums = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}

    def by_cluster(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    return placed.select(key, "cluster", "distance",
                         by_cluster([sums.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                         F.lit(sum(sums.values())).cast("long").alias("inertia"),
                         by_cluster([checksum(c) for c in centroids]).alias("centroid_sha256"))
