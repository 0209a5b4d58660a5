"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

The nearest centroid is found by walking lists of neighbours.  Every centroid
keeps the others sorted by their distance from it.  A vector starts at some
centroid and goes through its list; whenever a closer centroid turns up, it
goes on with that one's list.  A centroid more than twice as far from the
current one as the vector is cannot be closer, so there the walk ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.sources import table_path

#: Steps per unit of a component.
SCALE = 256
#: Largest component, after scaling, for which every squared distance is exact in 64 bits.
LARGEST = 1 << 26


class Neighbours:
    """Centroids with each one's list of neighbours, nearest first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.distance = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) of each vector; of equally near centroids the one with the smallest number.

        All vectors take their next step together.  Only a walk that goes
        strictly beyond twice the current distance ends, so a tie is always seen.
        """
        n, k = len(vectors), len(self.centroids)
        current, at = np.zeros(n, "i8"), np.zeros(n, "i8")
        best = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while True:
            walking = walking[at[walking] < k]
            walking = walking[self.distance[current[walking], at[walking]] <= 4 * best[walking]]
            if not len(walking):
                return current, best
            candidate = self.order[current[walking], at[walking]]
            at[walking] += 1
            new = ~visited[walking, candidate]
            rows, candidate = walking[new], candidate[new]
            visited[rows, candidate] = True
            d = ((vectors[rows] - self.centroids[candidate]) ** 2).sum(axis=1)
            closer = (d < best[rows]) | (d == best[rows]) & (candidate < current[rows])
            rows = rows[closer]
            current[rows], best[rows], at[rows] = candidate[closer], d[closer], 0


def scaled_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """(vec_id, v): vectors of ``dims`` finite components as whole numbers, rounded down.

    Other vectors are left out, as are those with a component of 262,144 or
    more, whose squared distances a 64-bit number cannot hold.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / SCALE, F.lit(False)))
    return vectors.filter((F.size("embedding") == dims) & fits).select("vec_id", parts.alias("v"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch.column("v")).to_numpy().reshape(batch.num_rows, -1)


def cluster_sums(rows: DataFrame, lists: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """Vectors per cluster and their component sums, added up in each task first."""
    k, dims = lists.centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), "i8")
        for batch in batches:
            v = _matrix(batch)
            cluster = lists.nearest(v)[0]
            np.add.at(total, cluster, np.column_stack([v, np.ones(len(v), "i8")]))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(k), dims + 1)), pa.array(np.tile(np.arange(dims + 1), k)), pa.array(total.ravel())], names=["cluster", "part", "total"])

    # one row per centroid and component
    found = rows.select("v").mapInArrow(sums, "cluster bigint, part bigint, total bigint").groupBy("cluster", "part").agg(F.sum("total")).collect()
    out = np.zeros((k, dims + 1), "i8")
    for cluster, part, total in found:
        out[cluster, part] = total
    return out[:, -1], out[:, :-1]


def clustered(vectors: DataFrame, k: int, rounds: int, seed: int, dims: int) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of each usable vector.

    The ``k`` vectors whose id has the smallest hash under ``seed`` are the
    first centroids.  Each round moves every centroid to the mean of its
    vectors, rounded down; one without vectors stays.  Distances are squared
    and in steps of 1/256.  Repeated rows count one by one.  A vector without
    id is clustered, and starts a centroid only if too few others do; with
    fewer than ``k`` vectors there are fewer clusters.
    """
    rows = scaled_vectors(vectors, dims)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(key.asc_nulls_last(), "v").limit(k).select("v").collect()
    centroids = np.array([r.v for r in first], "i8").reshape(-1, dims)
    if not len(centroids):
        return rows.select("vec_id", *[F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    for _ in range(rounds):
        counts, sums = cluster_sums(rows, Neighbours(centroids))
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
    lists = Neighbours(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = lists.nearest(_matrix(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype("i4")), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    placed = rows.mapInArrow(assign, f"vec_id {dict(rows.dtypes)['vec_id']}, cluster int, distance bigint").checkpoint()
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = placed.sparkSession.createDataFrame([(c, t, sum(inertia.values()), digests[c]) for c, t in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # at most k rows
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the corpus' embeddings after five rounds, to see and balance its topics."""
    return clustered(spark.read.parquet(table_path(root, "embeddings")), k=40, rounds=5, seed=2, dims=64)
