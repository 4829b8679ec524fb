"""Centroid clustering of vectors by a tournament of bisectors.

Vectors are rounded down to integers, so every step is exact and a rerun gives the same clusters.
Between two centroids lies a plane of points equally far from both.  Its normal and threshold are
computed once per round for all pairs of centroids.  A vector starts with centroid 0 and meets the others
in turn: the sign of one linear form tells which of two centroids is farther and drops out.

Tasks add up their vectors per cluster, so a round shuffles a few rows per task and sends one sum
per cluster and component to the driver, however many vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch


class Clusters(NamedTuple):
    #: (id, cluster, distance), one row per vector that takes part; ``distance`` is squared.
    members: DataFrame
    #: (cluster, centroid, size, inertia), one row per centroid; ``inertia`` sums the members' distances.
    centroids: DataFrame


class Bisectors:
    """The planes between all pairs of centroids: i is at least as near as j where normal . x >= threshold."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids**2).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[:, None] - centroids[None, :])
        self.thresholds = squares[:, None] - squares[None, :]

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row, the smaller number of equally near ones."""
        winner = np.zeros(len(rows), dtype=np.int32)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", self.normals[winner, rival], rows) - self.thresholds[winner, rival]
            winner[side < 0] = rival
        return winner


def largest_component(dims: int) -> int:
    """Up to this size, no sum over ``dims`` components leaves 64 bits."""
    return min(2**31 - 1, math.isqrt(2**63 // (5 * dims)) - 1)


def integer_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each cluster, rounded down; those of empty clusters stay."""
    count, dims = centroids.shape
    planes = Bisectors(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dims + 1), dtype=np.int64)
        for batch in batches:
            rows = integer_rows(batch.column(0), dims)
            np.add.at(sums, planes.nearest(rows), np.insert(rows, dims, 1, axis=1))
        for cluster in np.flatnonzero(sums[:, dims]):
            yield pa.RecordBatch.from_arrays([pa.array([cluster], pa.int32()), pa.array([sums[cluster]], pa.list_(pa.int64()))], names=["cluster", "sums"])

    sums = vectors.select("vector").mapInArrow(add_up, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "value"))
    found = {(r["cluster"], r["at"]): int(r["total"]) for r in sums.groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect()}
    means = centroids.copy()
    for (cluster, at), total in found.items():
        if at < dims:
            means[cluster, at] = total // found[cluster, dims]
    return means


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clusters:
    """Cluster vectors of ``dims`` components x, taken as floor(scale * x).

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, null ids last.
    Each round assigns all vectors and moves the centroids; a last assignment gives the result.  With
    fewer vectors than ``clusters``, each starts a cluster.  Repeated rows count as often as
    they occur.  Vectors of another length, with null or non-finite components, or with components
    so large that squared distances leave 64 bits (beyond 2.6 million at 64 components) are left out.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clusters")
    most = largest_component(dims)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        F.expr(f"size(vector) = {dims} AND forall(vector, x -> x IS NOT NULL AND abs(DOUBLE(x) * {scale}) < {most})")
    )
    whole = scratch.store("vectors", rows.withColumn("vector", F.expr(f"transform(vector, x -> INT(floor(DOUBLE(x) * {scale})))")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    first = [r["vector"] for r in whole.orderBy(order, "vector").limit(clusters).select("vector").collect()]
    centroids = np.array(first, dtype=np.int64).reshape(len(first), dims)
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = integer_rows(batch.column(1), dims)
            nearest = planes.nearest(found)
            distance = ((found - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest), pa.array(distance)], names=["id", "cluster", "distance"])

    kind = whole.schema["id"].dataType.simpleString()
    members = scratch.store("members", whole.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    totals = {r["cluster"]: (r["size"], r["inertia"]) for r in members.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia")).collect()}
    table = [(i, c.tolist(), *totals.get(i, (0, 0))) for i, c in enumerate(centroids)]
    return Clusters(members.withColumnRenamed("id", id_column), spark.createDataFrame(table, "cluster int, centroid array<long>, size long, inertia long"))
