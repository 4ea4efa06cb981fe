"""K-means on integer vectors, with a vantage-point tree over the centroids.

Every round the centroids are few and the vectors many: the tree is built anew and sent to all
tasks, where each vector searches it best-first. A node's lower bound follows from the distance
to its vantage point and the radii of its subtree; a node is skipped only if its bound exceeds
the best distance so far, so that equally near centroids are all seen and the one with the
smaller number wins. Distances are exact integers.

The vectors stay where they lie. A task sends the sum of each cluster, not its members, so a
cluster that holds most of the vectors costs no more than the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table, saved

DIMENSIONS = 64
SCALE = 64              # steps per unit of a component
CLUSTERS = 16
ROUNDS = 3
LIMIT = 1 << 27         # components are held within it, so that a distance fits 64 bits
_LEAF = 4
_SLICE = 4096


@dataclass
class Node:
    """Centroids `members`, the first of which is the vantage point; inner nodes hold only that
    one, and the least and greatest distance from it to each child's centroids."""

    members: list[int]
    children: list[tuple[int, float, float]]


def _squared(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    apart = points - center
    return (apart * apart).sum(axis=1)


class VantagePointTree:
    """Nearest of a few integer `centroids` (one per row) for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.nodes = centroids, []
        self._build(list(range(len(centroids))))

    def _build(self, members: list[int]) -> int:
        number = len(self.nodes)
        self.nodes.append(node := Node(members, []))
        if len(members) > _LEAF:
            node.members, rest = members[:1], np.array(members[1:])
            far = np.sqrt(_squared(self.centroids[rest], self.centroids[members[0]]).astype(float))
            order = np.argsort(far, kind="stable")
            for half in np.array_split(order, 2):
                node.children.append((self._build(rest[half].tolist()), far[half].min(), far[half].max()))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector; of equally near
        ones the smallest number."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        chosen = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)      # of the nodes still to visit
        bounds[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            node = bounds[active].argmin(axis=1)
            bound = bounds[active, node]
            go = bound * bound <= best[active]
            active, node = active[go], node[go]
            bounds[active, node] = np.inf
            for number in np.unique(node):
                at = active[node == number]
                for member in self.nodes[number].members:
                    far = _squared(vectors[at], self.centroids[member])
                    better = (far < best[at]) | ((far == best[at]) & (member < chosen[at]))
                    best[at[better]], chosen[at[better]] = far[better], member
                if self.nodes[number].children:
                    far = np.sqrt(far.astype(float))
                    for child, low, high in self.nodes[number].children:
                        slack = 1e-9 * (far + high + 1)         # more than rounding can add
                        bounds[at, child] = np.maximum(np.maximum(far - high, low - far) - slack, 0)
        return chosen, best


def integer_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the usable rows (`DIMENSIONS` components, none null or non-finite), and their
    components in steps of 1 / `SCALE`, rounded down."""
    lengths = pa.compute.list_value_length(column).fill_null(0).to_numpy()
    at = np.flatnonzero(lengths == DIMENSIONS)
    values = column.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
    usable = np.isfinite(values).all(axis=1)        # a null component reads as NaN
    with np.errstate(over="ignore"):
        steps = np.floor(values[usable] * SCALE)
    return at[usable], np.clip(steps, -LIMIT, LIMIT).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], name: str = "vec_id") -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Column `name` and the integer components of the usable rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, _SLICE):
            part = batch.slice(first, _SLICE)
            at, vectors = integer_vectors(part["embedding"])
            if len(at):
                yield part[name].take(pa.array(at)), vectors


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The usable vectors with the smallest SHA-256 of '<seed>:<vec_id>', in that order."""
    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turns, rows in _slices(batches, "turn"):
            last = sorted(turns.to_pylist())[:clusters][-1]
            at = pa.compute.less_equal(turns, last).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([turns.filter(pa.array(at)), pa.array(list(rows[at]), pa.list_(pa.int64()))], ["turn", "steps"])

    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = (vectors.where("vec_id IS NOT NULL").select(turn.alias("turn"), "embedding").mapInArrow(lowest, "turn string, steps array<long>")
            .orderBy("turn", "steps").limit(clusters).collect())
    return np.array([r.steps for r in rows], np.int64).reshape(-1, DIMENSIONS)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; empty ones stay."""
    tree = VantagePointTree(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)

        def made() -> pa.RecordBatch:
            used = np.flatnonzero(count)
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                              ["cluster", "n", "total"])

        for number, (_, rows) in enumerate(_slices(batches), 1):
            chosen, _ = tree.nearest(rows)
            np.add.at(total, chosen, rows)
            count += np.bincount(chosen, minlength=len(count))
            if number % 1024 == 0:          # before a sum could outgrow 64 bits
                yield made()
                total[:], count[:] = 0, 0
        yield made()

    parts = vectors.select("vec_id", "embedding").mapInArrow(sums, "cluster int, n long, total array<long>")
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[
        F.sum(F.col("total")[k].cast("decimal(38,0)")).alias(f"t{k}") for k in range(DIMENSIONS)]).collect()
    out = centroids.copy()
    for row in rows:
        out[row.cluster] = [int(row[f"t{k}"]) // row.n for k in range(DIMENSIONS)]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Assign the rows of `vectors` (vec_id, embedding) to `clusters` centroids after `rounds` moves.

    Returns vec_id, cluster, distance (squared, in integer steps) and centroid (components) for
    every usable row; rows that are null, of another length, or hold null or non-finite
    components are left out. With fewer usable vectors than `clusters` each starts a cluster, and
    without any the result is empty. Repeated rows count as often as they occur. A row without a
    vec_id is assigned but never starts a cluster.
    """
    centroids = first_centroids(vectors, clusters, seed)
    kinds = "vec_id long, cluster int, distance long, centroid array<long>"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], kinds)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    tree = VantagePointTree(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _slices(batches):
            chosen, far = tree.nearest(rows)
            yield pa.RecordBatch.from_arrays([ids, pa.array(chosen, pa.int32()), pa.array(far)], ["vec_id", "cluster", "distance"])

    centers = F.array(*[F.array(*[F.lit(int(x)) for x in c]) for c in centroids]).cast("array<array<long>>")
    return (vectors.select("vec_id", "embedding").mapInArrow(assign, "vec_id long, cluster int, distance long")
            .withColumn("centroid", centers[F.col("cluster")]))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all `embeddings`; adds the summed distances of each cluster and of all."""
    rows = saved(cluster_vectors(read_table(spark, folder, "embeddings")))
    # One row for each of the few clusters.
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"),
                                       F.sha2(F.array_join(F.first("centroid"), ","), 256).alias("centroid_sha256"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    return rows.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
