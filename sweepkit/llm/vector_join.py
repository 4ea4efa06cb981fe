"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least t are at most epsilon = sqrt(2 - 2t) apart, in every
rotated coordinate too. The vectors of a label are sorted by their epsilon-wide grid cells on
the leading principal dimensions and cut into sequence intervals of bounded size. Two
intervals are joined unless their bounding boxes are further apart than epsilon; a join halves
its intervals until they are far apart or small, and then compares all components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table, saved
from sweepkit.llm.components import connected

DIMENSIONS = 6          # leading principal dimensions of the grid
INTERVAL = 2048         # most vectors in a sequence interval
_LEAF = 128
_SAMPLE = 20_000        # vectors that the principal dimensions are fitted on


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector in double precision at length one; None for null, empty and zero vectors and
    those with null or non-finite components."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest
    return vector / np.sqrt(vector @ vector)


def _units(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the unit vector as bytes, for vectors that can be compared."""
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unit_vector(v) for v in batch["embedding"].to_pylist()]
            usable = pa.array([v is not None for v in found])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].filter(usable), batch["label"].filter(usable),
                 pa.array([v.tobytes() for v in found if v is not None], pa.binary())], ["vec_id", "label", "unit"])

    return (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
            .select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
            .mapInArrow(units, "vec_id long, label string, unit binary"))


def principal_dimensions(distinct: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the leading principal directions of a sample of at most
    `_SAMPLE` vectors. They only steer the order; any directions give the same links."""
    sample = distinct.select("unit").orderBy(F.xxhash64("unit")).limit(_SAMPLE).toPandas()["unit"]
    out = {}
    for size in {len(u) // 8 for u in sample}:
        rows = np.array([np.frombuffer(u) for u in sample if len(u) == 8 * size])
        _, directions = np.linalg.eigh(np.cov(rows.T).reshape(size, size)) if len(rows) > 1 else (0, np.eye(size))
        out[size] = directions[:, ::-1][:, :DIMENSIONS]
    return out


def _near(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, threshold: float, reach: float,
          same: bool, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of linked vectors of two sorted intervals, found by halving them."""
    if ((pa_.min(axis=0) > pb.max(axis=0) + reach) | (pb.min(axis=0) > pa_.max(axis=0) + reach)).any():
        return
    if len(a) <= _LEAF and len(b) <= _LEAF:
        i, j = np.nonzero(a @ b.T >= threshold)
        i, j = i + at[0], j + at[1]
        keep = i < j if same else slice(None)
        yield i[keep], j[keep]
        return
    halves = lambda x: ((0, len(x) // 2), (len(x) // 2, len(x))) if len(x) > _LEAF else ((0, len(x)),)
    for low, high in halves(a):
        for first, last in halves(b):
            if not same or at[0] + low < at[1] + last:
                yield from _near(a[low:high], b[first:last], pa_[low:high], pb[first:last], threshold, reach,
                                 same, (at[0] + low, at[1] + first))


def _forest(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of `count` nodes the smallest node it reaches over the links (i, j)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link the rows of `vectors` (vec_id, embedding, label) with equal labels and a cosine of
    at least `threshold`.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id in
    reach) and kept (vec_id = component_id) for every row. Vectors that are null, zero or hold
    null or non-finite components, and rows with a null label, link with nothing; vectors of
    different lengths are not compared. Equal vectors are compared once and count as often as
    they occur; rows with equal vec_id are one node, whose links add up.
    """
    reach = float(np.sqrt(2 - 2 * threshold)) * (1 + 1e-9)
    units = saved(_units(vectors))
    distinct = saved(units.groupBy("label", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                     .withColumn("node", F.xxhash64("label", "unit")))
    axes = principal_dimensions(distinct)
    places = [f"p{k}" for k in range(DIMENSIONS)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, DIMENSIONS))
            for k, unit in enumerate(batch["unit"].to_pylist()):
                axis = axes.get(len(unit) // 8)
                if axis is not None:
                    rows[k, :axis.shape[1]] = np.frombuffer(unit) @ axis
            for name, column in zip(places, rows.T):
                batch = batch.append_column(name, pa.array(np.ascontiguousarray(column)))
            yield batch

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, number, filled = TaskContext.get().partitionId(), None, -1, 0
        for batch in batches:
            intervals = []
            for key in zip(batch["label"].to_pylist(), pa.compute.binary_length(batch["unit"]).to_pylist()):
                if key != last or filled == INTERVAL:
                    last, number, filled = key, number + 1, 0
                filled += 1
                intervals.append((part << 32) + number)
            yield batch.append_column("interval", pa.array(intervals, pa.int64()))

    kinds = "label string, unit binary, copies long, node long, " + ", ".join(f"{p} double" for p in places)
    cells = [F.floor(F.col(p) / reach) for p in places]
    ordered = saved(distinct.select("label", "unit", "copies", "node").mapInArrow(project, kinds)
                    .repartitionByRange("label", F.length("unit"), *cells)
                    .sortWithinPartitions("label", F.length("unit"), *cells)
                    .mapInArrow(cut, f"{kinds}, interval long"))
    boxes = ordered.groupBy("interval").agg(
        F.first("label").alias("label"), F.first(F.length("unit")).alias("size"),
        *[F.min(p).alias(f"{p}_low") for p in places], *[F.max(p).alias(f"{p}_high") for p in places])
    a, b = boxes.alias("a"), boxes.alias("b")
    close = F.col("a.interval") <= F.col("b.interval")
    for p in places:
        close &= (F.col(f"a.{p}_low") <= F.col(f"b.{p}_high") + reach) & (F.col(f"b.{p}_low") <= F.col(f"a.{p}_high") + reach)
    pairs = saved(a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size")) & close)
                  .select(F.col("a.interval").alias("left"), F.col("b.interval").alias("right")))
    sides = pairs.select("left", "right", F.col("left").alias("interval")).unionByName(
        pairs.where("left != right").select("left", "right", F.col("right").alias("interval")))

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(p, "ascending") for p in places])
        units = np.frombuffer(b"".join(rows["unit"].to_pylist())).reshape(len(rows), -1)
        spots = np.stack([rows[p].to_numpy() for p in places], axis=1)
        mine = rows["interval"].to_numpy() == rows["left"][0].as_py()
        same = bool(mine.all())
        left = np.flatnonzero(mine)
        right = left if same else np.flatnonzero(~mine)
        found = list(_near(units[left], units[right], spots[left], spots[right], threshold, reach, same))
        i = left[np.concatenate([x for x, _ in found])] if found else np.empty(0, np.int64)
        j = right[np.concatenate([x for _, x in found])] if found else np.empty(0, np.int64)
        copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64),
                         "root": node[_forest(len(rows), i, j)][linked]})

    found = saved(sides.join(ordered, "interval").groupBy("left", "right")
                  .applyInArrow(join, "node long, links long, root long"))
    roots = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (distinct.join(links, "node", "left").join(roots, "node", "left")
             .select("label", "unit", "first", F.coalesce("root", "node").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    names = nodes.groupBy("root").agg(F.min("first").alias("component"))
    result = (units.join(nodes.join(names, "root"), ["label", "unit"]).groupBy("vec_id")
              .agg(F.sum("links").alias("links"), F.min("component").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(result, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all `embeddings` of equal label whose cosine is at least 0.98."""
    return link_vectors(read_table(spark, folder, "embeddings"))
