"""Connected components of a link graph by alternating large-star and small-star steps.

Each step points neighbours at the smallest node in reach; a few steps turn every component
into a star around its smallest node, also for long chains. No component is ever gathered in
one place: a step is a grouped minimum and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepkit.llm.common import saved


def connected(links: DataFrame) -> DataFrame:
    """`links` has two long columns a and b. Returns (node, root) for every linked node, with
    the smallest node of its component. Self-links and repeated links do no harm."""
    edges = saved(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root != least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = saved(small.unionByName(least.withColumnRenamed("least", "root")).distinct())
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one root and no root has a root itself."""
    ends = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) as (id, up, down)")
    ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or up = 1 and down = 1").count() == 0
