"""Saved intermediate results, and the component search built on them."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from sweepkit.llm.common import saved
from sweepkit.llm.components import connected


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_saved_result_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = saved(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    ends = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < ends:
        time.sleep(0.2)
    assert not left
    assert {tuple(r) for r in counts.collect()} == {(k, 100) for k in range(10)}


def test_components_of_chains_circles_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, 51), (51, 52), (52, 50)] + [(69, i) for i in range(60, 69)] + [(7, 7)]
    roots = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(50, 53), 50), **dict.fromkeys(range(60, 70), 60)}
