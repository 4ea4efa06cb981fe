"""Reading tables and cutting lineage for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sweepkit.sources.snapshots import shared_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """`df` written to the session's shared checkpoint folder, so that later steps neither
    compute it again nor lose it with an executor. The shuffle files it was made from are removed
    at once; otherwise they fill the disks until the driver next collects garbage."""
    shared_root(df.sparkSession)
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return df.select("*").checkpoint()      # the setting holds for DataFrames made under it
    finally:
        conf.set(name, before)
