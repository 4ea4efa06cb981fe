"""Streaming reads of site tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sweepkit.sources.snapshots import exists


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a table folder as it is; a single file as
    a glob that matches only that file (the source needs a folder to watch)."""
    path = path.rstrip("/")
    try:
        spark.read.format("binaryFile").load(path + "/*").limit(0).collect()
        return path
    except AnalysisException:
        head, _, name = path.rpartition("/")
        return f"{head}/{name[:-1]}[{name[-1]}]"


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet table's files, new files picked up as they land."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(stream_path(spark, path))
