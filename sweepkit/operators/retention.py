"""Dropping old rows from tables that jobs append to, such as the audit tables.

Files are never changed or removed in place. The rows to keep are written as the table's
next version, beside the old one; readers and writers take the highest complete version, so
the switch happens when the write is complete, and a run stopped before that loses nothing.
Old versions stay until an administrator removes them. No rows may be appended while a
retention run copies a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweepkit.sources.snapshots import is_complete


def _version(path: str, number: int) -> str:
    return f"{path}-v{number}" if number else path


def _current(spark: SparkSession, path: str) -> int:
    number = 0
    while is_complete(spark, _version(path, number + 1)):
        number += 1
    return number


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the current rows of the table at `path`."""
    return _version(path, _current(spark, path))


def retire_rows(spark: SparkSession, path: str, schema: T.StructType, cutoff: dt.datetime,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Drop the rows logged before `cutoff` from the table at `path`; rows without a time stay.

    Returns log_date, n_removed and n_kept for each date on which the table had rows. Without
    old rows nothing is written.
    """
    number = _current(spark, path)
    rows = spark.read.schema(schema).parquet(_version(path, number))
    old = F.coalesce(F.col("logged_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))
    if not rows.where(old).isEmpty():
        rows.where(~old).write.mode("overwrite").partitionBy(*partition_by).parquet(_version(path, number + 1))
    return rows.groupBy(F.to_date("logged_at").alias("log_date")).agg(
        F.count_if(old).alias("n_removed"), F.count_if(~old).alias("n_kept"))
