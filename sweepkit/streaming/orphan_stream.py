"""Flag orphan attribute rows as they arrive, against a snapshot of their parents.

A stream-static left anti join: each micro-batch of attribute rows is matched against
the parent keys, which are written once when the stream starts. Flagged rows
are appended to a Parquet sink whose commit log, together with the query checkpoint,
emits each input row exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.operators.sizing import measure
from sweepkit.sources.schemas import struct_type
from sweepkit.streaming.sources import read_table_stream


def flag_orphans(stream: DataFrame, parents: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of `stream` whose `child_key` is no `parent_key`.

    Beyond the bounds of a broadcast each task hashes its share of the parent keys and lets the
    attribute rows pass by. Streams have no skew handling, so a sort would gather all rows of an
    owner with many attributes in one task's memory.
    """
    pk, small = measure(parents.select(F.col(parent_key).alias("__pk")).distinct())
    pk = F.broadcast(pk) if small else pk.hint("shuffle_hash")
    return stream.join(pk, stream[child_key] == pk["__pk"], "left_anti")


def run_orphan_stream(spark: SparkSession, child_path: str, parents: DataFrame, out_path: str,
                      checkpoint: str, table: str = "postmeta", child_key: str = "post_id",
                      parent_key: str = "ID", available_now: bool = True):
    stream = read_table_stream(spark, child_path, struct_type(table))
    flagged = flag_orphans(stream, parents, child_key, parent_key)
    w = flagged.writeStream.format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
