"""Daily cleanup totals maintained from the cleanup log read as a stream.

Summary lines are parsed as in the batch parser and aggregated per local date and
mode. There is no watermark: a late line still counts under its own date however late
it arrives, and the state stays small (one row per date and mode). The aggregate
state and the source progress live in the checkpoint, so a restarted query counts
every line exactly once; each micro-batch rewrites the small totals table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.operators.cleanup_log import summaries
from sweepkit.sources.schemas import struct_type
from sweepkit.streaming.sources import read_table_stream


def daily_totals(lines: DataFrame) -> DataFrame:
    """(log_date, mode, n_entries, n_deleted) over summary lines; works on batch and
    streaming DataFrames alike."""
    s = summaries(lines)
    return s.groupBy(F.to_date("logged_at").alias("log_date"), "mode").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("n_deleted").cast("bigint").alias("n_deleted"))


def run_log_totals(spark: SparkSession, log_path: str, totals_path: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None):
    """Start the streaming totals query; returns the StreamingQuery.

    With available_now the query processes everything present and stops; otherwise it
    runs on a processing-time trigger.
    """
    lines = read_table_stream(spark, log_path, struct_type("cleanup_log"))
    totals = daily_totals(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One file, but not one task for the state of all partitions.
        batch.repartition(1).write.mode("overwrite").parquet(totals_path)

    w = totals.writeStream.outputMode("complete").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
