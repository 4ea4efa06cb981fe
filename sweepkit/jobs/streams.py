"""Streaming jobs, run to completion over what the tables hold now (available-now
trigger); started without it they keep running as new files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sweepkit.jobs.common import site_for, stream_run
from sweepkit.sources.schemas import struct_type
from sweepkit.streaming.log_totals import run_log_totals
from sweepkit.streaming.orphan_stream import run_orphan_stream


def cleanup_log_stream_totals(spark: SparkSession, site_dir: str) -> DataFrame:
    """Daily totals per local date and mode, from the cleanup log as a stream."""
    run = stream_run(spark, "cleanup_log_stream_totals", site_dir)
    totals = run.table_path("totals")
    q = run_log_totals(spark, f"{site_dir.rstrip('/')}/cleanup_log.parquet", totals,
                       run.table_path("_checkpoint"))
    q.awaitTermination()
    return spark.read.schema("log_date date, mode string, n_entries bigint, n_deleted bigint").parquet(totals)


def postmeta_orphan_stream(spark: SparkSession, site_dir: str) -> DataFrame:
    """Orphan post attributes flagged as attribute rows stream in."""
    run = stream_run(spark, "postmeta_orphan_stream", site_dir)
    out = run.table_path("orphans")
    posts = site_for(spark, site_dir)["posts"]
    q = run_orphan_stream(spark, f"{site_dir.rstrip('/')}/postmeta.parquet", posts, out,
                          run.table_path("_checkpoint"))
    q.awaitTermination()
    return spark.read.schema(struct_type("postmeta")).parquet(out)
