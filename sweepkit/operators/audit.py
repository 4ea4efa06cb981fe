"""The audit trail: what each run removed, appended after the run's writes.

The audit table is Parquet partitioned by site_id and log_date, so a site's recent
history prunes to a few folders. Each row carries the run id; appending a run's
rows twice is a no-op, which makes a restarted run safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweepkit.functions.rows import literal_rows
from sweepkit.operators.retention import current_version
from sweepkit.sources.snapshots import exists, is_complete

# Display text of each rule key in the audit trail. A rule missing here is shown
# under its own key.
RULE_LABELS = {
    "orphan_postmeta": "Post attributes: orphans",
    "duplicated_postmeta": "Post attributes: duplicates",
    "oembed_postmeta": "Post attributes: embed caches",
    "orphan_commentmeta": "Comment attributes: orphans",
    "duplicated_commentmeta": "Comment attributes: duplicates",
    "orphan_termmeta": "Term attributes: orphans",
    "duplicated_termmeta": "Term attributes: duplicates",
    "orphan_term_relationships": "Term links: orphans",
    "orphan_usermeta": "User attributes: orphans",
    "duplicated_usermeta": "User attributes: duplicates",
    "orphaned_variations": "Product variations: orphans",
    "trashed_comments": "Comments: trash emptied",
    "expired_transients": "Cache entries: expired",
    "orphan_transient_timeouts": "Cache deadlines: unpaired",
    "dirsize_cache": "Folder size cache: cleared",
    "action_scheduler_daily": "Job queue history",
    "database_weekly": "Weekly database pass",
    "monthly": "Monthly comments and cache pass",
    "custom_fields": "Attributes: manual removal",
    "wp_options": "Options: manual removal",
    "wp_options_autoload": "Options: autoload switched off",
    "db_overhead": "Tables: compacted",
    "trashed_posts": "Posts: trash emptied",
    "old_revisions": "Posts: old revisions",
    "restored": "Rows put back",
    "cron_orphans": "Scheduler: orphan events removed",
}

AUDIT_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n_deleted", T.LongType()),
    T.StructField("n_remaining", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("log_date", T.DateType()),
])

DETAIL_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("run_id", T.StringType()),
])

AUDIT_COLUMNS = ["site_id", "logged_at", "seq", "mode", "rule", "label", "n_deleted",
                 "n_remaining", "log_date"]


def label_for(rule: str) -> str:
    return RULE_LABELS.get(rule, rule)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The current version of the table at `path` with its declared schema (partition columns
    included), or None when nothing was written there yet."""
    path = current_version(spark, path)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else None


def read_audit(spark: SparkSession, path: str) -> DataFrame | None:
    return _read(spark, path, AUDIT_SCHEMA)


def _rows_of_run(spark: SparkSession, path: str, site_id: int, run_id: str,
                 schema: T.StructType = AUDIT_SCHEMA) -> DataFrame | None:
    df = _read(spark, path, schema)
    if df is None:
        return None
    return df.where((F.col("site_id") == site_id) & (F.col("run_id") == run_id))


def _append_once(spark: SparkSession, path: str, site_id: int, run_id: str, rows: DataFrame,
                 schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """Append a run's rows to the table at `path` exactly once; returns the run's rows.

    Each run keeps, beside the table, a copy of its rows and a marker written after the
    append. A finished run is recognised from its marker alone, so the cost does not grow
    with the table's history; only a run stopped between append and marker looks into
    the table, once, to see whether its rows already arrived.
    """
    ledger = f"{path}_runs/site_id={site_id}/run_id={run_id}"
    copy, marker = f"{ledger}/rows", f"{ledger}/appended"
    if is_complete(spark, marker):
        return spark.read.schema(schema).parquet(copy)
    if is_complete(spark, copy):
        done = _rows_of_run(spark, path, site_id, run_id, schema)
        arrived = done is not None and done.limit(1).count() > 0
    else:
        rows.write.mode("overwrite").parquet(copy)
        arrived = False
    saved = spark.read.schema(schema).parquet(copy)
    if not arrived:
        saved.coalesce(1).write.mode("append").partitionBy(*partition_by).parquet(current_version(spark, path))
    literal_rows(spark, [(run_id,)], "run_id string").write.mode("overwrite").parquet(marker)
    return saved


def append_audit(spark: SparkSession, path: str, site_id: int, logged_at: dt.datetime,
                 mode: str, entries: Sequence[tuple[str, int, int]], run_id: str) -> DataFrame:
    """Append one row per (rule, n_deleted, n_remaining) entry, in order, for a run.

    seq is the entry's position in the run (1, 2, ...; a pass total comes last), so a
    row is identified by (site_id, logged_at, run_id, seq). A run's rows are appended
    once, however often the run is restarted. Returns the run's audit rows.
    """
    if not entries:
        return literal_rows(spark, [], AUDIT_SCHEMA).select(AUDIT_COLUMNS)
    rows = [(site_id, logged_at, i + 1, mode, rule, label_for(rule), int(n), int(rem),
             run_id, logged_at.date()) for i, (rule, n, rem) in enumerate(entries)]
    out = _append_once(spark, path, site_id, run_id, literal_rows(spark, rows, AUDIT_SCHEMA),
                       AUDIT_SCHEMA, ["site_id", "log_date"])
    return out.select(AUDIT_COLUMNS)


def append_details(spark: SparkSession, path: str, site_id: int, logged_at: dt.datetime,
                   seq: int, counts: DataFrame, run_id: str) -> DataFrame:
    """Append (item, n) detail rows linked to the audit row (site_id, logged_at, seq).

    `counts` has columns item and n; rows with n = 0 are left out. Written straight from
    the DataFrame, without passing through the driver, and once per run.
    """
    cols = ["site_id", "logged_at", "seq", "item", "n"]
    df = counts.where(F.col("n") > 0).select(
        F.lit(site_id).cast("bigint").alias("site_id"),
        F.lit(logged_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("logged_at"),
        F.lit(seq).cast("bigint").alias("seq"), F.col("item").cast("string"),
        F.col("n").cast("bigint"), F.lit(run_id).alias("run_id"))
    return _append_once(spark, path, site_id, run_id, df, DETAIL_SCHEMA, ["site_id"]).select(cols)


def recent_entries(audit: DataFrame, site_id: int, n: int = 20) -> DataFrame:
    """A site's latest n audit rows, newest first (a bounded top-k)."""
    return audit.where(F.col("site_id") == site_id) \
        .orderBy(F.desc("logged_at"), F.desc("run_id"), F.desc("seq")).limit(n)
