"""Jobs that remove posts for good, and the one that puts removed rows back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.functions.rows import literal_rows
from sweepkit.jobs.common import DEFAULT_CONFIG, audit_path, run_for, site_for
from sweepkit.operators.audit import append_audit
from sweepkit.operators.purge import SelectionError
from sweepkit.operators.sizing import writing
from sweepkit.operators.storage import restored_rows
from sweepkit.plans import content
from sweepkit.plans import passes as P
from sweepkit.plans.rules import RULES
from sweepkit.sources.snapshots import REMOVED_BY


@writing
def empty_post_trash(spark: SparkSession, site_dir: str, cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Remove trashed posts with all that belongs to them, write the changed tables and append one
    audit row. Returns table_name, n_removed and n_moved (rows with a new parent)."""
    site = site_for(spark, site_dir)
    run = run_for(spark, "empty_post_trash", site_dir, cfg)
    record = run.finished()
    if record is None:
        tables, moved = content.empty_post_trash(site, cfg)
        n_moved = {name: df.count() for name, df in moved.items()}
        record = run.finish(P.write_tables(tables, {}, run) | {"moved": n_moved})
    rows = [(name, counts.get(content.TRASHED_POSTS, 0), record["moved"].get(name, 0)) for name, counts in record["counts"].items()]
    append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                 [(content.TRASHED_POSTS, dict((r[0], r[1]) for r in rows)["posts"], 0)], run.run_id)
    return literal_rows(spark, rows, "table_name string, n_removed bigint, n_moved bigint")


@writing
def limit_revisions(spark: SparkSession, site_dir: str, limit: int = 10, cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the newest `limit` revisions of each post, write the changed tables and append one audit
    row. Returns post_id, n_kept, n_removed and n_attributes (removed with them) for each post
    that has revisions."""
    if limit < 0:
        raise SelectionError("the limit can't be negative")
    run = run_for(spark, "limit_revisions", site_dir, cfg, limit)
    record = run.finished() or P.write_tables(content.limit_revisions(site_for(spark, site_dir), limit), {}, run)
    append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                 [(content.OLD_REVISIONS, record["counts"]["posts"].get(content.OLD_REVISIONS, 0), 0)], run.run_id)
    removed = F.col(REMOVED_BY) == content.OLD_REVISIONS
    revisions = run.tagged("posts").where("post_type = 'revision'")
    lost = run.tagged("postmeta").where(removed).groupBy("post_id").agg(F.count("*").alias("n"))
    owners = revisions.where(removed).select("ID", "post_parent").distinct()
    attributes = lost.join(owners, lost["post_id"] == owners["ID"]).groupBy(F.col("post_parent").alias("post_id")).agg(F.sum("n").alias("n_attributes"))
    counts = revisions.groupBy(F.col("post_parent").alias("post_id")).agg(F.count_if(~removed).alias("n_kept"), F.count_if(removed).alias("n_removed"))
    return counts.join(attributes, "post_id", "left").fillna(0, ["n_attributes"])


@writing
def restore_removed(spark: SparkSession, site_dir: str, rule: str = "oembed_postmeta", cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Undo one rule of the weekly pass: put back the rows it removed, and nothing that another rule
    removed. Runs the pass first where it hasn't run on these tables.

    Returns the rule's table with `restored`, true for rows put back; it is written as a new
    snapshot. The audit row counts restored rows as negative, so that sums stay right."""
    site = site_for(spark, site_dir, term_attributes=True)
    if rule not in P.weekly_rule_names(cfg, True):
        raise SelectionError(f"the weekly pass has no rule {rule!r}")
    weekly = run_for(spark, "weekly_cleanup", site_dir, cfg)
    left = P.run_pass("weekly", site, cfg, weekly, audit_path(spark, site_dir)).site
    table = RULES[rule].table
    run = run_for(spark, "restore_removed", site_dir, cfg, rule)
    removed = weekly.tagged(table).where(F.col(REMOVED_BY) == rule).drop(REMOVED_BY)
    run.write_once(table, restored_rows(left[table], removed, RULES[rule].key), partition_by=["restored"])
    restored = run.read(table)
    append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                 [("restored", -restored.where("restored").count(), 0)], run.run_id)
    return restored
