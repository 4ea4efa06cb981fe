"""Read-only rule findings: the rows one rule would remove on the untouched snapshot.

No row cap: every qualifying row is returned, with its columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.functions.rows import literal_rows
from sweepkit.functions.text import fold_text
from sweepkit.jobs.common import DEFAULT_CONFIG, site_for
from sweepkit.operators import dedup, integrity, purge, transients
from sweepkit.operators.sizing import reporting
from sweepkit.sources.site import Site


@reporting
def orphan_postmeta(spark: SparkSession, site_dir: str) -> DataFrame:
    """Post attributes whose post is gone, owner 0 and NULL owners included."""
    s = site_for(spark, site_dir)
    return integrity.orphans(s["postmeta"], s["posts"], "post_id", "ID")


@reporting
def orphan_commentmeta(spark: SparkSession, site_dir: str) -> DataFrame:
    """Comment attributes whose comment is gone, whatever the comment's state."""
    s = site_for(spark, site_dir)
    return integrity.orphans(s["commentmeta"], s["comments"], "comment_id", "comment_ID")


@reporting
def orphan_usermeta(spark: SparkSession, site_dir: str) -> DataFrame:
    """User attributes whose user is gone."""
    s = site_for(spark, site_dir)
    return integrity.orphans(s["usermeta"], s["users"], "user_id", "ID")


def _term_ids(s: Site) -> DataFrame:
    """Existing terms: the terms table, or, without one, the terms the taxonomy names."""
    if s.has("terms"):
        return s["terms"].select("term_id")
    return s["term_taxonomy"].select("term_id")


def _termmeta(s: Site) -> DataFrame:
    if s.has("termmeta"):
        return s["termmeta"]
    return literal_rows(s.spark, [], "meta_id bigint, term_id bigint, meta_key string, meta_value string")


@reporting
def orphan_termmeta(spark: SparkSession, site_dir: str) -> DataFrame:
    """Term attributes whose term is gone; empty for a site without term attributes."""
    s = site_for(spark, site_dir, term_attributes=True)
    return integrity.orphans(_termmeta(s), _term_ids(s), "term_id", "term_id")


@reporting
def duplicated_termmeta(spark: SparkSession, site_dir: str) -> DataFrame:
    """Repeated term attributes but the lowest id; empty without term attributes."""
    s = site_for(spark, site_dir, term_attributes=True)
    return dedup.duplicates(_termmeta(s), ["term_id", "meta_key", "meta_value"], "meta_id")


@reporting
def orphan_term_relationships(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return integrity.orphan_term_links(s["term_relationships"], s["term_taxonomy"], s["posts"],
                                       DEFAULT_CONFIG.excluded_taxonomies)


@reporting
def orphaned_variations(spark: SparkSession, site_dir: str) -> DataFrame:
    """Product variations whose parent post is gone (shop sites only)."""
    s = site_for(spark, site_dir)
    if not DEFAULT_CONFIG.shop:
        return s["posts"].limit(0)
    return integrity.orphaned_variations(s["posts"])


@reporting
def orphan_action_logs(spark: SparkSession, site_dir: str) -> DataFrame:
    """Scheduler log rows whose job is gone; NULL job ids included."""
    s = site_for(spark, site_dir)
    if not s.scheduler_enabled:
        return literal_rows(s.spark, [], "log_id bigint, action_id bigint, message string, "
                                           "log_date_gmt timestamp_ntz")
    return integrity.orphans(s["scheduler_logs"], s["scheduler_actions"], "action_id", "action_id")


@reporting
def duplicated_postmeta(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return dedup.duplicates(s["postmeta"], ["post_id", "meta_key", "meta_value"], "meta_id")


@reporting
def duplicated_commentmeta(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return dedup.duplicates(s["commentmeta"], ["comment_id", "meta_key", "meta_value"], "meta_id")


@reporting
def duplicated_usermeta(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return dedup.duplicates(s["usermeta"], ["user_id", "meta_key", "meta_value"], "umeta_id")


@reporting
def duplicated_postmeta_ci(spark: SparkSession, site_dir: str) -> DataFrame:
    """Repeated post attributes when case, accents and trailing spaces are ignored,
    with the survivor's id."""
    s = site_for(spark, site_dir)
    return dedup.folded_duplicates(s["postmeta"], "post_id", "meta_id", ["meta_key", "meta_value"],
                                   fold_text).withColumnRenamed("kept_id", "kept_meta_id")


@reporting
def capped_batch(spark: SparkSession, site_dir: str, limit: int = 500) -> DataFrame:
    """One capped batch: the non-survivors of the `limit` duplicate groups of post
    attributes whose survivor id is lowest, with the survivor's id."""
    s = site_for(spark, site_dir)
    by = ["post_id", "meta_key", "meta_value"]
    groups = dedup.duplicate_groups(s["postmeta"], by, "meta_id")
    chosen = groups.select("kept_id").orderBy("kept_id").limit(limit)
    marked = dedup.mark_duplicates(s["postmeta"], by, "meta_id")
    out = marked.join(F.broadcast(chosen), "kept_id", "left_semi")
    return out.where(F.col("meta_id") != F.col("kept_id")).select(
        "meta_id", "post_id", "meta_key", "meta_value", F.col("kept_id").alias("kept_meta_id"))


@reporting
def oembed_postmeta(spark: SparkSession, site_dir: str) -> DataFrame:
    """Embed-cache attributes by the LIKE pattern '%_oembed_%' ('_' = any character)."""
    s = site_for(spark, site_dir)
    return purge.embed_caches(s["postmeta"], DEFAULT_CONFIG.oembed_pattern)


@reporting
def trashed_comments(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return purge.trashed_comments(s["comments"])


@reporting
def action_scheduler_old(spark: SparkSession, site_dir: str) -> DataFrame:
    """Finished jobs scheduled more than seven days before the run."""
    s = site_for(spark, site_dir)
    if not s.scheduler_enabled:
        return literal_rows(s.spark, [], "action_id bigint, hook string, status string, "
                                           "scheduled_date_gmt timestamp_ntz, args string, attempts bigint")
    return purge.finished_jobs_older_than(s["scheduler_actions"], DEFAULT_CONFIG.as_of,
                                          DEFAULT_CONFIG.job_retention_days)


@reporting
def expired_transients(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return transients.expired_deadlines(s["site_options"], DEFAULT_CONFIG.as_of_epoch)


@reporting
def expired_transients_with_values(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return transients.expired_with_values(s["site_options"], DEFAULT_CONFIG.as_of_epoch)


@reporting
def orphan_transient_timeouts(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return transients.unpaired_deadlines(s["site_options"])


@reporting
def transient_inventory(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return transients.cache_inventory(s["site_options"], DEFAULT_CONFIG.as_of_epoch)


@reporting
def dirsize_cache(spark: SparkSession, site_dir: str) -> DataFrame:
    s = site_for(spark, site_dir)
    return purge.dirsize_cache(s["site_options"])


@reporting
def comment_cascade(spark: SparkSession, site_dir: str) -> DataFrame:
    """Attributes of the comments the trash removes."""
    s = site_for(spark, site_dir)
    return integrity.children_of(s["commentmeta"], purge.trashed_comments(s["comments"]),
                                 "comment_id", "comment_ID")


@reporting
def comment_reparent(spark: SparkSession, site_dir: str) -> DataFrame:
    """Replies of trashed comments with the nearest surviving ancestor; fails on a cycle."""
    s = site_for(spark, site_dir)
    removed = purge.trashed_comments(s["comments"]).select("comment_ID", "comment_parent")
    return integrity.reparent(s["comments"], removed, "comment_ID", "comment_parent")
