"""The read-only health report: how many rows each rule would touch.

Every count is taken on the untouched snapshot, so one row may count under several
metrics. Counts of the same table share one scan (conditional counts over one
aggregate); all metrics run as a single Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.operators import integrity
from sweepkit.operators.dedup import duplicate_groups
from sweepkit.operators.purge import FINISHED_JOB_STATES, dirsize_pred, embed_cache_pred, trashed_pred
from sweepkit.operators.transients import deadline_value, is_deadline, unpaired_deadlines
from sweepkit.functions.stamps import days_before
from sweepkit.sources.site import Site

# Metrics in report order.
HEALTH_METRICS = (
    "action_scheduler_old", "orphan_postmeta", "duplicated_postmeta", "oembed_postmeta",
    "orphan_commentmeta", "duplicated_commentmeta", "trashed_comments",
    "orphan_termmeta", "duplicated_termmeta", "orphan_term_relationships",
    "orphan_usermeta", "duplicated_usermeta", "expired_transients",
    "orphan_transient_timeouts", "dirsize_cache", "orphaned_variations", "revisions",
)


def _long(c):
    return F.coalesce(c, F.lit(0)).cast("bigint")


def _rows(agg: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per metric into (metric, value) rows."""
    return agg.unpivot([], names, "metric", "value")


def duplicate_members(df: DataFrame, owner: str, id_col: str) -> DataFrame:
    """Rows in duplicate groups, survivors included (one row, column `members`)."""
    g = duplicate_groups(df, [owner, "meta_key", "meta_value"], id_col)
    return g.agg(_long(F.sum("n_members")).alias("members"))


def health_report(site: Site, cfg: SweepConfig) -> DataFrame:
    """One row per metric: metric, value.

    A metric whose tables are absent is left out, except the scheduler metric (0
    without the scheduler table) and the variation metric (0 with the shop off).
    """
    parts: list[DataFrame] = []
    spark = site.spark

    if site.has("scheduler_actions"):
        a = site["scheduler_actions"].agg(_long(F.count_if(
            F.col("status").isin(list(FINISHED_JOB_STATES)) &
            (F.col("scheduled_date_gmt") < days_before(cfg.as_of, cfg.job_retention_days))))
            .alias("action_scheduler_old"))
    else:
        a = spark.range(1).select(F.lit(0).cast("bigint").alias("action_scheduler_old"))
    parts.append(_rows(a, ["action_scheduler_old"]))

    pm = integrity.with_parent_flag(site["postmeta"].select("post_id", "meta_key"),
                                    site["posts"], "post_id", "ID", "__exists")
    parts.append(_rows(pm.agg(_long(F.count_if(~F.col("__exists"))).alias("orphan_postmeta"),
                              _long(F.count_if(embed_cache_pred(cfg.oembed_pattern)))
                              .alias("oembed_postmeta")),
                       ["orphan_postmeta", "oembed_postmeta"]))
    parts.append(_rows(duplicate_members(site["postmeta"], "post_id", "meta_id")
                       .withColumnRenamed("members", "duplicated_postmeta"), ["duplicated_postmeta"]))

    cm = integrity.orphans(site["commentmeta"].select("comment_id"), site["comments"],
                           "comment_id", "comment_ID")
    parts.append(_rows(cm.agg(_long(F.count(F.lit(1))).alias("orphan_commentmeta")),
                       ["orphan_commentmeta"]))
    parts.append(_rows(duplicate_members(site["commentmeta"], "comment_id", "meta_id")
                       .withColumnRenamed("members", "duplicated_commentmeta"),
                       ["duplicated_commentmeta"]))
    parts.append(_rows(site["comments"].agg(_long(F.count_if(trashed_pred())).alias("trashed_comments")),
                       ["trashed_comments"]))

    if site.has("termmeta") and site.has("terms"):
        tm = integrity.orphans(site["termmeta"].select("term_id"), site["terms"], "term_id", "term_id")
        parts.append(_rows(tm.agg(_long(F.count(F.lit(1))).alias("orphan_termmeta")),
                           ["orphan_termmeta"]))
        parts.append(_rows(duplicate_members(site["termmeta"], "term_id", "meta_id")
                           .withColumnRenamed("members", "duplicated_termmeta"),
                           ["duplicated_termmeta"]))

    tl = integrity.orphan_term_links(site["term_relationships"], site["term_taxonomy"],
                                     site["posts"], cfg.excluded_taxonomies)
    parts.append(_rows(tl.agg(_long(F.count(F.lit(1))).alias("orphan_term_relationships")),
                       ["orphan_term_relationships"]))

    um = integrity.orphans(site["usermeta"].select("user_id"), site["users"], "user_id", "ID")
    parts.append(_rows(um.agg(_long(F.count(F.lit(1))).alias("orphan_usermeta")), ["orphan_usermeta"]))
    parts.append(_rows(duplicate_members(site["usermeta"], "user_id", "umeta_id")
                       .withColumnRenamed("members", "duplicated_usermeta"), ["duplicated_usermeta"]))

    opts = site["site_options"]
    parts.append(_rows(opts.agg(
        _long(F.count_if(is_deadline() & (deadline_value() < F.lit(float(cfg.as_of_epoch)))))
        .alias("expired_transients"),
        _long(F.count_if(dirsize_pred())).alias("dirsize_cache")),
        ["expired_transients", "dirsize_cache"]))
    parts.append(_rows(unpaired_deadlines(opts.select("option_name"))
                       .agg(_long(F.count(F.lit(1))).alias("orphan_transient_timeouts")),
                       ["orphan_transient_timeouts"]))

    posts = site["posts"]
    if cfg.shop:
        ov = integrity.orphaned_variations(posts.select("ID", "post_type", "post_parent"))
        parts.append(_rows(ov.agg(_long(F.count(F.lit(1))).alias("orphaned_variations")),
                           ["orphaned_variations"]))
    else:
        parts.append(_rows(spark.range(1).select(F.lit(0).cast("bigint").alias("orphaned_variations")),
                           ["orphaned_variations"]))
    parts.append(_rows(posts.agg(_long(F.count_if(F.col("post_type") == "revision")).alias("revisions")),
                       ["revisions"]))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("bigint").alias("value"))
