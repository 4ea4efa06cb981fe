"""Removing posts for good: the post trash, and revisions beyond a limit, with all that belongs
to them.

Each function tags the tables it changes, like the passes do; nothing is written here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.operators import integrity
from sweepkit.plans.rules import Tables
from sweepkit.sources.site import Site
from sweepkit.sources.snapshots import REMOVED_BY

# Posts that make no sense without their parent.
DEPENDENT_TYPES = ("revision", "product_variation")
TRASHED_POSTS, OLD_REVISIONS = "trashed_posts", "old_revisions"


def _tag(tables: Tables, table: str, rule: str, hit: Column, flagged: DataFrame) -> DataFrame:
    """Claim the rows of `table` where `hit` holds in `flagged`; returns them."""
    columns = tables.tagged(table).columns
    tables.set(table, flagged.withColumn(REMOVED_BY, F.when(hit, F.lit(rule)).otherwise(F.col(REMOVED_BY))).select(columns))
    return tables.tagged(table).where(F.col(REMOVED_BY) == rule)


def _owned(tables: Tables, table: str, owner: str, owners: DataFrame, key: str, rule: str) -> DataFrame:
    """Claim the rows of `table` whose `owner` is a `key` of `owners`; returns them."""
    flagged = integrity.with_member_flag(tables.tagged(table), owners, [owner], [key], "__owned")
    return _tag(tables, table, rule, F.col("__owned"), flagged)


def empty_post_trash(site: Site, cfg: SweepConfig) -> tuple[Tables, dict[str, DataFrame]]:
    """Trashed posts go with their revisions and variations, and with the attributes, comments and
    term links of all of them. Posts and comments that stay but lose their parent move up to the
    nearest one that stays, or to 0 if the way up is a circle.

    Returns the tagged tables, and per table the rows that moved."""
    names = ["posts", "postmeta", "comments", "commentmeta", "term_relationships"]
    tables = Tables({name: site[name] for name in names})
    posts = site["posts"]
    gone = integrity.with_descendants(posts.where(F.col("post_type").isin(*DEPENDENT_TYPES)),
                                      posts.where("post_status = 'trash'"), "ID", "post_parent")
    removed = {"posts": _owned(tables, "posts", "ID", gone, "ID", TRASHED_POSTS)}
    _owned(tables, "postmeta", "post_id", gone, "ID", TRASHED_POSTS)
    removed["comments"] = _owned(tables, "comments", "comment_post_ID", gone, "ID", TRASHED_POSTS)
    _owned(tables, "commentmeta", "comment_id", removed["comments"], "comment_ID", TRASHED_POSTS)
    of_posts = site["term_taxonomy"].where(~F.col("taxonomy").isin(*cfg.excluded_taxonomies))
    links = integrity.with_member_flag(tables.tagged("term_relationships"), of_posts, ["term_taxonomy_id"], ["term_taxonomy_id"], "__of_post")
    links = integrity.with_member_flag(links, gone, ["object_id"], ["ID"], "__gone")
    _tag(tables, "term_relationships", TRASHED_POSTS, F.col("__of_post") & F.col("__gone"), links)
    moved = {}
    for name, key, parent in (("posts", "ID", "post_parent"), ("comments", "comment_ID", "comment_parent")):
        moved[name] = integrity.reparent(site[name], removed[name], key, parent, circle=0)
        tables.set(name, integrity.with_new_parents(tables.tagged(name), moved[name], key, parent))
    return tables, moved


def limit_revisions(site: Site, limit: int) -> Tables:
    """All but the newest `limit` revisions of each post go, with their attributes. Undated ones
    count as the oldest; of equal dates the higher id is the newer."""
    tables = Tables({name: site[name] for name in ("posts", "postmeta")})
    revisions = site["posts"].where("post_type = 'revision'").select("ID", "post_parent", "post_date_gmt")
    newest = Window.partitionBy("post_parent").orderBy(F.col("post_date_gmt").desc_nulls_last(), F.desc("ID"))
    # Spark applies the limit before the shuffle too, so one post's revisions never meet in a task.
    kept = revisions.withColumn("__nth", F.row_number().over(newest)).where(F.col("__nth") <= limit)
    posts = integrity.with_member_flag(tables.tagged("posts"), kept, ["ID"], ["ID"], "__kept")
    removed = _tag(tables, "posts", OLD_REVISIONS, (F.col("post_type") == "revision") & ~F.col("__kept"), posts)
    _owned(tables, "postmeta", "post_id", removed, "ID", OLD_REVISIONS)
    return tables
