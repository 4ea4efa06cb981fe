"""Taking a cleaned site back to a database: as batches of changes to replay on the live one, or
as a copy in which every reference resolves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.operators import integrity
from sweepkit.operators.sizing import materialize
from sweepkit.plans.content import DEPENDENT_TYPES
from sweepkit.sources.schemas import SCANNED_TABLES, TABLE_KEYS
from sweepkit.sources.site import Site
from sweepkit.sources.snapshots import KEPT, REMOVED_BY, RunFolder

BATCH = 500


def cleanup_changes(record: dict, run: RunFolder, site: Site) -> DataFrame:
    """What a written full cleanup changed: table_name, action ('delete' or 'reparent'), id and
    id2, the second key of a term link or a reply's new parent."""
    out = None
    for table in record["counts"]:
        id2 = F.col(TABLE_KEYS[table][1]) if len(TABLE_KEYS[table]) > 1 else F.lit(None)
        part = run.tagged(table).where(F.col(REMOVED_BY) != KEPT).select(
            F.lit(table).alias("table_name"), F.lit("delete").alias("action"),
            F.col(TABLE_KEYS[table][0]).alias("id"), id2.cast("long").alias("id2"))
        out = part if out is None else out.unionByName(part)
    before = site["comments"].where("comment_parent != 0").select("comment_ID", F.col("comment_parent").alias("before"))
    moved = run.kept("comments").join(before, "comment_ID").where("comment_parent != before")
    return out.unionByName(moved.select(F.lit("comments").alias("table_name"), F.lit("reparent").alias("action"),
                                        F.col("comment_ID").alias("id"), F.col("comment_parent").alias("id2")))


def in_batches(changes: DataFrame, size: int = BATCH) -> DataFrame:
    """`changes` in batches of `size` per table and action, by ascending id: table_name, action,
    batch (from 1), ids and ids2 (null where no change has an id2).

    The changes are sorted in ranges; a task numbers its own range from the counts of those
    before it, so no table's changes meet in one task."""
    of = ["table_name", "action"]
    ranges = materialize(changes.repartitionByRange(*of, "id", "id2").withColumn("range", F.spark_partition_id()))
    counts = ranges.groupBy(*of, "range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*of).orderBy("range")) - F.col("n")
    nth = F.row_number().over(Window.partitionBy("range", *of).orderBy("id", "id2"))
    numbered = ranges.withColumn("nth", nth).join(F.broadcast(counts.select(*of, "range", before.alias("before"))), [*of, "range"])
    batch = F.floor((F.col("before") + F.col("nth") - 1) / size).cast("int") + 1
    lists = numbered.groupBy(*of, batch.alias("batch")).agg(F.array_sort(F.collect_list(F.struct("id", "id2"))).alias("rows"))
    return lists.select(*of, "batch", F.col("rows.id").alias("ids"),
                        F.when(F.col("rows")[0].id2.isNotNull(), F.col("rows.id2")).alias("ids2"))


# Child column -> table it must lead into. Posts of dependent types and term links are special.
REQUIRED_REFERENCES = (("postmeta", "post_id", "posts"), ("comments", "comment_post_ID", "posts"),
                       ("commentmeta", "comment_id", "comments"), ("termmeta", "term_id", "terms"),
                       ("term_taxonomy", "term_id", "terms"), ("usermeta", "user_id", "users"),
                       ("scheduler_logs", "action_id", "scheduler_actions"))
# References that are set to 0 where they lead nowhere.
OPTIONAL_REFERENCES = (("posts", "post_parent", "posts"), ("posts", "post_author", "users"),
                       ("comments", "comment_parent", "comments"), ("term_taxonomy", "parent", "terms"))


def consistent_tables(site: Site, cfg: SweepConfig) -> dict[str, DataFrame]:
    """The largest part of the site in which every required reference leads to a row that is there
    too. Rows that only refer to each other stay; 0 and null lead nowhere.

    Each table gets two columns: `kept`, and `reset`, which says that an optional reference of a
    kept row led nowhere and is now 0."""
    def leads(df: DataFrame, column: str, parent: str, flag: str) -> DataFrame:
        rows = out[parent].where("kept") if parent in out else site[parent]
        key = TABLE_KEYS[parent][0]
        found = integrity.with_parent_flag(df, rows.where(F.col(key) != 0), column, key, flag)
        return found

    out: dict[str, DataFrame] = {}
    posts = site["posts"]
    dependent = F.col("post_type").isin(*DEPENDENT_TYPES)
    lost = leads(posts.where(dependent), "post_parent", "posts", "__there").where("NOT __there")
    lost = integrity.with_descendants(posts.where(dependent), lost, "ID", "post_parent")
    out["posts"] = integrity.with_member_flag(posts, lost, ["ID"], ["ID"], "__lost").withColumn("kept", ~F.col("__lost")).drop("__lost")
    for table in ("terms", "users", "scheduler_actions", "site_options"):
        if site.has(table):
            out[table] = site[table].withColumn("kept", F.lit(True))
    for table, column, parent in REQUIRED_REFERENCES:
        if site.has(table):
            out[table] = leads(site[table], column, parent, "kept")
    links = leads(site["term_relationships"], "term_taxonomy_id", "term_taxonomy", "__term")
    links = leads(links, "object_id", "posts", "__post")
    free = out["term_taxonomy"].where(F.col("taxonomy").isin(*cfg.excluded_taxonomies))
    links = integrity.with_member_flag(links, free, ["term_taxonomy_id"], ["term_taxonomy_id"], "__free")
    out["term_relationships"] = links.withColumn("kept", F.expr("__term AND (__post OR __free)")).drop("__term", "__post", "__free")
    out = {table: df.withColumn("reset", F.lit(False)) for table, df in out.items()}
    done = dict(out)
    for table, column, parent in OPTIONAL_REFERENCES:
        df = leads(done[table], column, parent, "__there")
        loose = F.expr(f"kept AND NOT __there AND coalesce({column}, -1) != 0")
        done[table] = (df.withColumn("reset", F.col("reset") | loose)
                       .withColumn(column, F.when(loose, F.lit(0)).otherwise(F.col(column))).drop("__there"))
    return {table: done[table] for table in SCANNED_TABLES if table in done}
