"""Referential integrity: rows whose parent is gone, and what follows from removals.

All lookups are equi-joins written as semi or anti joins (an outer join plus a NULL
test stays an outer join in Catalyst). A side is broadcast only when it was measured
small; of two large ones, each task hashes its share of the keys. AQE's skew handling splits hot owners (a page carrying a
tenth of all attributes) across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweepkit.operators.sizing import by_hash, hold, id_blocks, in_blocks, measured_side, row_size
from sweepkit.sources.snapshots import shared_root

_PK = "__parent_key"
_HELD_ROUNDS = 5



def missing_parent_keys(child: DataFrame, parent: DataFrame, child_key: str,
                        parent_key: str) -> DataFrame:
    """The distinct non-NULL child keys that match no parent key (column __mk).

    The child's keys are deduplicated map-side first, so an owner holding a third of all
    rows becomes one row per task before anything is shuffled; only distinct keys meet
    the parent table. The parent keys are shuffled, never broadcast: a column of ids is small in
    its files and many times as large in memory.
    """
    owners = child.select(F.col(f"`{child_key}`").alias("__mk")).where(F.col("__mk").isNotNull()).distinct()
    pk = parent.select(F.col(f"`{parent_key}`").alias(_PK)).hint("shuffle_hash")
    return owners.join(pk, owners["__mk"] == pk[_PK], "left_anti")


def _with_missing(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                  measured: bool) -> DataFrame:
    """`child` with __missing: true where its key is not NULL and matches no parent key."""
    miss = missing_parent_keys(child, parent, child_key, parent_key)
    if measured:
        return with_member_flag(child, miss, [child_key], ["__mk"], "__missing")
    miss = miss.withColumn("__missing", F.lit(True))
    return child.join(miss, child[f"`{child_key}`"] == miss["__mk"], "left") \
        .withColumn("__missing", F.coalesce("__missing", F.lit(False))).drop("__mk")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
            measured: bool = True) -> DataFrame:
    """Rows of `child` whose `child_key` equals no `parent_key` of `parent`.

    A NULL child key matches nothing and so is an orphan; so is owner 0 when no parent
    has id 0. Columns pass through unchanged.

    Plan: distinct child keys are anti-joined with the parent keys; the missing keys,
    usually few, are materialized and broadcast when measured small, so the child rows
    are filtered where they lie instead of being shuffled (measured=False leaves the
    choice to the planner).
    """
    j = _with_missing(child, parent, child_key, parent_key, measured)
    return j.where(F.col("__missing") | F.col(f"`{child_key}`").isNull()).drop("__missing")


def with_parent_flag(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                     flag: str, measured: bool = True) -> DataFrame:
    """Add boolean `flag`: whether the row's `child_key` exists among the parent keys.

    Built like `orphans`: only distinct child keys meet the parent, and the (measured)
    set of missing keys is joined back, so each child row appears exactly once.
    """
    j = _with_missing(child, parent, child_key, parent_key, measured)
    return j.withColumn(flag, F.col(f"`{child_key}`").isNotNull() & ~F.col("__missing")).drop("__missing")


def with_member_flag(df: DataFrame, keys: DataFrame, cols: Sequence[str], key_cols: Sequence[str],
                     flag: str) -> DataFrame:
    """Add boolean `flag`: whether the row's `cols` equal some row of `keys[key_cols]`.

    For membership in a set that is usually small (trashed comments, a batch of removed
    keys): the distinct keys are materialized and measured, and broadcast when small,
    so `df` is probed where it lies. Ids are kept as a set of bits (`id_blocks`), which stays
    small beside a large table. NULL never matches.
    """
    k = keys.select(*[F.col(f"`{c}`").try_cast(df.schema[own].dataType).alias(f"__k{i}")
                      for i, (own, c) in enumerate(zip(cols, key_cols))])
    if len(cols) == 1 and isinstance(k.schema["__k0"].dataType, T.IntegralType):
        blocks = measured_side(id_blocks(k), F.col("__bytes"))
        number = df[f"`{cols[0]}`"].cast("bigint")
        return df.join(blocks, F.shiftright(number, 12) == blocks["__block"], "left") \
            .withColumn(flag, in_blocks(number)).drop("__block", "__mask", "__words", "__bytes")
    k = k.distinct()
    if row_size(k, len(cols)) is None:
        k = measured_side(k).withColumn("__member", F.lit(True))
        return df.join(k, df[f"`{cols[0]}`"] == k["__k0"], "left") \
            .withColumn(flag, F.coalesce(F.col("__member"), F.lit(False))).drop("__member", "__k0")
    k = measured_side(by_hash(k.dropna(), k.columns), F.col("__bytes"))
    j = df.join(k, F.xxhash64(*[df[f"`{c}`"] for c in cols]) == k["__hash"], "left")
    same = F.exists("__rows", lambda row: reduce(and_, (F.col(f"`{c}`") == row[f"__k{i}"] for i, c in enumerate(cols))))
    return j.withColumn(flag, F.coalesce(same, F.lit(False))).drop("__hash", "__rows", "__bytes")


def children_of(child: DataFrame, removed_parents: DataFrame, child_key: str,
                parent_key: str) -> DataFrame:
    """Rows of `child` owned by one of `removed_parents` (a cascade on delete)."""
    flagged = with_member_flag(child, removed_parents, [child_key], [parent_key], "__gone")
    return flagged.where(F.col("__gone")).drop("__gone")


def orphan_term_links(links: DataFrame, taxonomy: DataFrame, posts: DataFrame,
                      excluded: Iterable[str]) -> DataFrame:
    """Term links whose object is not a post, outside the excluded taxonomies.

    A link qualifies when its term_taxonomy_id matches a taxonomy row whose taxonomy is
    not excluded (a NULL taxonomy never qualifies) and its object_id matches no post.
    A link with no taxonomy row never qualifies. Returns object_id, term_taxonomy_id,
    term_id and taxonomy.
    """
    excluded = list(excluded)
    tt = taxonomy.where(F.col("taxonomy").isNotNull())
    if excluded:
        tt = tt.where(~F.col("taxonomy").isin(excluded))
    tt = tt.select(F.col("term_taxonomy_id").alias("__tt_id"), "term_id", "taxonomy")
    linked = links.join(tt, links["term_taxonomy_id"] == tt["__tt_id"], "inner")
    out = orphans(linked, posts, "object_id", "ID")
    return out.select("object_id", "term_taxonomy_id", "term_id", "taxonomy")


def orphaned_variations(posts: DataFrame, post_type: str = "product_variation") -> DataFrame:
    """Posts of `post_type` whose post_parent matches no post of any type (0 = missing).

    One level only: a variation whose parent is itself an orphaned variation stays
    until the parent is gone.
    """
    kids = posts.where(F.col("post_type") == post_type)
    return orphans(kids, posts, "post_parent", "ID")


class CycleError(RuntimeError):
    """Removed comments whose parent chain loops."""


def resolve_ancestors(removed: DataFrame, id_col: str, parent_col: str,
                      cut_lineage: bool = True, circle: int | None = None) -> DataFrame:
    """For each removed row, the first ancestor value that is not itself removed.

    Pointer doubling: every round replaces a pointer that still lands on a removed row
    by that row's pointer, so a chain of length L resolves in about log2(L) rounds of one
    join each. The plan doubles with each round; chains longer than 2^`_HELD_ROUNDS` cut it
    with a checkpoint (cut_lineage). A loop among removed rows never resolves; it shows as a round that leaves
    the number of unresolved rows unchanged, and raises CycleError or, where `circle` is
    given, leads to that value.

    Returns (id, anc) for every removed row; anc may be 0 or an id absent from the table.
    """
    # Each round joins twice, so the removed rows are shuffled and never sent to the driver.
    ids = removed.select(F.col(id_col).alias("__rid")).distinct().hint("shuffle_hash")
    ptr = removed.select(F.col(id_col).alias("id"), F.col(parent_col).alias("anc"))

    def step(p: DataFrame) -> DataFrame:
        hop = p.select(F.col("id").alias("__hid"), F.col("anc").alias("__hanc")).hint("shuffle_hash")
        j = p.join(hop, p["anc"] == hop["__hid"], "left")
        return j.select("id", F.coalesce(F.col("__hanc"), F.col("anc")).alias("anc"))

    def unresolved(p: DataFrame) -> int:
        return p.join(ids, p["anc"] == ids["__rid"], "left_semi").count()

    left, rounds = unresolved(ptr), 0
    while left > 0:
        nxt, rounds = step(ptr), rounds + 1
        if cut_lineage and rounds > _HELD_ROUNDS:
            shared_root(removed.sparkSession)
            nxt = nxt.checkpoint()
        else:
            nxt = hold(nxt)
        now = unresolved(nxt)
        if now >= left:
            if circle is None:
                raise CycleError("removed rows form a parent cycle")
            stuck = with_member_flag(nxt, ids, ["anc"], ["__rid"], "__stuck")
            return stuck.select("id", F.when(F.col("__stuck"), F.lit(circle)).otherwise(F.col("anc")).alias("anc"))
        ptr, left = nxt, now
    return ptr


def reparent(rows: DataFrame, removed: DataFrame, id_col: str, parent_col: str,
             circle: int | None = None) -> DataFrame:
    """Surviving rows whose parent is removed, with the nearest surviving ancestor.

    Returns (id_col, old_parent, new_parent). `removed` holds the removed rows (with
    id and parent columns); survivors are the rows of `rows` not in `removed`.
    """
    anc = resolve_ancestors(removed, id_col, parent_col, circle=circle)
    survivors = with_member_flag(rows, removed, [id_col], [id_col], "__removed") \
        .where(~F.col("__removed")).drop("__removed")
    a = measured_side(anc.select(F.col("id").alias("__aid"), F.col("anc").alias("new_parent")).distinct())
    out = survivors.join(a, survivors[parent_col] == a["__aid"], "inner")
    return out.select(F.col(id_col), F.col(parent_col).alias("old_parent"), "new_parent")


def with_new_parents(rows: DataFrame, moved: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """`rows` with the parents that `reparent` found."""
    m = measured_side(moved.select(F.col(id_col).alias("__mid"), F.col("new_parent").alias("__np")).distinct())
    out = rows.join(m, rows[id_col] == m["__mid"], "left")
    return out.withColumn(parent_col, F.coalesce(F.col("__np"), F.col(parent_col))).select(rows.columns)


def with_descendants(rows: DataFrame, start: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """`start` (ids) and all of `rows` that lead up to it over their parents: one column id_col.

    One round per generation; each looks only at children of the rows the last one found.
    """
    found = newest = hold(start.select(id_col).distinct())
    while True:
        kids = with_member_flag(rows.select(id_col, parent_col), newest, [parent_col], [id_col], "__child")
        kids = with_member_flag(kids.where("__child"), found, [id_col], [id_col], "__known").where("NOT __known")
        newest = hold(kids.select(id_col).distinct())
        if newest.isEmpty():
            return found
        found = hold(found.unionByName(newest))
