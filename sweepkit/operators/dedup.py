"""Duplicate attribute rows: equal owner, key and value; the lowest id survives.

Groups compare exactly with NULL equal to NULL. The survivor is always the lowest id
(never dropDuplicates, whose survivor is arbitrary).

Plan, built so that wide values are never shuffled for the whole table:

1. A narrow pass shuffles only a 64-bit hash of the group columns and counts per hash with
   map-side combining, so a hot group (one owner's repeated value making up a third of
   the table) collapses to one row per task. Hashes seen twice or more are the candidates.
2. Of the candidate hashes only the first bits are kept, as a set of some two bytes for each,
   and broadcast, so every row learns whether it may be a candidate without moving.
3. Only candidate rows are grouped exactly on (owner, key, value), null-safe, for the
   lowest id and group size, and joined back. A hash collision, or a hash that only begins
   alike, adds a candidate; it never merges two different values.

No window sorts a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepkit.operators.sizing import by_hash, hold, hold_table, id_blocks, in_blocks, measure, measured_side

# First bits of the repeated hashes that are looked up: at most 2^26, a set of some 10 MB.
_MIN_BITS, _MAX_BITS = 16, 26


def _gcols(by: Sequence[str], keys: dict[str, str] | None) -> list[str]:
    return [keys.get(c, c) if keys else c for c in by]


def _candidates(df: DataFrame, gcols: list[str], eligible: Column | None) -> tuple[DataFrame, bool]:
    """`df` with boolean __cand: eligible rows whose hash repeats, or begins like one that does; and
    whether the repeated hashes are few enough to find them without moving `df`."""
    el = eligible if eligible is not None else F.lit(True)
    hashed = df.withColumn("__h", F.xxhash64(*[F.col(c) for c in gcols])).withColumn("__el", el)
    repeated = hold(hashed.where(F.col("__el")).groupBy("__h").agg(F.count(F.lit(1)).alias("__n"))
                    .where(F.col("__n") > 1).select("__h"))
    # So many first bits that at most one row in 16 begins like a repeated hash by chance.
    bits = min(_MAX_BITS, max(_MIN_BITS, (16 * repeated.count()).bit_length()))
    begins = F.shiftrightunsigned("__h", 64 - bits)
    blocks, few = measure(id_blocks(repeated.select(begins)), F.col("__bytes"))
    blocks = F.broadcast(blocks) if few else blocks.hint("shuffle_hash")
    j = hashed.join(blocks, F.shiftrightunsigned(hashed["__h"], 64 - bits + 12) == blocks["__block"], "left")
    return j.withColumn("__cand", F.col("__el") & in_blocks(begins)) \
        .drop("__block", "__mask", "__words", "__bytes", "__el"), few


def _exact_groups(rows: DataFrame, gcols: list[str], id_col: str) -> DataFrame:
    return (rows.groupBy(*gcols)
            .agg(F.min(id_col).alias("kept_id"), F.count(F.lit(1)).alias("n_members"))
            .where(F.col("n_members") > 1))


def duplicate_groups(df: DataFrame, by: Sequence[str], id_col: str,
                     keys: dict[str, str] | None = None) -> DataFrame:
    """One row per group of two or more rows: the group columns, kept_id, n_members.

    keys -- optional map from group column to a derived column to compare instead
    (folded comparison); the derived columns must already exist on `df`.
    """
    gcols = _gcols(by, keys)
    cand, _ = _candidates(df.select(*dict.fromkeys(gcols + [id_col])), gcols, None)
    return _exact_groups(cand.where(F.col("__cand")), gcols, id_col)


def mark_duplicates(df: DataFrame, by: Sequence[str], id_col: str,
                    keys: dict[str, str] | None = None, eligible: Column | None = None) -> DataFrame:
    """`df` with column kept_id: the group's survivor for members of duplicate groups
    (among `eligible` rows), NULL for every other row. A row is removable when
    kept_id != id.

    The exact groups are held and measured. When small (the usual case: a few
    percent of rows repeat) they are broadcast and every row is matched where it lies,
    in a single scan. Otherwise only the candidate rows are shuffled to meet them and
    the other rows pass by on a separate branch.
    """
    gcols = _gcols(by, keys)
    flagged, few = _candidates(df, gcols, eligible)
    if few:
        cand = flagged.where(F.col("__cand"))
    else:               # finding them takes a shuffle of the whole table
        kept = hold_table(flagged)
        cand = kept.where(F.col("__cand")) if kept is not flagged else hold(flagged.where(F.col("__cand")))
        flagged = kept
    g = _exact_groups(cand, gcols, id_col)
    g = g.select(*[F.col(c).alias(f"__g{i}") for i, c in enumerate(gcols)], "kept_id")
    g, small = measure(by_hash(g, g.columns[:-1]), F.col("__bytes"))
    own = F.filter("__rows", lambda row: reduce(and_, (F.col(c).eqNullSafe(row[f"__g{i}"]) for i, c in enumerate(gcols))))
    helpers = ["__hash", "__rows", "__bytes", "__h", "__cand"]
    if small:
        marked = flagged.join(F.broadcast(g), F.col("__cand") & (flagged["__h"] == g["__hash"]), "left")
        return marked.withColumn("kept_id", F.get(own, F.lit(0))["kept_id"]).drop(*helpers)
    marked = cand.join(g.hint("shuffle_hash"), cand["__h"] == g["__hash"], "left")
    marked = marked.withColumn("kept_id", F.get(own, F.lit(0))["kept_id"])
    rest = flagged.where(~F.col("__cand")).withColumn("kept_id", F.lit(None).cast(df.schema[id_col].dataType))
    return marked.drop(*helpers).unionByName(rest.drop(*helpers))


def duplicates(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """Every member of a duplicate group except its survivor, columns unchanged."""
    marked = mark_duplicates(df, by, id_col)
    return marked.where(F.col(id_col) != F.col("kept_id")).drop("kept_id")


def duplicate_stats(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """groups, members (survivors included) and removable (= members - groups)."""
    g = duplicate_groups(df, by, id_col)
    return g.agg(F.count(F.lit(1)).alias("groups"),
                 F.coalesce(F.sum("n_members"), F.lit(0)).cast("bigint").alias("members")) \
        .select("groups", "members", (F.col("members") - F.col("groups")).alias("removable"))


def folded_duplicates(df: DataFrame, owner: str, id_col: str, folded: Sequence[str],
                      fold) -> DataFrame:
    """Members of groups equal in `owner` and in fold(c) for each column of `folded`
    (NULL equal to NULL, never to ''), except the lowest id; columns unchanged plus
    kept_id.

    The fold may be costly (a Python UDF), so it runs once over the table, into a narrow
    held projection (id, owner, 64-bit hash of the folded columns); the rows of
    repeated (owner, hash) pairs are then fetched by id (a measured broadcast when few)
    and folded again exactly, and only they are grouped.
    """
    fk = [f"__f{i}" for i in range(len(folded))]
    narrow = df.select(F.col(id_col).alias("__id"), F.col(owner).alias("__o"),
                       F.xxhash64(*[fold(c) for c in folded]).alias("__h"),
                       *[F.col(c).isNull().alias(f"__n{i}") for i, c in enumerate(folded)])
    narrow = hold(narrow)
    keycols = ["__o", "__h"] + [f"__n{i}" for i in range(len(folded))]
    pairs = narrow.groupBy(*keycols).agg(F.count(F.lit(1)).alias("__c")).where(F.col("__c") > 1).hint("shuffle_hash")
    ids = narrow.join(pairs, [narrow[c].eqNullSafe(pairs[c]) for c in keycols], "left_semi") \
        .select(F.col("__id").alias("__cid")).distinct()
    ids = measured_side(ids)
    cand = df.join(ids, df[id_col] == ids["__cid"], "left_semi")
    cand = cand.select("*", *[fold(c).alias(k) for c, k in zip(folded, fk)])
    g = _exact_groups(cand, [owner] + fk, id_col)
    g = g.select(*[F.col(c).alias(f"__g{i}") for i, c in enumerate([owner] + fk)], "kept_id")
    cond = None
    for i, c in enumerate([owner] + fk):
        e = cand[c].eqNullSafe(g[f"__g{i}"])
        cond = e if cond is None else cond & e
    out = cand.join(g, cond, "inner").where(F.col(id_col) != F.col("kept_id"))
    return out.select(*df.columns, "kept_id")
