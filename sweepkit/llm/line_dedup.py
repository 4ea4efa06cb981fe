"""Removing passages that repeat across documents, found by winnowing over line hashes.

A passage is a run of lines with at least `MIN_WORDS` words. From every line on, the shortest
such run is a window; the line with the smallest hash in a window is its fingerprint. Two
documents that share a passage share its windows and so at least one fingerprint. A
fingerprint counts only together with its window's lines, since a common line alone may first
occur where the passage does not. It is compared with its first place in the corpus: the two
documents are laid over each other there, and the matching lines on both sides make up the
repeated run.

Blank lines (without a word) neither break nor belong to a run, and stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table, saved

MIN_WORDS = 50
_BLANKS = r"[ \t\n\x0B\f\r]+"


def _word_count(line: Column) -> Column:
    return F.size(F.filter(F.split(line, _BLANKS), lambda word: word != ""))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per distinct document: key (doc_id first), and its non-blank lines as arrays
    of line number, hash and number of words."""
    lines = F.transform(F.split("text", "\n"), lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(line).alias("hash"), _word_count(line).alias("words")))
    return (docs.where("text IS NOT NULL").select(_key().alias("key"), F.filter(lines, lambda x: x.words > 0).alias("lines"))
            .select("key", F.col("lines.at").alias("at"), F.col("lines.hash").alias("hash"), F.col("lines.words").alias("words")))


def _key() -> Column:
    """Identifies a document: rows with equal doc_id and text are one document."""
    return F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("text"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines of each document that belong to a passage which occurs earlier in the corpus
    (in a lower doc_id, or higher up in the same document): key, drop (array of line numbers)."""
    whole = saved(_lines(docs).dropDuplicates(["key"]))
    each = whole.select("key", F.posexplode(F.arrays_zip("hash", "words")).alias("pos", "line")).select(
        "key", "pos", "line.hash", "line.words")
    so_far = Window.partitionBy("key").orderBy("pos")
    each = each.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    ahead = Window.partitionBy("key").orderBy("before").rangeBetween(0, min_words - 1)
    windows = (each.withColumn("window", F.collect_list(F.struct("hash", "pos", "words")).over(ahead))
               .where(F.aggregate("window.words", F.lit(0), lambda a, b: a + b) >= min_words))
    prints = saved(windows.select("key", F.xxhash64("window.hash").alias("hash"), F.array_min("window").pos.alias("pos")))
    firsts = prints.groupBy("hash").agg(F.min(F.struct("key", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = (prints.join(firsts, "hash").where(F.struct("key", "pos") != F.col("first"))
             .select("key", F.col("first.key").alias("source"), (F.col("pos") - F.col("first.pos")).alias("shift"))
             .distinct())
    runs = (pairs.join(whole.select("key", "hash", "at", "words"), "key")
            .join(whole.select(F.col("key").alias("source"), F.col("hash").alias("source_hash")), "source")
            .select("key", F.explode(_matching_runs(min_words)).alias("run")))
    return runs.groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("run")))).alias("drop"))


def _matching_runs(min_words: int) -> Column:
    """Line numbers of each run of at least `min_words` words that equals the source's lines
    at the given shift."""
    begin = F.greatest(F.col("shift"), F.lit(0))
    mine = F.slice(F.arrays_zip("hash", "at", "words"), begin + 1, F.size("hash"))
    theirs = F.slice("source_hash", begin - F.col("shift") + 1, F.size("source_hash"))
    both = F.zip_with(mine, theirs, lambda a, b: F.struct(
        F.coalesce(a.hash == b, F.lit(False)).alias("same"), a["at"].alias("at"), a.words.alias("words")))
    none = F.array().cast("array<int>")
    start = F.struct(F.array().cast("array<array<int>>").alias("runs"), none.alias("open"), F.lit(0).alias("words"))

    def closed(state: Column) -> Column:
        return F.when(state.words >= min_words, F.concat(state.runs, F.array(state.open))).otherwise(state.runs)

    def step(state: Column, line: Column) -> Column:
        return F.when(line.same, F.struct(state.runs.alias("runs"), F.concat(state.open, F.array(line["at"])).alias("open"),
                                          (state.words + line.words).alias("words"))
                      ).otherwise(F.struct(closed(state).alias("runs"), none.alias("open"), F.lit(0).alias("words")))

    return F.aggregate(both, start, step, closed)


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with every later copy of a repeated passage cut out of `text`.

    The first copy, in the lowest doc_id, stays. Adds n_lines (0 for a null text) and n_dropped;
    all other columns are unchanged. Null and empty texts stay as they are. Rows with equal
    doc_id and text are one document and are cut alike.
    """
    drop = repeated_lines(docs, min_words).select(
        F.col("key").alias("_key"), F.col("drop").alias("_drop"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("_drop", at)), "\n")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (docs.withColumn("_key", _key()).join(drop, "_key", "left")
            .select(*[F.when(F.col("_drop").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text"
                      else F.col(f"`{c}`") for c in names],
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("_drop"), F.lit(0)).alias("n_dropped")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All `documents` without the passages that an earlier document already has."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", "text")
