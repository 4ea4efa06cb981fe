"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

A document similar to another one must occur in at least T of the inverted lists of its shingles.
As in DivideSkip, the lists are divided: the longest T-1 are set aside, and a partner must then
occur in one of the short lists. What remains of the search is a join on the short lists; the
partners it finds are compared in full. Four things keep it small without losing a pair:

* Documents with equal shingle sets are one set; only different sets are compared.
* A set takes part only if enough of its shingles occur in another set at all.
* A list counts only where the longer lists of both sets are enough to reach T.
* A parity signature bounds the difference of two sets from below, so most partners are
  turned down before their shingles are compared.

Members of a list are first compared with one pivot each. Groups of near copies collapse to a
component there. Sets that stay outside the main component of a list meet a few more of its
members, and only pairs that are still in different components are compared after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table, saved
from sweepkit.llm.components import connected
from sweepkit.llm.words import shingle_hashes, word_hashes

SHINGLE = 5
PERCENT = 75            # least similarity, in percent
_WORDS = 8              # 64-bit words of a signature
_PIVOT_ROUNDS = 2
_OUTSIDER_PIVOTS = 8
_FILTER_BITS = 1 << 25


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(64-bit key, sorted distinct shingles) of each text; key 0 for texts without words."""
    words, rows = word_hashes(batch["text"], lower=True)
    for first, last in zip(rows, rows[1:]):
        own = np.unique(shingle_hashes(words[first:last], SHINGLE).view(np.int64))
        yield (xxhash.xxh3_64_intdigest(own.tobytes()) >> 1 if len(own) else 0), own


def shingle_sets(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """doc_id, row, n_shingles and the key of the shingle set, for every row, and `need`: how
    many of the set's shingles in the upper half of the hash range must occur in another set, if
    the set has a partner. A partner lacks at most a quarter of a set's shingles."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(own), key, len(own) - int(np.searchsorted(own, 0)) - len(own) * (100 - PERCENT) // 100)
                     for key, own in _sets(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], *[pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)]],
                ["doc_id", "row", "n_shingles", "key", "need"])

    row = F.lit(None).cast("string") if row is None else row.cast("string")
    return docs.select("doc_id", row.alias("row"), "text").mapInArrow(
        sets, "doc_id long, row string, n_shingles long, key long, need long")


def _sets_with_shared_shingles(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keys of the sets that share as many shingles with others as a partner asks for."""
    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upper = {key: own[np.searchsorted(own, 0):] for key, own in _sets(batch)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*upper.values(), np.empty(0, np.int64)])),
                 pa.array(np.repeat(np.fromiter(upper, np.int64, len(upper)), [len(x) for x in upper.values()]))],
                ["shingle", "key"])

    by_shingle = Window.partitionBy("shingle")
    shared = (docs.select("text").mapInArrow(halves, "shingle long, key long")
              .withColumn("other", F.min("key").over(by_shingle) != F.max("key").over(by_shingle)).where("other")
              .select("key", "shingle").distinct().groupBy("key").agg(F.count("*").alias("shared")))
    return (members.where("n_shingles > 0").groupBy("key").agg(F.first("need").alias("need"))
            .join(shared, "key", "left").where("need <= coalesce(shared, 0)").select("key"))


def _signature(own: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of 64 * `_WORDS` hash buckets. Two signatures
    differ in at most as many bits as the sets differ in shingles."""
    bits = np.bincount(own & (64 * _WORDS - 1), minlength=64 * _WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _id_filter(docs: DataFrame) -> np.ndarray:
    """A bit for the hash of each doc_id. Its size is fixed; the more ids there are, the more
    others pass as well."""
    place = F.xxhash64("doc_id").bitwiseAND(F.lit(_FILTER_BITS - 1))
    rows = (docs.select(place.alias("place")).groupBy(F.expr("place >> 6").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas())
    words = np.zeros(_FILTER_BITS // 64, np.int64)
    words[rows["word"]] = rows["bits"]
    return words


def _full_sets(docs: DataFrame, keys: DataFrame, members: DataFrame) -> DataFrame:
    """key, n, signature words s0.. and all shingles of each of the sets in `keys`. One document
    of each set is read again where it lies, so that no text is shuffled."""
    wanted = _id_filter(members.join(keys, "key").groupBy("key").agg(F.min("doc_id").alias("doc_id")))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["hash"].to_numpy() & (_FILTER_BITS - 1)
            batch = batch.filter(pa.array((wanted[place >> 6] >> (place & 63) & 1).astype(bool)))
            if not batch.num_rows:
                continue
            found = dict(_sets(batch))
            marks = np.array([_signature(own) for own in found.values()]).reshape(-1, _WORDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array([len(x) for x in found.values()], pa.int64()),
                 *[pa.array(np.ascontiguousarray(column)) for column in marks.T],
                 pa.array(list(found.values()), pa.list_(pa.int64()))],
                ["key", "n", *[f"s{k}" for k in range(_WORDS)], "shingles"])

    marks = ", ".join(f"s{k} long" for k in range(_WORDS))
    return (docs.select(F.xxhash64("doc_id").alias("hash"), "text")
            .mapInArrow(full, f"key long, n long, {marks}, shingles array<long>")
            .join(keys, "key", "left_semi").dropDuplicates(["key"]))


def _short_lists(sets: DataFrame) -> DataFrame:
    """(shingle, key, pos): the inverted lists that are left when each set puts its T-1 longest
    aside. `pos` is the place of the list among all of the set's, from the shortest on."""
    each = sets.select("key", "n", F.explode("shingles").alias("shingle"))
    lengths = each.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    short = F.floor(F.col("n") * (100 - PERCENT) / 100) + 1
    shared = (each.join(lengths, "shingle").groupBy("key", "n")
              .agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("lists")))
    # Lists of length one come first and hold no partner.
    alone = F.col("n") - F.size("lists")
    return (shared.where(short > alone)
            .select("key", alone.alias("alone"), F.posexplode(F.slice("lists", F.lit(1), (short - alone).cast("int"))).alias("at", "list"))
            .select("list.shingle", "key", (F.col("alone") + F.col("at")).alias("pos")))


def _may_match(a: str, b: str) -> Column:
    """Whether two members of a list can be `PERCENT` similar with this list as the shortest they
    share: by their sizes, by their signatures, and by the number of longer lists each is in."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = reduce(add, (F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(_WORDS)))
    left = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return ((100 * n >= PERCENT * m) & (100 * m >= PERCENT * n) & (left * (100 + PERCENT) >= PERCENT * (n + m))
            & (differ * (100 + PERCENT) <= (100 - PERCENT) * (n + m)))


def _candidates(some: DataFrame, others: DataFrame, differ: str) -> DataFrame:
    """Pairs (a, b) of keys that meet in a list, may match and have different values of `differ`."""
    return (some.alias("l").join(others.alias("r"), "shingle")
            .where((F.col(f"l.{differ}") != F.col(f"r.{differ}")) & _may_match("l", "r"))
            .select(F.least("l.key", "r.key").alias("a"), F.greatest("l.key", "r.key").alias("b")).distinct())


def _pivots(lists: DataFrame, *seeds: Column) -> DataFrame:
    """For each list and seed the member with the lowest hash."""
    member = F.struct(*[c for c in lists.columns if c != "shingle"])
    found = lists.groupBy("shingle").agg(F.array(*[F.min_by(member, F.xxhash64("key", seed)) for seed in seeds]).alias("p"))
    return found.select("shingle", F.explode(F.array_distinct("p")).alias("p")).select("shingle", "p.*")


def _mixed_lists(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists whose members are in several components, with each member's `root` and the
    list's `main` component, the one with the most members."""
    lists = (lists.join(connected(links).withColumnRenamed("node", "key"), "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    main = (lists.groupBy("shingle", "root").agg(F.count("*").alias("size")).groupBy("shingle")
            .agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("roots")))
    return saved(lists.join(main.where("roots > 1").drop("roots"), "shingle"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared in full."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same sets as all pairs of similar sets do."""
    lists = saved(_short_lists(sets).join(sets.drop("shingles"), "key").repartition("shingle"))
    links = None
    for step in range(_PIVOT_ROUNDS):
        found = _verified(_candidates(lists, _pivots(lists, F.lit(step)), "key"), sets)
        links = saved(found if links is None else links.unionByName(found).distinct())
    mixed = _mixed_lists(lists, links)
    # The lists of one outsider differ in their pivots, so it meets many members of the component.
    seeds = [F.xxhash64("shingle", F.lit(k)) for k in range(_OUTSIDER_PIVOTS)]
    pairs = _candidates(mixed.where("root != main"), _pivots(mixed.where("root = main"), *seeds), "root")
    links = saved(links.unionByName(_verified(pairs, sets)).distinct())
    mixed = _mixed_lists(lists, links)
    # Of two sets in different components, at least one is outside the list's main component.
    return links.unionByName(_verified(_candidates(mixed.where("root != main"), mixed, "root"), sets))


def _with_least(docs: DataFrame, row: Column | None, least: Column) -> DataFrame:
    """The rows of `shingle_sets` with the smallest value of `least` in their component; null
    for texts without shingles."""
    members = saved(shingle_sets(docs, row))
    sets = saved(_full_sets(docs, saved(_sets_with_shared_shingles(docs, members)), members))
    roots = connected(similar_sets(sets)).withColumnRenamed("node", "key")
    grouped = members.where("n_shingles > 0").groupBy("key").agg(F.min(least).alias("least"))
    grouped = grouped.join(roots, "key", "left").select("key", "least", F.coalesce("root", "key").alias("root"))
    names = grouped.groupBy("root").agg(F.min("least").alias("least"))
    return members.join(grouped.drop("least").join(names, "root").select("key", "least"), "key", "left")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of each row of `docs` (doc_id, text) under links of `PERCENT` similarity.

    Returns doc_id, n_shingles and component_id, the smallest doc_id in reach. Null texts and
    texts without words have no shingles and stay alone; a row with a null doc_id belongs to
    its component but never names it. Repeated rows each get their row.
    """
    return _with_least(docs, None, F.col("doc_id")).select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def surplus_rows(docs: DataFrame, row: Column) -> DataFrame:
    """`row` of all rows of `docs` but one of each component. `row` must tell all rows apart, also
    those with equal or null doc_ids. The row with the lowest doc_id is left out; of several such
    rows the one with the lowest `row`, and one without a doc_id only where no other has any."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    return _with_least(docs, row, order).where("row != least.row").select("row")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all `documents` whose five-word shingles are at least 75 percent alike."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
