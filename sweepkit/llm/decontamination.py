"""Finding and removing benchmark passages in training texts.

The benchmark is cut into windows of `WINDOW` normalised words, which every task gets as a hash
set. A scan over the windows of each text looks them up, compares the words of each hit, and
marks the words it covers. The set sent around is bounded: a larger benchmark is dealt into
several sets, and the texts pass through one scan after the other, adding to what they know.

A word is a run of letters, digits and characters outside ASCII, with A-Z lower-cased. An item
with fewer words than a window is one window; an item without words finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sweepkit.llm.common import read_table, saved
from sweepkit.llm.quality import slices
from sweepkit.llm.words import hash_ranges, shingle_hashes, text_bytes, word_bounds

WINDOW = 10
MAX_SET_BYTES = 1 << 26         # benchmark windows sent to the tasks at a time
_FILTER_BITS = 22
_CHECKED = 1 << 15              # hits compared at a time

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]


class Words:
    """The normalised words of a text column."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = text_bytes(texts)
        self.data = _PLAIN[data]
        self.starts, self.ends, self.rows = word_bounds(self.data, self.offsets)
        self.hashes = hash_ranges(self.data, self.starts, self.ends)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.rows))

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, each followed by one blank, and where each begins; the end comes last."""
        lengths = self.ends - self.starts
        begins = np.concatenate([[0], np.cumsum(lengths + 1)])
        out = np.full(begins[-1], 32, np.uint8)
        out[_ranges(begins[:-1], lengths)] = self.data[_ranges(self.starts, lengths)]
        return out, begins


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its length, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(begins - before, lengths) + np.arange(lengths.sum())


@dataclass
class WindowSet:
    """Distinct benchmark windows sorted by hash, and the items that hold each."""

    keys: np.ndarray
    sizes: np.ndarray           # words in each window
    text: np.ndarray            # all windows' words joined by blanks, as bytes
    bounds: np.ndarray          # of each window in `text`
    items: np.ndarray           # indexes into `names`
    item_bounds: np.ndarray     # of each window in `items`
    names: list[str]            # item ids, ascending

    @classmethod
    def of(cls, rows: pa.Table) -> WindowSet:
        rows = rows.sort_by([("hash", "ascending"), ("window", "ascending")])
        windows, items = rows["window"].to_pylist(), rows["item"].to_pylist()
        names = sorted({i for i in items if i is not None})
        number = {name: k for k, name in enumerate(names)}
        first = [k for k, w in enumerate(windows) if k == 0 or w != windows[k - 1]]
        named = np.cumsum([0, *(i is not None for i in items)])
        distinct = [windows[k] for k in first]
        return cls(rows["hash"].to_numpy()[first], rows["size"].to_numpy()[first],
                   np.frombuffer(b"".join(distinct), np.uint8), np.cumsum([0, *map(len, distinct)]),
                   np.array([number[i] for i in items if i is not None], np.int64), named[[*first, len(items)]], names)

    def hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, first words, windows) of all occurrences in the texts, in groups."""
        small = (1 << _FILTER_BITS) - 1
        likely = np.zeros(1 << _FILTER_BITS, bool)
        likely[self.keys & small] = True
        left = words.rows[words.doc + 1] - np.arange(len(words.doc))
        joined = None
        for size in np.unique(self.sizes):
            hashes = shingle_hashes(words.hashes, int(size)).view(np.int64)
            at = np.flatnonzero(likely[hashes & small] & (left[:len(hashes)] >= size))
            low, high = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
            at, window = np.repeat(at, high - low), _ranges(low, high - low)
            if not len(at):
                continue
            joined = joined or words.joined()
            for k in range(0, len(at), _CHECKED):
                same = self._equal(*joined, at[k:k + _CHECKED], int(size), window[k:k + _CHECKED])
                yield int(size), at[k:k + _CHECKED][same], window[k:k + _CHECKED][same]

    def _equal(self, text: np.ndarray, begins: np.ndarray, at: np.ndarray, size: int, window: np.ndarray) -> np.ndarray:
        """Which of the windows are the words from `at` on, compared byte by byte."""
        lengths = self.bounds[window + 1] - self.bounds[window]
        same = (begins[at + size] - begins[at] - 1 == lengths) & (self.sizes[window] == size)
        at, window, lengths = at[same], window[same], lengths[same]
        if len(at):
            differ = text[_ranges(begins[at], lengths)] != self.text[_ranges(self.bounds[window], lengths)]
            same[same] = np.add.reduceat(differ, np.cumsum(lengths) - lengths, dtype=np.int64) == 0
        return same


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The distinct windows of each item of `benchmark` (item_id, text): hash, size, window, item."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, found = Words(batch["text"]), []
            for item, first, last in zip(batch["item"].to_pylist(), words.rows, words.rows[1:]):
                own = [words.data[a:b].tobytes() for a, b in zip(words.starts[first:last], words.ends[first:last])]
                hashes = shingle_hashes(words.hashes[first:last], size).view(np.int64)
                found += [(key, min(size, len(own)), b" ".join(own[k:k + size]), item) for k, key in enumerate(hashes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.int32(), pa.binary(), pa.string()))],
                ["hash", "size", "window", "item"])

    return (benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
            .mapInArrow(windows, "hash long, size int, window binary, item string").distinct())


def _scan(rows: DataFrame, known: WindowSet, keep_text: bool) -> DataFrame:
    """Add what `known` finds to `runs` (byte ranges of hit words) and `items` of each row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch["text"])
            cover, owners = np.zeros(len(words.doc) + 1, np.int64), [np.empty(0, np.int64)]
            for k, run in enumerate(batch["runs"].to_pylist()):
                ends = np.searchsorted(words.starts, words.offsets[k] + np.array(run or [], np.int64))
                np.add.at(cover, ends, np.resize([1, -1], len(ends)))
            for size, at, window in known.hits(words):
                np.add.at(cover, at, 1)
                np.add.at(cover, at + size, -1)
                owner = np.unique(words.doc[at] * len(known.keys) + window)
                doc, window = np.divmod(owner, len(known.keys))
                many = known.item_bounds[window + 1] - known.item_bounds[window]
                owners.append(np.repeat(doc, many) * max(len(known.names), 1) + known.items[_ranges(known.item_bounds[window], many)])
            hit = np.cumsum(cover[:-1]) > 0
            items = batch["items"].to_pylist()
            for doc, item in zip(*(x.tolist() for x in np.divmod(np.unique(np.concatenate(owners)), max(len(known.names), 1)))):
                items[doc].append(known.names[item])
            edge = np.flatnonzero(hit[1:] & hit[:-1] & (words.doc[1:] == words.doc[:-1])) + 1     # inside a run
            first, last = hit.copy(), hit.copy()
            first[edge], last[edge - 1] = False, False
            owner = words.doc[first]
            spots = np.stack([words.starts[first], words.ends[last]], axis=1) - words.offsets[owner][:, None]
            bounds = 2 * np.searchsorted(owner, np.arange(batch.num_rows + 1))
            done = {"runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(spots.ravel(), pa.int32())),
                    "items": pa.array([sorted(set(i)) for i in items], pa.list_(pa.string())),
                    "n_words": pa.array(np.diff(words.rows), pa.int64()),
                    "n_hit": pa.array(np.bincount(words.doc[hit], minlength=batch.num_rows), pa.int64())}
            yield pa.RecordBatch.from_pydict({f.name: done.get(f.name, batch[f.name]) for f in batch.schema if keep_text or f.name != "text"})

    return rows.mapInArrow(scan, StructType([f for f in rows.schema if keep_text or f.name != "text"]))


def _scanned(docs: DataFrame, benchmark: DataFrame, row: Column, keep_text: bool, max_bytes: int) -> DataFrame:
    """row, text, runs, items, n_words and n_hit for each row of `docs`."""
    windows = saved(benchmark_windows(benchmark))
    size = windows.agg(F.sum(F.length("window") + F.coalesce(F.length("item"), F.lit(0)) + 32)).first()[0] or 0
    parts = int(size // max_bytes) + 1
    rows = docs.select(row.alias("row"), "text", F.array().cast("array<int>").alias("runs"), F.array().cast("array<string>").alias("items"),
                       F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part)
        rows = _scan(rows, WindowSet.of(own.toArrow()), keep_text or part < parts - 1)
    return rows


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_bytes: int = MAX_SET_BYTES) -> DataFrame:
    """Look for the items of `benchmark` (item_id, text) in every row of `docs` (doc_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurring window), items (ids of the items
    with such a window, as ascending strings) and runs (where hit words lie: begin and end of
    each run in turn, in bytes of the UTF-8 text). Null and empty texts have no words. Repeated
    rows are judged alike. Items with equal ids are one; an item without an id marks words but is
    not listed. An empty benchmark hits nothing.
    """
    return _scanned(docs, benchmark, F.col("doc_id"), False, max_bytes).select(
        F.col("row").alias("doc_id"), "n_words", "n_hit", "items", "runs")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, whole: bool = False,
                         max_bytes: int = MAX_SET_BYTES) -> DataFrame:
    """`docs` without benchmark passages: the hit words are cut out of `text`, or with `whole` the
    documents that hold any go. All columns of `docs` stay as they are, whatever their names."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for k, run in enumerate(batch["runs"].to_pylist()):
                if run:
                    data = texts[k].encode()
                    texts[k] = b"".join(data[a:b] for a, b in zip([0, *run[1::2]], [*run[::2], len(data)])).decode()
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.lit(0).alias("text"))
    rows = _scanned(docs, benchmark, row, True, max_bytes)
    if whole:
        rows = rows.where("n_hit = 0")
    else:
        rows = rows.select("row", "text", "runs").mapInArrow(cut, StructType([rows.schema["row"], rows.schema["text"]]))
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Look for the items of `benchmark` in all `documents`."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
