"""Best-fit packing of token sequences in bulk.

Documents are packed longest first, each into the open sequence whose gap it fits best.
Documents of one length are interchangeable, and so are gaps of one size, so a sweep matches
whole classes: the documents of a length, in rank order, go to the sequences with the
smallest gap that takes them; what is left goes to the next gap size, and the changed gaps
take part in the next sweep. There are at most `capacity` lengths and gap sizes however many
documents there are, so the sweeps work on a table of bounded size, and every document finds
its place from its length and its rank, without being moved.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table, saved
from sweepkit.llm.tokens import unit_tokenizer

_PIECES = "doc_id long, piece int, start long, length long, ids array<int>, part int, nth long"
_BATCH_IDS = 1 << 20


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The token sequence of each document, cut only where it is longer than `capacity`.

    `part` and `nth` number the pieces of one length within the task that made them.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = unit_tokenizer(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.uint32)

        def made(rows: list[tuple], cuts: list[np.ndarray]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            doc, piece, start, length, part, nth = (pa.array(c, k) for c, k in zip(zip(*rows), kinds))
            bounds = np.cumsum([0, *map(len, cuts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(cuts).astype(np.int32)))
            return pa.RecordBatch.from_arrays([doc, piece, start, length, ids, part, nth],
                                              ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

        for batch in batches:
            rows, cuts, held = [], [], 0
            for doc, ids in zip(batch["doc_id"].to_pylist(),
                                encoder.encode(batch["text"])):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    cut = ids[start:start + capacity]
                    rows.append((doc, piece, start, len(cut), part, int(seen[len(cut)])))
                    cuts.append(cut)
                    seen[len(cut)] += 1
                    held += len(cut)
                    if held >= _BATCH_IDS:
                        yield made(rows, cuts)
                        rows, cuts, held = [], [], 0
            if rows:
                yield made(rows, cuts)

    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def match_gaps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit sweeps over classes of equal length, longest first.

    `counts` maps a length to its number of documents. Each result row (length, rank,
    sequence, offset, each) places the documents of that length from that rank on: `each` of
    them in one sequence from `offset` on, then as many in the next sequence, and so on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}     # gap size -> runs (first sequence, how many)
    sizes: list[int] = []                           # gap sizes in use, ascending
    opened, places = 0, []

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = gap // length
            placed = min(left, each * number)
            full, rest = divmod(placed, each)
            places.append((length, rank, first, capacity - gap, each))
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + placed, left - placed
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `length` (1 to `capacity`), `part` and `nth`.

    Only the count of each length reaches the driver: at most `capacity` numbers.
    """
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    # A row for each task that made pieces: small enough to send around, so that no ids are shuffled.
    by_part = by_part.select("part", F.struct("length", before.alias("before")).alias("entry")).groupBy("part").agg(
        F.map_from_entries(F.collect_list("entry")).alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = match_gaps(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 1 << 48
        keys = plan[:, 0] * shift + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first_rank, first, offset, each = plan[np.searchsorted(keys, length * shift + rank, "right") - 1].T
            sequence, nth = np.divmod(rank - first_rank, each)
            yield (batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(first + sequence))
                   .append_column("offset", pa.array(offset + nth * length)))

    ranked = (pieces.join(F.broadcast(by_part), "part")
              .withColumn("rank", F.col("nth") + F.col("before")[F.col("length")]).drop("part", "nth", "before"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens, as few as best-fit finds.

    Each document is its token ids and `end_id`; a null or empty text is the end id alone.
    Repeated rows are packed as often as they occur. Returns one row per piece: doc_id, piece,
    start (ids of its document before it), length, ids, sequence_id and offset. The pieces of a
    sequence, in the order of their offsets, are its ids without a gap.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity, end_id))
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def with_checksums(packed: DataFrame) -> DataFrame:
    """`packed` with ids_crc32, of the little-endian 32-bit ids, in the place of ids."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            bounds, ids = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy().astype("<i4", copy=False)
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
            yield batch.set_column(at, "ids_crc32", sums)

    kinds = ", ".join("ids_crc32 long" if f.name == "ids" else f"`{f.name}` {f.dataType.simpleString()}" for f in packed.schema)
    return packed.mapInArrow(checksums, kinds)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all `documents` into training sequences of 2048 tokens; where each piece is, and a
    checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_checksums(pack_documents(read_table(spark, folder, "documents"), tokenizer))
