"""Token ids on disk as compressed byte planes, in document order.

File format: a Parquet dataset whose every row is a record of whole documents.

    part      number of the record's file range; ranges ascend with doc_id
    first     ids that stand before the record in its range
    doc_ids   the record's documents, ascending
    lengths   number of ids of each of them
    index     compressed size of each plane, four planes for each block of BLOCK ids
    planes    the planes one after another

A block's little-endian 32-bit ids are transposed into four planes (all first bytes, all
second bytes, ...), each compressed with zstandard. The high planes are almost constant and
shrink to a few bytes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table
from sweepkit.llm.tokens import unit_tokenizer
from sweepkit.sources.snapshots import shared_root

BLOCK = 1 << 16
_RECORD = "part int, first long, doc_ids array<long>, lengths array<long>, index array<int>, planes binary"


def pack_ids(ids: np.ndarray, level: int = 3) -> tuple[list[int], bytes]:
    """The compressed size of every plane, and the planes themselves."""
    squeeze = zstandard.ZstdCompressor(level=level).compress
    planes = [squeeze(plane.tobytes())
              for at in range(0, len(ids), BLOCK)
              for plane in ids[at:at + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack_ids(index: list[int], planes: bytes) -> np.ndarray:
    """The ids that `pack_ids` packed."""
    expand = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum([0, *index])
    raw = [np.frombuffer(expand(planes[a:b]), np.uint8) for a, b in zip(ends, ends[1:])]
    blocks = [np.ascontiguousarray(np.stack(raw[k:k + 4]).T).view("<u4").ravel()
              for k in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of `docs` (doc_id, text), append `end_id`, and write the ids to the
    new folder `path` in ascending doc_id order.

    A null text holds only the end id; null doc_ids come first; repeated doc_ids all stay.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = unit_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)

        def record() -> pa.RecordBatch:
            index, planes = pack_ids(np.concatenate(parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([names], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([index], pa.list_(pa.int32())), pa.array([planes], pa.binary())],
                ["part", "first", "doc_ids", "lengths", "index", "planes"])

        for batch in batches:
            names: list[int | None] = []
            lengths: list[int] = []
            parts: list[np.ndarray] = []
            for name, ids in zip(batch["doc_id"].to_pylist(),
                                 encoder.encode(batch["text"])):
                names.append(name)
                lengths.append(len(ids) + 1)
                parts += [ids, end]
                if sum(lengths) >= 4 * BLOCK:
                    yield record()
                    first += sum(lengths)
                    names, lengths, parts = [], [], []
            if names:
                yield record()
                first += sum(lengths)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(records, _RECORD).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of its little-endian 32-bit ids)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["index"], row["planes"])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "place": pa.array(begins + row["first"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64())})

    records = spark.read.schema(_RECORD).parquet(path)
    # One row per file range: their number is a setting of the job, not the size of the data.
    sizes = records.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (records.mapInArrow(documents, "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
            .join(before, "part")
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_digest(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all `documents` as token files, read them back, and list what they hold."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{shared_root(spark)}/token-files-{os.urandom(8).hex()}"
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return read_token_files(spark, path)
