"""Which tokens of one tokenizer correspond to which tokens of another.

Both tokenizers cut the same bytes. Wherever a token of A and a token of B end together, a group
ends; most groups are one token of each. While they are, the end offsets of A and B are equal at
a constant index shift, so a run of such groups is skipped by comparing ever longer stretches of
the two end arrays. Where the ends part, the tokens are walked one by one up to the next common
end, which sets the new shift.

The last tokens of a group are linked. How often the same two ids are linked in the whole corpus
tells which id of A best stands for an id of B.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table
from sweepkit.llm.quality import slices
from sweepkit.llm.tokens import UnitTokenizer
from sweepkit.operators.sizing import materialize, measured_side

_BATCH_ROWS = 500               # rows of token ids that go to a task at a time
_SHORT = 16                     # groups that are compared one by one before a run is probed
_SECOND = 1 << 24
_ARRAYS = ("a_ids", "b_ids", "a_counts", "b_counts")


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write a byte as the character of the same number where that is
    printable, and the other bytes in order as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BothTokenizers(UnitTokenizer):
    """Ids of a byte-level `tokenizers` file, and `_SECOND` plus the ids of a SentencePiece file,
    for texts that begin with a blank. Each unit is looked up once for both."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__(byte_tokenizer)
        self.a, self.b = self.library, SentencePieceProcessor(model_file=piece_model)
        self.library = self
        byte_of = _byte_of()
        self.a_bytes = [bytes(map(byte_of.__getitem__, self.a.id_to_token(k))) for k in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(pieces)]
        if any(re.search(r"[^▁\s][▁\s]|\n.|[A-Za-z][.,:;!?#*$%&()-]", piece) for piece in pieces if "\r" not in piece):
            raise ValueError(f"pieces of {piece_model} reach over the borders of units")

    def encode_batch_fast(self, units: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        """SentencePiece puts a blank before each unit; a line break takes it, and both ids go."""
        return [SimpleNamespace(ids=a.ids + [_SECOND + k for k in b[2:]]) for a, b in zip(
            self.a.encode_batch_fast(units, add_special_tokens=False), self.b.encode(["\n" + unit for unit in units], num_threads=1))]

    def encode_both(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both for each text. Some pieces join a carriage return to what is before it,
        so texts with that character are encoded whole."""
        whole = pa.compute.match_substring(texts, "\r").to_pylist()
        for text, is_whole, ids in zip(texts, whole, self.encode(texts)):
            second = ids >= _SECOND
            yield ids[~second], np.array(self.b.encode(text.as_py()[1:]), np.uint32) if is_whole else ids[second] - _SECOND


@lru_cache(maxsize=1)
def _both_tokenizers(byte_tokenizer: str, piece_model: str) -> BothTokenizers:
    return BothTokenizers(byte_tokenizer, piece_model)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens in `a` and in `b` that end each group. Both are ascending 64-bit end
    offsets with the same last value."""
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    x, y, ends, others = a.tobytes(), b.tobytes(), a.tolist() + [-1], b.tolist() + [-2]      # never equal at the end
    i, shift, runs = 0, 0, []
    while i < len(a):
        first, short = i, i + _SHORT
        while ends[i] == others[i + shift] and i < short:
            i += 1
        step = _SHORT if i == short else 0
        while step:
            step = min(step, len(a) - i, len(b) - i - shift)
            if x[8 * i:8 * (i + step)] == y[8 * (i + shift):8 * (i + shift + step)]:
                i, step = i + step, 2 * step
            else:
                step //= 2
        if i > first:
            runs += (first, first + shift, i - first)
        if i < len(a):
            j = i + shift
            end, other = ends[i], others[j]
            while end != other:
                if end < other:
                    i += 1
                    end = ends[i]
                else:
                    j += 1
                    other = others[j]
            runs += (i, j, 1)
            i, shift = i + 1, j - i
    i, j, length = np.array(runs).reshape(-1, 3).T
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(i, length) + within, np.repeat(j, length) + within


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, digests: bool = False) -> DataFrame:
    """Align the tokens of every text of `docs` (doc_id, text) under a byte-level `tokenizers`
    file (A) and a SentencePiece file (B), which puts a blank before the text; A gets it as well.

    Returns doc_id, a_ids, b_ids, and a_counts and b_counts: the tokens of A and of B in each
    group, in order. Null and empty texts have no tokens; nor have texts that B does not give
    back byte for byte, such as those with the character that it writes for a blank. Strings of
    special tokens are plain text. Repeated rows each get their row.

    With `digests` the result is that of `with_digests`. The arrays, several times as large as the
    texts, then never leave the process that made them.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _both_tokenizers(byte_tokenizer, piece_model)
        a_sizes, b_sizes = (np.array([*map(len, table)]) for table in (both.a_bytes, both.b_bytes))
        for batch in slices(batches):
            texts = pa.compute.binary_join_element_wise("", batch["text"].fill_null(""), " ")
            found = {name: [] for name in _ARRAYS}
            for text, (a_ids, b_ids) in zip(texts, both.encode_both(texts)):
                raw = text.as_py().encode()
                a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
                if len(raw) == 1 or a_ends[-1] != len(raw) or b"".join(map(both.b_bytes.__getitem__, b_ids.tolist())) != raw:
                    a_ids, b_ids, a_ends, b_ends = a_ids[:0], b_ids[:0], a_ends[:0], b_ends[:0]
                a_last, b_last = common_ends(a_ends, b_ends)
                for name, values in zip(_ARRAYS, (a_ids, b_ids, np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1))):
                    found[name].append(values.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(_lists, found.values())], ["doc_id", *_ARRAYS])

    if digests:
        return docs.select("doc_id", "text").mapInArrow(lambda batches: _digest(align(batches)), _DIGESTS)
    return docs.select("doc_id", "text").mapInArrow(align, "doc_id long, " + ", ".join(f"{name} array<int>" for name in _ARRAYS))


def _lists(values: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values) if values else np.empty(0, np.int32)))


@lru_cache(maxsize=4)
def _written(bits: int) -> np.ndarray:
    """For each number of so many bits: the id above its last two bits in decimal, and what they
    say follows it, as bytes of a row that ends in zeros."""
    rows = np.array([b"%d%c" % (code >> 2, b",|;;"[code & 3]) for code in range(1 << bits)])
    return rows.view(np.uint8).reshape(len(rows), -1)


_DIGESTS = "doc_id long, n_a long, n_b long, n_groups long, links array<long>, groups_sha256 string"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums, links = [], []
        for row in zip(*(batch[name] for name in _ARRAYS)):
            a_ids, b_ids, a_counts, b_counts = (x.values.to_numpy().astype(np.int64) for x in row)
            a_last, b_last = np.cumsum(a_counts) - 1, np.cumsum(b_counts) - 1
            links.append((a_ids[a_last] << 32) + b_ids[b_last])
            a_codes, b_codes = a_ids << 2, b_ids << 2
            a_codes[a_last] += 1
            b_codes[b_last] += 2
            codes = np.empty(len(a_ids) + len(b_ids), np.int64)
            codes[np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_counts, a_counts)] = a_codes
            codes[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_counts)] = b_codes
            text = _written(int(codes.max(initial=1)).bit_length())[codes]
            sums.append(hashlib.sha256(text[text > 0][:-1].tobytes()).hexdigest() if len(codes) else "")
        numbers = [pa.compute.list_value_length(batch[name]).cast(pa.int64()) for name in _ARRAYS[:3]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *numbers, _lists(links).cast(pa.list_(pa.int64())), pa.array(sums, pa.string())],
                                         ["doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256"])


def with_digests(aligned: DataFrame) -> DataFrame:
    """Put in the place of the arrays of `align_documents`: n_a, n_b and n_groups, their numbers;
    links, the last ids of each group as a * 2^32 + b; and groups_sha256, of the ids of all groups
    written as in 'a1,a2|b1;a3|b2,b3', or '' where there are none."""
    return aligned.mapInArrow(_digest, _DIGESTS)


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids stands in `links` (array<long>) of all rows: pair, n, and best,
    which is 1 where no other id of A is linked more often with the pair's id of B."""
    counts = materialize(links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, b == most.b).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def rate_links(rows: DataFrame) -> DataFrame:
    """Add to each of `rows` (links, and others) count_sum, the corpus-wide counts of its links
    summed up, and n_best, how many of its links are the most frequent ones of their id of B.

    The counts are sent to the links only if they are measured small; otherwise the links go to
    the counts. Either way a task sends on one sum for each row."""
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    counts = measured_side(link_counts(rows), row_bytes=F.lit(64))
    sums = (rows.select("row", F.explode("links").alias("pair")).join(counts, "pair").groupBy("row")
            .agg(F.sum("n").alias("count_sum"), F.sum("best").alias("n_best")))
    return (rows.drop("links").join(sums, "row", "left").drop("row")
            .fillna(0, ["count_sum", "n_best"]))


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of all `documents` between a byte-level and a SentencePiece vocabulary."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                              os.path.join(files, "piece_bpe_32k.model"), digests=True)
    name, before = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set(name, str(_BATCH_ROWS))          # a row of ids is several times as wide as its text
    try:
        rated = rate_links(aligned)
    finally:
        spark.conf.set(name, before)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
