"""Keeping intermediate results and broadcasting only what is measured small.

An intermediate result that several later steps read, or whose size decides the join
strategy, is computed once. A report (`reporting`) holds it in the executors' caches, with
its lineage: a lost executor, or letting go of it early, only means computing it again, and
no files are left behind. Everything else writes it as a Parquet table under the session's
shared folder (spark.checkpoint.dir), which also keeps the plans of long passes short.

A side of a join is broadcast only after it has been kept and measured: within the
bounds it is broadcast, so the large side is probed where it lies and never shuffled;
beyond them the join falls back to a shuffle join, with AQE splitting skewed partitions.
All broadcasts of a job share one budget of bytes. It is small, since every broadcast is
built in the driver's memory, and again for each table and step whose plan has the join.
"""

from __future__ import annotations

import functools
import uuid
import weakref
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweepkit.sources.snapshots import shared_root

# Largest side broadcast to every executor, and the bytes of all sides of one job.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
# Bytes of a row in the hash table that a broadcast becomes: found by one id, or by several keys or texts.
_ROW_BYTES = 64
_KEYS_ROW_BYTES = 256


@dataclass
class _Job:
    writes: bool
    held: list[DataFrame] = field(default_factory=list)
    sent: int = 0


_job: ContextVar[_Job | None] = ContextVar("job", default=None)


def _release(held: list[DataFrame]) -> None:
    for df in held:
        if df.sparkSession.sparkContext._jsc is not None:
            df.unpersist()


def _scoped(job: Callable[..., DataFrame], writes: bool) -> Callable[..., DataFrame]:
    @functools.wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        own = _Job(writes)
        token = _job.set(own)
        try:
            out = job(*args, **kwargs)
        except BaseException:
            _release(own.held)
            raise
        finally:
            _job.reset(token)
        if own.held:
            weakref.finalize(out, _release, own.held).atexit = False
        return out
    return run


def reporting(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that writes nothing. What it holds is released when the DataFrame it returns is
    dropped; what is derived from that DataFrame stays valid, but may compute it again."""
    return _scoped(job, writes=False)


def writing(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that writes tables, its intermediate results among them."""
    return _scoped(job, writes=True)


def hold(df: DataFrame) -> DataFrame:
    """`df`, to be computed once: cached in a report, written at once elsewhere."""
    job = _job.get()
    if job is None or job.writes:
        return materialize(df)
    job.held.append(df.persist())
    return df


def hold_table(df: DataFrame) -> DataFrame:
    """`df`, as large as a table: written at once where the job writes tables anyway. A report
    computes it again, since its caches have no room for it."""
    job = _job.get()
    return materialize(df) if job is None or job.writes else df


def _new_path(df: DataFrame) -> str:
    return f"{shared_root(df.sparkSession)}/sweepkit-intermediate/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """`df` computed once, written to a new folder in the shared folder, read back."""
    path = _new_path(df)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_size(df: DataFrame, n_keys: int = 1) -> Column | None:
    """Bytes of a row that is found by `n_keys` keys: `_KEYS_ROW_BYTES`, and twice its texts, which
    lie in the key and in the row. None for rows found by one id, which take `_ROW_BYTES`."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    if not texts and n_keys == 1:
        return None
    return sum((2 * F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c in texts), F.lit(_KEYS_ROW_BYTES))


def by_hash(side: DataFrame, keys: list[str]) -> DataFrame:
    """`side` to be found by one 64-bit hash of `keys`: __hash, __rows (the rows that have it, nearly
    always one) and __bytes. A broadcast found by several keys or by a text takes a memory page of
    up to 64 MiB, however few its rows are; one found by a single number takes what it needs."""
    size = row_size(side, len(keys))
    return (side.groupBy(F.xxhash64(*keys).alias("__hash"))
            .agg(F.collect_list(F.struct(*side.columns)).alias("__rows"),
                 F.sum(F.lit(_ROW_BYTES) if size is None else size).alias("__bytes")))


def id_blocks(ids: DataFrame) -> DataFrame:
    """The set of whole numbers in the only column of `ids`, to be looked up with `in_blocks`: a row
    for each __block of 4,096 numbers, with 64 numbers to a word of __words. __mask says which of a
    block's 64 words are there, and __bytes how much memory the row takes. Ids that a table counts
    up lie close together, so this takes a fraction of one row for each."""
    number = F.col(f"`{ids.columns[0]}`").cast("bigint")
    # Dealt out by block first, both groupings need only this one shuffle.
    rows = ids.select(number.alias("__id"), F.shiftright(number, 12).alias("__block")).dropna().repartition("__block")
    words = (rows.groupBy("__block", F.shiftright("__id", 6).alias("__word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(__id & 63)))").alias("__bits")))
    return (words.groupBy("__block")
            .agg(F.expr("bit_or(shiftleft(1L, int(__word & 63)))").alias("__mask"),
                 F.array_sort(F.collect_list(F.struct("__word", "__bits")))["__bits"].alias("__words"),
                 (F.lit(2 * _ROW_BYTES) + 8 * F.count("*")).alias("__bytes")))


def in_blocks(number: Column) -> Column:
    """Whether `number` is in the set of `id_blocks`, whose row for its __block was joined (or none)."""
    word = F.shiftright(number, 6).bitwiseAND(F.lit(63)).cast("int")
    before = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), word))
    bits = F.get("__words", F.bit_count(F.col("__mask").bitwiseAND(before)))
    there = (F.getbit("__mask", word) == 1) & (F.getbit(bits, number.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return F.coalesce(there, F.lit(False))


def measure(df: DataFrame, row_bytes: Column | None = None,
            max_rows: int = BROADCAST_MAX_ROWS,
            max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """`df` held, and whether its measured size fits what the job may still broadcast.

    row_bytes -- each row's size in bytes; by default that of `row_size` for one key.
    """
    cp, job = hold(df), _job.get()
    row_bytes = row_size(df) if row_bytes is None else row_bytes
    if row_bytes is None:
        n = cp.count()
        nbytes = _ROW_BYTES * n
    else:
        n, nbytes = cp.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    small = n <= max_rows and nbytes + (job.sent if job else 0) <= max_bytes
    if small and job:
        job.sent += nbytes
    return cp, small


def measured_side(df: DataFrame, row_bytes: Column | None = None,
                  max_rows: int = BROADCAST_MAX_ROWS,
                  max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """`df` held, with a broadcast hint when its measured size is within the bounds. Beyond them
    the planner must not broadcast it either: it only knows the size of the compressed files.
    Each task then hashes its share of `df`, and the other side passes by without a sort."""
    cp, small = measure(df, row_bytes, max_rows, max_bytes)
    return F.broadcast(cp) if small else cp.hint("shuffle_hash")
