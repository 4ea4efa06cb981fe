"""Toxicity scores from logistic regression on hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: every coordinate has its own learning rate, and the
L1 penalty keeps all weights at zero that the examples don't support, so what is left is
small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table
from sweepkit.llm.quality import slices
from sweepkit.llm.words import hash_ranges, mix, text_bytes, word_bounds

BITS = 20
MAX_EXAMPLES = 12_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 1.0
THRESHOLD = 0.3

# Letters are lower-cased; ASCII characters that are neither letters nor digits part words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]


def feature_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the distinct hashed features: words, pairs of neighbours, and pairs with
    one word between them."""
    data, offsets = text_bytes(texts)
    data = _PLAIN[data]
    starts, ends, rows = word_bounds(data, offsets)
    words = hash_ranges(data, starts, ends)
    mask, step = np.uint64((1 << BITS) - 1), np.uint64(0x9E3779B97F4A7C15)
    for first, last in zip(rows, rows[1:]):
        own = words[first:last]
        pairs = [mix(own[:-gap] * step + own[gap:] + np.uint64(gap)) for gap in (1, 2) if len(own) > gap]
        yield np.unique(np.concatenate([own, *pairs]) & mask).astype(np.int32)


def fit_ftrl(rows: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Weights that aren't zero, as (indexes, values); the last index is the intercept."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        short = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0, short / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    rows = [np.append(row, size) for row in rows]
    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            w = weights(row)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[row] + error * error) - np.sqrt(n[row])) / ALPHA
            z[row] += error - rate * w
            n[row] += error * error
    w = weights(slice(None))
    at = np.flatnonzero(w)
    return at.astype(np.int32), w[at]


def train(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on (doc_id, text, toxic) rows; at most `max_examples` of them, chosen by a
    hash of doc_id, are used. Rows without a label are left out. Without any example the model
    has no weights."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["turn"], batch["toxic"], pa.array([r.tobytes() for r in feature_rows(batch["text"])], pa.binary())],
                ["turn", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [np.frombuffer(x.as_py(), np.int32) for x in batch["features"]]
            labels += batch["toxic"].to_pylist()
        at, w = fit_ftrl(rows, labels)
        yield pa.RecordBatch.from_pydict({"at": at, "weight": w})

    turn = F.xxhash64("doc_id")
    labelled = examples.where("toxic IS NOT NULL").withColumn("turn", turn)
    chosen = labelled.select("turn").orderBy("turn").limit(max_examples).agg(F.max("turn")).first()[0]
    if chosen is None:
        return np.empty(0, np.int32), np.empty(0)
    sample = (labelled.where(F.col("turn") <= chosen).select("turn", F.col("toxic").cast("int").alias("toxic"), "text")
              .mapInArrow(features, "turn long, toxic int, features binary"))
    model = (sample.repartition(1).sortWithinPartitions("turn", "features")
             .mapInArrow(fit, "at int, weight double").toPandas())
    return model["at"].to_numpy(np.int32), model["weight"].to_numpy(float)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add `score`, the probability that the text is toxic, to every row of `docs`; a column of
    that name is replaced. Null and empty texts get the score of a text without known words. A
    model without weights has learnt nothing, and its scores are 0."""
    at, values = model
    if not len(at):
        return docs.withColumn("score", F.lit(0.0))

    @F.arrow_udf("double")
    def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros((1 << BITS) + 1)
        dense[at] = values
        for texts in columns:
            sums = [dense[row].sum() + dense[-1] for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])])
                    for row in feature_rows(part["text"])]
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))), pa.float64())

    return docs.withColumn("score", toxicity("text"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by doc_id, whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents that a model may learn from; of several labels the highest counts."""
    known = (labels.where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all `documents`; the model learns from `labels` outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = train(examples(docs, read_table(spark, folder, "labels")))
    return score(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
