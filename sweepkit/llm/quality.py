"""Quality rules by distance from a language's usual characters and words.

A language reference is two distributions counted over all its documents: character classes,
and common words (each at least one in `COMMON` of the language's words, so at most `COMMON`
words, and one more entry for all others). A document far from its reference by the
Jensen-Shannon distance is not natural text of that language. Short texts have no stable
distribution, so each comparison asks for a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table
from sweepkit.llm.words import hash_ranges, lower_ascii, mix, text_bytes, word_bounds

COMMON = 1000
MIN_CHARS, MIN_WORDS = 400, 100
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.45

CLASSES = ("lower", "upper", "digit", "blank", "punctuation", "symbol", "other")
_CLASS_OF = np.full(256, 6, np.uint8)
_CLASS_OF[128:192] = 7                       # later bytes of a character: not counted
for _number, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  b"0123456789", b" \t\n\x0b\x0c\r", b".,;:!?'\"()-", b"#*$%&|<>@^~=+\\/_`{}[]")):
    _CLASS_OF[list(_chars)] = _number
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


_SLICE_BYTES = 1 << 22


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `_SLICE_BYTES` of text, since counting takes several
    times the memory of the text."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        number = np.cumsum(lengths, dtype=np.int64) // _SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


class Batch:
    """Words, lines and characters of the texts of one Arrow batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.ends, self.rows = word_bounds(self.data, self.offsets)
        self.words = hash_ranges(lower_ascii(self.data), self.starts, self.ends)

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[self.offsets])

    def classes(self) -> np.ndarray:
        kind = _CLASS_OF[self.data]
        return np.stack([self.per_row(kind == k) for k in range(len(CLASSES))], axis=1)


def base_counts(batch: Batch) -> dict[str, np.ndarray]:
    """The plain counts of each text: words, their characters, symbols, repeated lines and
    words in repeated five-word windows."""
    data, rows = batch.data, batch.rows
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, batch.starts, 1)
    np.add.at(inside, batch.ends, -1)
    in_word = np.cumsum(inside[:-1]).astype(bool)
    exact = hash_ranges(data, batch.starts, batch.ends)
    doc = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    repeated = np.zeros(len(exact) + 1, np.int64)
    if len(exact) >= 5:
        windows = np.zeros(len(exact) - 4, np.uint64)
        for k in range(5):
            windows = mix(windows * np.uint64(0x9E3779B97F4A7C15) + exact[k:k + len(windows)])
        at = np.flatnonzero(doc[:-4] == doc[4:])
        keys = mix(windows[at] + doc[at].astype(np.uint64) * np.uint64(0xC4CEB9FE1A85EC53))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = at[count[which] > 1]
        np.add.at(repeated, again, 1)
        np.add.at(repeated, again + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    return {"n_words": np.diff(rows), "word_chars": batch.per_row(in_word & ((data & 0xC0) != 0x80)),
            "n_symbols": batch.per_row(_SYMBOL[data]), "n_dup_lines": _repeated_lines(batch),
            "n_repeat_words": np.diff(covered[rows])}


def _repeated_lines(batch: Batch) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    if not len(batch.data):
        return np.zeros(len(batch.offsets) - 1, np.int64)
    breaks = np.flatnonzero(batch.data == 10)
    begins = np.unique(np.concatenate([batch.offsets[:-1], breaks + 1]))
    begins = begins[begins < len(batch.data)]
    text_of = np.searchsorted(batch.offsets, begins, "right") - 1
    ends = np.minimum(np.append(begins[1:], len(batch.data)), batch.offsets[text_of + 1])
    ends = ends - ((batch.data[ends - 1] == 10) & (ends > begins))
    has_word = np.searchsorted(batch.starts, ends) > np.searchsorted(batch.starts, begins)
    begins, ends, text_of = begins[has_word], ends[has_word], text_of[has_word]
    keys = mix(hash_ranges(batch.data, begins, ends) + text_of.astype(np.uint64) * np.uint64(0xC4CEB9FE1A85EC53))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(text_of[again], minlength=len(batch.offsets) - 1)


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: shares of the character classes, hashes of its common words, and
    their shares with the rest of the words last. Counted over all documents with a language."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part = Batch(batch["text"])
            lang = batch["lang"].dictionary_encode()
            names, code = lang.dictionary.to_pylist(), lang.indices.fill_null(-1).to_numpy()
            classes, of_word = part.classes(), np.repeat(code, np.diff(part.rows))
            for k, name in enumerate(names):
                words, n = np.unique(part.words[of_word == k], return_counts=True)
                keys = np.concatenate([np.arange(len(CLASSES)), words.view(np.int64)])
                n = np.concatenate([classes[code == k].sum(axis=0), n])
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(keys)), "is_word": np.arange(len(keys)) >= len(CLASSES),
                    "key": keys, "n": n.astype(np.int64)})

    tallies = (docs.where("lang IS NOT NULL").select("lang", "text")
               .mapInArrow(counts, "lang string, is_word boolean, key long, n long")
               .groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n")))
    totals = tallies.groupBy("lang", "is_word").agg(F.sum("n").alias("total"))
    common = (tallies.join(F.broadcast(totals), ["lang", "is_word"])
              .where(~F.col("is_word") | (F.col("n") * COMMON >= F.col("total")))).toPandas()
    out = {}
    for lang, rows in common.groupby("lang"):
        chars = np.zeros(len(CLASSES))
        kinds, words = rows[~rows.is_word], rows[rows.is_word].sort_values("key")
        chars[kinds.key] = kinds.n
        shares = (words.n / words.total).to_numpy(float)
        out[lang] = (chars / max(chars.sum(), 1), words.key.to_numpy(np.int64), np.append(shares, max(0, 1 - shares.sum())))
    return out


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of `p` from `q`."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def distances(batch: Batch, langs: list[str | None], references: dict) -> tuple[np.ndarray, np.ndarray]:
    """Class and word distance of each text from its language, or from the nearest language
    where its own is unknown; 0 where the text is too short to compare."""
    classes = batch.classes()
    chars, words = np.zeros(len(langs)), np.zeros(len(langs))
    for k, lang in enumerate(langs):
        near = [references[lang]] if lang in references else list(references.values())
        own = batch.words[batch.rows[k]:batch.rows[k + 1]].view(np.int64)
        n = classes[k].sum()
        if near and n >= MIN_CHARS:
            chars[k] = min(float(js_distance(classes[k] / n, r[0])) for r in near)
        if near and len(own) >= MIN_WORDS:
            words[k] = min(_word_distance(own, r) for r in near)
    return chars, words


def _word_distance(own: np.ndarray, reference: tuple) -> float:
    _, common, shares = reference
    at = np.searchsorted(common, own)
    known = np.take(common, at, mode="clip") == own if len(common) else np.zeros(len(own), bool)
    counts = np.bincount(np.where(known, at, len(common)), minlength=len(common) + 1)
    return float(js_distance(counts / len(own), shares))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of `docs` (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (too short, or too many words in repeated windows), kept, class_distance and
    word_distance. Null and empty texts have no words and fail; repeated rows are judged alike.
    """
    references = language_references(docs)
    longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part = Batch(batch["text"])
            n = base_counts(part)
            chars, words = distances(part, batch["lang"].to_pylist(), references)
            failed = (n["n_words"] < 10) | (100 * n["n_repeat_words"] > 20 * n["n_words"])
            far = (chars > MAX_CLASS_DISTANCE) | (words > MAX_WORD_DISTANCE)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"]} | {k: n[k].astype(np.int64) for k in longs}
                | {"base_failed": failed, "kept": ~failed & ~far, "class_distance": chars, "word_distance": words})

    return docs.select("doc_id", "text", "lang").mapInArrow(
        judge, f"doc_id long, {', '.join(f'{k} long' for k in longs)}, "
               "base_failed boolean, kept boolean, class_distance double, word_distance double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of all `documents`."""
    return judge_quality(read_table(spark, folder, "documents"))
