"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

The patterns find emails, IP addresses, card numbers and phone numbers. The random field reads
what stands between them: it scores whole spans of blank-separated tokens by their features and
chooses spans and types together, with spans of at most `MAX_TOKENS` tokens. It learns from
the patterns' own finds, each time with some clues hidden, and so also finds spans that miss
one of them, such as a phone number without its plus sign.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 6
MAX_TRAINING_TEXTS = 500
EPOCHS, RATE, HIDDEN, MARGIN = 6, 0.2, 0.15, 3.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE, _BLANK = re.compile(r"[0-9@]"), re.compile(r"\s")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _is_address(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every pattern match, by kind as in `KINDS`, then start."""
    out = list(_emails(text)) if "@" in text else []
    out += [("ip", *m.span()) for m in _IP.finditer(text) if _is_address(m[0])]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text)
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def token_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens with a digit or an at sign, as (start, end) without the
    punctuation around them."""
    run: list[tuple[int, int]] = []
    place, last = 0, -2
    while clue := _CLUE.search(text, place):
        start = clue.start()
        while start > place and not text[start - 1].isspace():
            start -= 1
        blank = _BLANK.search(text, clue.end())
        end = blank.start() if blank else len(text)
        if run and start != last + 1:
            yield run
            run = []
        last = place = end
        low, high = start, end
        while low < clue.start() and not text[low].isalnum() and text[low] not in "+(":
            low += 1
        while high > clue.end() and not text[high - 1].isalnum():
            high -= 1
        run.append((low, high))
    if run:
        yield run


def span_features(text: str, tokens: int) -> np.ndarray:
    """What the field knows about a whole span."""
    digits = "".join(c for c in text if c in "0123456789")
    n, letters = len(digits), any(c.isalpha() for c in text)
    return np.array([
        1, "@" in text, bool(_DOMAIN.search(text)), letters, text[0] == "+", "(" in text and ")" in text,
        text.count(".") == 3 and not letters, not letters and text.count(".") == 3 and n and len(text.split(".")) == 4
        and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in text.split(".")),
        n < 7, 7 <= n <= 15, 16 <= n <= 19, n > 19, 16 <= n <= 19 and passes_luhn(digits),
        any(c in "#=/:_%*$&|<>\"'" for c in text), tokens > 1, tokens > 3], float)


def _segments(text: str, run: list[tuple[int, int]]) -> Iterator[tuple[int, int, np.ndarray]]:
    for i in range(len(run)):
        for j in range(i + 1, min(i + MAX_TOKENS, len(run)) + 1):
            if run[j - 1][1] - run[i][0] <= 100:
                yield i, j, span_features(text[run[i][0]:run[j - 1][1]], j - i)


def learn(texts: list[str]) -> np.ndarray:
    """Weights (kind by feature) that maximise the likelihood of the patterns' spans."""
    random = np.random.default_rng(0)
    cases = []
    for text in texts:
        known = {(start, end): KINDS.index(kind) for kind, start, end in pattern_spans(text)}
        for run in token_runs(text):
            if len(run) <= 40:
                parts = list(_segments(text, run))
                gold = {k: known[span] for k, (i, j, _) in enumerate(parts) if (span := (run[i][0], run[j - 1][1])) in known}
                cases.append((len(run), parts, np.array([f for *_, f in parts]).reshape(len(parts), -1), gold))
    weights = np.zeros((len(KINDS), len(span_features("0", 1))))
    squares = np.full_like(weights, 1e-3)
    for _ in range(EPOCHS):
        for size, parts, features, gold in cases:
            shown = features * (random.random(features.shape[1]) >= HIDDEN)
            change = -_expected(size, parts, np.exp(np.clip(shown @ weights.T, -10, 10))).T @ shown
            for k, kind in gold.items():
                change[kind] += shown[k]
            change -= 1e-3 * weights
            squares += change ** 2
            weights += RATE * change / np.sqrt(squares)
    return weights


def _expected(size: int, parts: list, factor: np.ndarray) -> np.ndarray:
    """Probability of each (segment, kind) by the forward and backward sums; a token outside
    all spans has factor 1."""
    total = factor.sum(axis=1).tolist()
    ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
    k = 0                                   # segments come ordered by their start
    for place in range(size):
        ahead[place + 1] += ahead[place]
        while k < len(parts) and parts[k][0] == place:
            ahead[parts[k][1]] += ahead[place] * total[k]
            k += 1
    for place in reversed(range(size)):
        behind[place] += behind[place + 1]
        while k and parts[k - 1][0] == place:
            k -= 1
            behind[place] += behind[parts[k][1]] * total[k]
    return np.array([ahead[i] * behind[j] / ahead[size] for i, j, _ in parts])[:, None] * factor if parts else factor


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The best choice of spans and types for each run of tokens."""
    out = []
    for run in token_runs(text):
        best: list[tuple[float, tuple | None]] = [(0.0, None)] + [(-np.inf, None)] * len(run)
        by_start: dict[int, list] = {}
        for i, j, features in _segments(text, run):
            gains = weights @ features - MARGIN
            by_start.setdefault(i, []).append((j, int(gains.argmax()), float(gains.max())))
        for i in range(len(run)):
            for j, kind, gain in [(i + 1, -1, 0.0), *by_start.get(i, [])]:
                if best[i][0] + gain > best[j][0]:
                    best[j] = best[i][0] + gain, (i, kind)
        at = len(run)
        while at:
            i, kind = best[at][1]
            if kind >= 0:
                out.append((KINDS[kind], run[i][0], run[at - 1][1]))
            at = i
    return out


def learned_weights(docs: DataFrame) -> np.ndarray:
    """Weights learned from at most `MAX_TRAINING_TEXTS` texts with a digit or an at sign,
    chosen by a hash."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [text for batch in batches for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"weights": pa.array([learn(texts).tobytes()], pa.binary())})

    turn = F.xxhash64("text")
    usable = docs.where(F.col("text").rlike("[0-9@]")).select(turn.alias("turn"), "text")
    last = usable.select("turn").orderBy("turn").limit(MAX_TRAINING_TEXTS).agg(F.max("turn")).first()[0]
    model = (usable.where(F.col("turn") <= F.lit(last)).dropDuplicates(["turn"]).repartition(1)
             .sortWithinPartitions("turn").select("text").mapInArrow(fit, "weights binary").first())
    return np.frombuffer(model[0] if model else learn([]).tobytes()).reshape(len(KINDS), -1)


def span_finder(weights: np.ndarray) -> Callable[[str], tuple]:
    """A function of a text that gives the number of pattern spans of each kind, the hash of
    their list, and the list of all spans."""
    def listed(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def find(text: str) -> tuple:
        base = pattern_spans(text)
        taken = sorted((start, end) for _, start, end in base)
        added = [s for s in field_spans(text, weights) if not _overlaps(s, taken)]
        everything = sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))
        return (*(sum(s[0] == kind for s in base) for kind in KINDS),
                hashlib.sha256(listed(base).encode()).hexdigest(), listed(everything))

    return find


def _overlaps(span: Span, taken: list[tuple[int, int]]) -> bool:
    at = bisect_left(taken, (span[2], 0))
    return any(end > span[1] for _, end in taken[max(0, at - len(KINDS)):at])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text of `docs` (doc_id, text).

    Returns doc_id, n_email, n_ip, n_card, n_phone (pattern matches), base_sha256 (of the
    pattern spans) and spans: kind:start:end of all spans, comma-joined, by kind and start, in
    code points with the end exclusive. Pattern spans always stay; the field adds only spans
    that overlap none of them. Null and empty texts have no spans; repeated rows each get one.
    """
    find = span_finder(learned_weights(docs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(text.as_py() or "") for text in batch["text"]]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 6, kinds)]],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str, spans: str) -> str:
    """`text` with each of the listed spans replaced by its kind in angle brackets."""
    out, place = [], 0
    for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x)):
        if start >= place:
            out += [text[place:start], f"<{kind}>"]
        place = max(place, end)
    return "".join(out) + text[place:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with all personal data in `text` masked; the other columns and null texts stay."""
    find = span_finder(learned_weights(docs))

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda text: masked(text, find(text)[-1]), na_action="ignore")

    return docs.withColumn("text", mask("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all `documents`."""
    return find_personal_data(read_table(spark, folder, "documents"))
