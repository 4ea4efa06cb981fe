"""Encoding texts with a SentencePiece vocabulary along the best path through its lattice.

The best path has the highest sum of piece weights (a Viterbi search over max and plus). A
giant document is cut into chunks that are searched on their own: a chunk yields a transfer
matrix, the best sum for each number of characters that a piece reaches into it from the left
and out of it to the right. Max-plus products of these matrices are associative; a scan over
them fixes the state at every boundary, and each chunk then traces back its own pieces.

Pieces never join a blank to the word before it, so the path can be cut there, and equal words
are searched once, the new ones of a batch together.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table, saved

CHUNK = 1 << 16
_CACHE_UNITS = 300_000
_BLANK, _LITERAL = "▁", "\ud800"      # pieces write a blank as U+2581; a literal one is set apart
_NEVER = -np.inf
_SHORT, _TOGETHER = 32, 1 << 15       # characters of a unit, and units, that are searched together
_BASE = np.uint64(0x9E3779B97F4A7C15)  # of the hash of a piece; any large odd number works
_DROPPED = 42                          # bits of a hash that the first look leaves out


class Lattice:
    """Pieces of the model file at `path`. The file ranks its pieces; by Zipf's law the
    logarithm of a piece's frequency falls with the logarithm of its rank."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.weight = {piece: -float(np.log(rank + 2)) for rank, piece in enumerate(self.ids)}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_weight = -float(np.log(len(plain) + 2))
        self.reach = max(map(len, self.ids))
        self.written = {i: piece.replace(_BLANK, " ").encode() for piece, i in self.ids.items()}
        self.written |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        assert not any(re.search(f"[^{_BLANK}]{_BLANK}|.\n|\n.", piece) for piece in self.ids)
        self.units = re.compile(f"{_BLANK}*[^{_BLANK}\n]+|{_BLANK}+|\n")
        self.known: dict[str, tuple[float, bytes]] = {}
        assert all(char in self.ids for piece in self.ids for char in piece)
        hashes = np.zeros(len(plain), np.uint64)
        codes = _codes(list(self.ids), self.reach)
        lengths = np.fromiter(map(len, self.ids), np.int64)
        for place in range(self.reach):
            hashes = np.where(place < lengths, hashes * _BASE + codes[place], hashes)
        order = np.argsort(hashes)
        self.hashes, self.hashed_ids = hashes[order], np.fromiter(self.ids.values(), np.int32)[order]
        self.hashed_weights = np.fromiter(self.weight.values(), np.float64)[order]
        self.begun = np.zeros(1 << (64 - _DROPPED), bool)       # by the first bits of the hashes
        self.begun[hashes >> np.uint64(_DROPPED)] = True

    def learn(self, texts: list[str]) -> None:
        """Search the units of `texts` that aren't known yet, many at a time."""
        units = {unit for text in texts for unit in self.units.findall(text) if len(unit) <= _SHORT}
        new = units - self.known.keys()
        if len(self.known) + len(new) > _CACHE_UNITS:
            self.known.clear()
            new = units
        by_length = sorted(new, key=len, reverse=True)[:_CACHE_UNITS]
        for at in range(0, len(by_length), _TOGETHER):
            self._search_together(by_length[at:at + _TOGETHER])

    def _search_together(self, units: list[str]) -> None:
        """`search` and `trace` of whole units, the longest first. All units take each step at
        once; those with a character outside the vocabulary reach no end and stay unknown."""
        lengths = np.fromiter(map(len, units), np.int64)
        longest, every = int(lengths[0]), np.arange(len(units))
        codes = _codes(units, longest)
        reaching = [int(np.searchsorted(-lengths, -size, side="right")) for size in range(longest + 1)]
        best = np.full((longest + 1, len(units)), _NEVER)
        best[0] = 0.0
        taken, ids = np.zeros(best.shape, np.int64), np.zeros(best.shape, np.int32)
        for i in range(longest):
            hashes = np.zeros(len(units), np.uint64)
            for j in range(i + 1, min(i + self.reach, longest) + 1):
                hashes = hashes[:reaching[j]] * _BASE + codes[j - 1, :reaching[j]]
                hit = np.flatnonzero(self.begun[hashes >> np.uint64(_DROPPED)])
                found = np.minimum(np.searchsorted(self.hashes, hashes[hit]), len(self.hashes) - 1)
                equal = self.hashes[found] == hashes[hit]
                hit, found = hit[equal], found[equal]
                total = best[i, hit] + self.hashed_weights[found]
                better = total > best[j, hit]
                hit, found = hit[better], found[better]
                best[j, hit], taken[j, hit], ids[j, hit] = total[better], j - i, self.hashed_ids[found]
        scores = best[lengths, every]
        path = np.zeros((len(units), longest), np.int32)
        first, place = np.full(len(units), longest), np.where(scores == _NEVER, 0, lengths)
        while len(open_ := np.flatnonzero(place)):
            first[open_] -= 1
            path[open_, first[open_]] = ids[place[open_], open_]
            place[open_] -= taken[place[open_], open_]
        for unit, score, row, start in zip(units, scores.tolist(), path, first.tolist()):
            if score != _NEVER:
                self.known[unit] = score, row[start:].tobytes()

    def search(self, text: str, entry: int, size: int) -> tuple[list[float], list[int]]:
        """Best sum up to each position from `entry` on, over pieces that begin before `size`,
        and where the last piece of that path begins."""
        best, back = [_NEVER] * (len(text) + 1), [0] * (len(text) + 1)
        best[entry] = 0.0
        for i in range(entry, size):
            if best[i] == _NEVER:
                continue
            for j in range(i + 1, min(i + self.reach, len(text)) + 1):
                weight = self.weight.get(text[i:j])
                if weight is None and j == i + 1:
                    weight = self.byte_weight * len(_as_bytes(text[i]))
                if weight is not None and best[i] + weight > best[j]:
                    best[j], back[j] = best[i] + weight, i
        return best, back

    def trace(self, text: str, back: list[int], entry: int, end: int) -> bytes:
        """The ids of the path that ends at `end`, as 32-bit integers."""
        ids: list[int] = []
        while end > entry:
            piece = text[back[end]:end]
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(_as_bytes(piece))]
            end = back[end]
        return array("i", reversed(ids)).tobytes()

    def unit(self, text: str) -> tuple[float, bytes]:
        if (found := self.known.get(text)) is None:
            if len(self.known) >= _CACHE_UNITS:
                self.known.clear()
            best, back = self.search(text, 0, len(text))
            found = self.known[text] = best[-1], self.trace(text, back, 0, len(text))
        return found

    def _cuts(self, text: str, size: int) -> tuple[int, int] | None:
        """The first and the last place inside a chunk that no piece spans."""
        places = [m.start() for m in self.units.finditer(text) if 0 < m.start() < size]
        return (places[0], places[-1]) if places else None

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best sums by characters taken from the left (rows) and from the right (columns)."""
        out = np.full((self.reach, self.reach), _NEVER)
        cuts = self._cuts(text, size)
        first, last = cuts or (size, 0)
        head = [(entry, self.search(text[:first] if cuts else text, entry, first)[0]) for entry in range(min(self.reach, first + 1))]
        if not cuts:
            for entry, best in head:
                exits = best[size:size + self.reach]
                out[entry, :len(exits)] = exits
            return out
        middle = sum(self.unit(u)[0] for u in self.units.findall(text[first:last]))
        tail = np.array(self.search(text[last:], 0, size - last)[0][size - last:][:self.reach])
        for entry, best in head:
            out[entry, :len(tail)] = best[first] + middle + tail
        return out

    def encode(self, text: str, size: int, entry: int = 0, leave: int = 0) -> tuple[float, bytes]:
        """Sum and ids of the best path from `entry` to `size + leave`."""
        if entry == 0 and leave == 0 and size == len(text):
            units = self.units.findall(text)
            if not units:
                return 0, b""
            try:
                scores, ids = zip(*map(self.known.__getitem__, units))
            except KeyError:
                scores, ids = zip(*map(self.unit, units))
            return sum(scores), b"".join(ids)
        cuts = self._cuts(text, size)
        if not cuts or entry > cuts[0]:
            best, back = self.search(text, entry, size)
            return best[size + leave], self.trace(text, back, entry, size + leave)
        first, last = cuts
        best, back = self.search(text[:first], entry, first)
        score, ids = self.encode(text[first:last], last - first)
        tail, tail_back = self.search(text[last:], 0, size - last)
        end = size - last + leave
        return best[first] + score + tail[end], (
            self.trace(text[:first], back, entry, first) + ids + self.trace(text[last:], tail_back, 0, end))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=1)
def _lattice(path: str) -> Lattice:
    """The worker process's own lattice, which keeps its known words from task to task."""
    return Lattice(path)


def _codes(texts: list[str], width: int) -> np.ndarray:
    """Code points by place (rows) and text (columns); 0 beyond a text's end."""
    padded = "".join(text.ljust(width, "\0") for text in texts).encode("utf-32-le", "surrogatepass")
    return np.ascontiguousarray(np.frombuffer(padded, np.uint32).reshape(-1, width).T).astype(np.uint64)


def _as_bytes(char: str) -> bytes:
    return _BLANK.encode() if char == _LITERAL else char.encode()


def _to_pieces(text: str | None) -> str | None:
    return None if text is None else text.replace(_BLANK, _LITERAL).replace(" ", _BLANK)


def _from_pieces(text: str) -> str:
    return text.replace(_BLANK, " ").replace(_LITERAL, _BLANK)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Characters that the best path's piece reaches over each boundary, from the first
    chunk's start to the last one's end, where it is 0."""
    ahead = [np.where(np.arange(len(matrices[0])) == 0, 0.0, _NEVER)]
    for matrix in matrices:
        ahead.append((ahead[-1][:, None] + matrix).max(axis=0))
    states = [0]
    for before, matrix in zip(reversed(ahead[:-1]), reversed(matrices)):
        states.append(int((before + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def encode_documents(docs: DataFrame, model: str, chunk: int = CHUNK) -> DataFrame:
    """Encode every text of `docs` (doc_id, text) with the SentencePiece file `model`.

    Returns one row per chunk: doc_id, giant, chunk (from 0), ids, score (sum of weights) and
    lossless (the ids decode to the chunk's text). Only texts of more than `chunk` characters
    have several chunks; `giant` is a number of their own, the same in all chunks of a text,
    and null for other texts. An empty text has one chunk without ids; a null text has one
    whose ids are null. Repeated rows each get their rows.
    """
    out = "doc_id long, giant long, chunk int, ids array<int>, score double, lossless boolean"

    def rows(lattice: Lattice, parts: Iterator[tuple]) -> pa.RecordBatch:
        found = []
        for doc, giant, number, text, size, entry, leave in parts:
            if text is None:
                found.append((doc, giant, number, None, 0.0, True))
                continue
            score, ids = lattice.encode(text, size, entry, leave)
            ids = np.frombuffer(ids, np.int32)
            found.append((doc, giant, number, ids, score, lattice.decode(ids) == _from_pieces(text[entry:size + leave])))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.bool_())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 6, kinds)],
            ["doc_id", "giant", "chunk", "ids", "score", "lossless"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [_to_pieces(t.as_py()) for t in part["text"]]
                lattice.learn([t for t in texts if t])
                yield rows(lattice, ((d, None, 0, t, len(t or ""), 0, 0) for d, t in zip(part["doc_id"].to_pylist(), texts)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = _lattice(model).reach - 1
        for batch in batches:
            for doc, giant, name, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "giant", "name")), batch["text"]):
                text = text.as_py()
                for number, at in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([doc], pa.int64()), "giant": [giant], "name": [name], "chunk": pa.array([number], pa.int32()),
                        "size": pa.array([min(chunk, len(text) - at)], pa.int32()), "text": [text[at:at + chunk + ahead]]})

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            found = [lattice.transfer(_to_pieces(t.as_py()), n) for t, n in zip(batch["text"], batch["size"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["name"], batch["chunk"], pa.array([m.tobytes() for m in found], pa.binary())],
                                             ["name", "chunk", "matrix"])

    def scan(part: pa.Table) -> pa.Table:
        part = part.sort_by("chunk")
        matrices = [np.frombuffer(m) for m in part["matrix"].to_pylist()]
        states = boundary_states([m.reshape(int(len(m) ** 0.5), -1) for m in matrices])
        return pa.table({"name": part["name"], "chunk": part["chunk"], "entry": pa.array(states[:-1], pa.int32()),
                         "leave": pa.array(states[1:], pa.int32())})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("doc_id", "giant", "chunk", "text", "size", "entry", "leave")]
            yield rows(lattice, ((d, g, k, _to_pieces(t), n, i, o) for d, g, k, t, n, i, o in zip(*columns)))

    docs = docs.select("doc_id", "text")
    is_giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    parts = saved(docs.where(is_giant).select("doc_id", F.monotonically_increasing_id().alias("giant"), F.sha2("text", 256).alias("name"), "text")
                  .mapInArrow(cut, "doc_id long, giant long, name string, chunk int, size int, text string")
                  .repartition("name", "chunk"))
    states = (parts.dropDuplicates(["name", "chunk"]).mapInArrow(transfer, "name string, chunk int, matrix binary")
              .groupBy("name").applyInArrow(scan, "name string, chunk int, entry int, leave int"))
    return docs.where(~is_giant).mapInArrow(whole, out).unionByName(
        parts.join(states, ["name", "chunk"]).mapInArrow(trace, out))


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The texts (doc_id, text) whose ids `encode_documents` gave with the same `model`: one row
    for each row that was encoded. Null ids give a null text."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            found = [None if ids.as_py() is None else lattice.decode(ids.values.to_numpy()) for ids in batch["ids"]]
            yield batch.drop_columns(["ids"]).append_column("text", pa.array(found, pa.string()))

    parts = encoded.select("doc_id", "giant", "chunk", "ids").mapInArrow(texts, "doc_id long, giant long, chunk int, text string")
    in_order = F.sort_array(F.collect_list(F.struct("chunk", "text")))
    giants = parts.where("giant IS NOT NULL").groupBy("doc_id", "giant").agg(F.array_join(in_order.text, "").alias("text"))
    return parts.where("giant IS NULL").select("doc_id", "text").unionByName(giants.select("doc_id", "text"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all `documents`; one row per chunk, with its ids."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, folder, "documents"), model)
