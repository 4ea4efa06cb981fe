"""Token ids of whole texts from a `tokenizers` file, encoding each distinct unit once.

A text is cut where every pre-tokenizer of the supported kind (byte-level or word-end BPE)
cuts as well: before blanks that follow a non-blank, after a single line break, and between an
ASCII letter and punctuation other than an apostrophe. The ids of a text are then the ids of
its units in order, exactly as the library gives them for the whole text. Units are found and
looked up by their hashes with numpy, so the library only sees units that are new.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from sweepkit.llm.words import hash_ranges, text_bytes

_GROUP_BYTES = 1 << 20
_CACHE_UNITS = 3_000_000        # about 30 bytes each
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?#*$%&()-"))
# The last byte but one of every blank outside ASCII; some other characters have it too.
_WIDE_BLANK = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the units of all rows begin, ascending; `data` and `offsets` as from `text_bytes`."""
    cut = np.zeros(len(data) + 1, bool)
    blank = _BLANK[data]
    cut[1:-1] = (blank[1:] & ~blank[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
    # A wide blank and the ASCII blanks after it are one run, which must stay whole.
    after_wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 128)) + 1
    cut[after_wide[_WIDE_BLANK[data[after_wide - 2]]]] = False
    if len(data) > 2:
        cut[2:-1] |= (data[1:-1] == 10) & ~blank[2:] & (data[2:] < 128) & ~blank[:-2] & (data[:-2] < 128)
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class UnitTokenizer:
    """Encodes texts with the tokenizer file at `path`; special tokens in a text are plain text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)      # hashes of the known units, ascending
        self.places = np.zeros((0, 2), np.int32)    # first id in `ids` and number of ids of each
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """One array of uint32 ids per text, in order; null reads as the empty text."""
        data, offsets = text_bytes(texts)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _GROUP_BYTES, "right")) - 1)
            yield from self._encode(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        if not len(data):
            yield from (np.empty(0, np.uint32) for _ in offsets[1:])
            return
        starts = unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, example, unit = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > _CACHE_UNITS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = np.take(self.keys, at, mode="clip") != keys
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], at[new], [raw[a:b].decode() for a, b in zip(
                starts[example[new]].tolist(), ends[example[new]].tolist())])
            at = np.searchsorted(self.keys, keys)
        begin, count = self.places[at[unit]].T.astype(np.int64)
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, offsets)]
        yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))

    def _learn(self, keys: np.ndarray, at: np.ndarray, units: list[str]) -> None:
        found, counts = array("I"), []
        for encoded in self.library.encode_batch_fast(units, add_special_tokens=False):
            ids = encoded.ids
            found.extend(ids)
            counts.append(len(ids))
        begins = len(self.ids) + np.cumsum([0, *counts])[:-1]
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, np.stack([begins, counts], axis=1).astype(np.int32), axis=0)
        self.ids = np.concatenate([self.ids, np.frombuffer(found, np.uint32)])


@lru_cache(maxsize=1)
def unit_tokenizer(path: str) -> UnitTokenizer:
    """The worker process's own encoder, which keeps its known units from task to task."""
    return UnitTokenizer(path)
