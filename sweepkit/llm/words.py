"""Hashing the words of whole Arrow text batches with numpy.

A word is a run of bytes other than space and the five ASCII control blanks (tab to
carriage return). Texts are UTF-8, so non-ASCII characters are always part of words.
Every word becomes a 64-bit hash; the cost is a few passes over the bytes, and working
memory beyond the batch itself is bounded by `_STEP`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15          # any odd number works as the base of the polynomial
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection on uint64)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and the n+1 offsets of its rows; null reads as ''."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, rows): byte range of every word, and for each row the index of its
    first word (n+1 entries). Words never run across rows."""
    if len(data) == 0:
        empty = np.empty(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(size, _STEP + 4096), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ordered and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _STEP)))
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = _power_table(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high] + np.uint64(1)) * up[:high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        first = last
    return out


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased; other letters stay as they are."""
    return data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows in order, and the n+1 row bounds into them."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_bounds(data, offsets)
    return hash_ranges(lower_ascii(data) if lower else data, starts, ends), rows


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; of the whole sequence if it is shorter."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + words[k:k + count])
    return out
