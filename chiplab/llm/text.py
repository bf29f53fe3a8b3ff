"""Text columns of Arrow batches as bytes, word hashes and word shingles in NumPy.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, or of those that a table of codes names; A-Z count as lower case. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_FOLDED[_BLANK] = 0
# Codes of bytes by which words are hashed, 0 for those between words: here letters and digits of ASCII, and all others.
ALPHANUMERIC = np.where([chr(x).isalnum() or x > 127 for x in range(256)], _FOLDED, np.uint64(0))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``most`` bytes of text; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (one offset more than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection, so different numbers stay different)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers_upto(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, dtype=np.uint64))


def word_starts(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = _FOLDED) -> np.ndarray:
    """Byte positions where words begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    blank = (codes == 0)[data]
    first = ~blank
    first[1:] &= blank[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = ~blank[heads]
    return np.flatnonzero(first)


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = _FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and where each text's words begin (one offset more than texts)."""
    starts = word_starts(data, offsets, codes)
    places = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), places
    # A polynomial in each word's bytes: its terms carry the powers of their places in the whole array,
    # so the start's power is divided out by its inverse (the base is odd).
    powers = _powers_upto(1 << max(22, (len(data) - 1).bit_length()))[:len(data)]
    sums = np.add.reduceat(codes[data] * powers, starts)
    return mixed(sums * _inverse_powers(powers[starts])), places


def _inverse_powers(x: np.ndarray) -> np.ndarray:
    """Inverses of odd numbers modulo 2^64, by Newton's iteration."""
    inverse = x * np.uint64(3) ^ np.uint64(2)
    for _ in range(4):
        inverse *= np.uint64(2) - x * inverse
    return inverse


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as the one shingle; without words the set is empty.
    """
    hashes, places = words(*utf8(column))
    rolled = hashes.copy()
    for k in range(1, size):
        n = max(0, len(hashes) - k)
        rolled[:n] = mixed(rolled[:n] * _BASE + hashes[k:k + n])
    for start, stop in zip(places[:-1].tolist(), places[1:].tolist()):
        n = stop - start
        if n >= size:
            yield np.unique(rolled[start:stop - size + 1])
        elif n:
            whole = hashes[start:start + 1].copy()
            for k in range(start + 1, stop):
                whole = mixed(whole * _BASE + hashes[k:k + 1])
            yield mixed(whole + np.uint64(n))
        else:
            yield hashes[:0]
