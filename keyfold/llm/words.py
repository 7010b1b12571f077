"""Words of whole Arrow text columns, hashed with numpy instead of one by one.

A word's hash is a polynomial of its bytes modulo 2**64, so the hash of any word comes
from two running sums.  Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 20
_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes that are part of a word: everything but blanks and line breaks.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
#: Digits, small letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True
#: Capital ASCII letters made small.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_PIECE, 1 << (n - 1).bit_length())
    if size not in _TABLES:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > _PIECE:
            return tables[0], tables[1]
        _TABLES[size] = (tables[0], tables[1])
    return _TABLES[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and where each text starts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold about ``most`` bytes; one text is
    never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def hash_words(
    column: pa.Array, part_of_word: np.ndarray, fold: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the index of each text's first
    word (with the total at the end)."""
    data, texts = text_bytes(column)
    if fold is not None:
        data = fold[data]
    inside = part_of_word[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = texts[:-1][texts[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + _PIECE, "right")))
        piece = data[first : ends[to - 1]]
        powers, inverses = _powers(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers[: len(piece)], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        hashes[at:to] = mix((sums[e] - sums[s]) * inverses[s])
        at = to
    return hashes, np.searchsorted(starts, texts)


def hash_phrases(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words, by doubling."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = {1: words}
    size = 1
    while size * 2 <= length:
        half, step = powers[size], np.uint64(pow(_BASE, size, 1 << 64))
        powers[size * 2] = half[:-size] * step + half[size:]
        size *= 2
    result, done = powers[size][:n].copy(), size
    while done < length:
        size = 1 << ((length - done).bit_length() - 1)
        result = result * np.uint64(pow(_BASE, size, 1 << 64)) + powers[size][done : done + n]
        done += size
    return mix(result)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size, low = 1, values
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(low[:n], low[width - size : width - size + n])
