"""Vectorised text helpers for Arrow batches: slices of bounded size, words, hashes, n-word shingles.

All helpers work on the UTF-8 bytes of a whole string column at once, so a task
spends a few nanoseconds per byte and never loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_rng = np.random.RandomState(20240301)
_BYTE_CODES = _rng.randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Word bytes: digits, letters and every byte of a non-ASCII character; A-Z count as a-z.
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWERED_CODES = _BYTE_CODES[_LOWER]
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = True
WORD_BYTES[128:] = True


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into slices of about ``limit`` text bytes; a longer text is a slice of its own."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is the empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
        if len(have) <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and 64-bit hash of every run of ``word_bytes``; a word never crosses rows."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    at = cuts[cuts < len(data)]
    begins[at] = inside[at]
    at = cuts[cuts > 0] - 1
    ends[at] = inside[at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWERED_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    code = (total[end] - total[start]) * _power(_INVERSE, len(data))[start]
    return start, end, row, mix(code)


def shingles(row: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``n`` words; a row with fewer words, but not none, gives one of all."""
    step = np.uint64(0xD6E8FEB86659FD93)
    at_row, code = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(row) >= n:
        whole = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
        code = word[whole]
        for k in range(1, n):
            code = code * step + word[whole + k]
        at_row = row[whole]
    if len(row):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        count = np.diff(np.r_[first, len(row)])
        short = count < n
        if short.any():
            rest = word[first[short]]
            for k in range(1, n):
                more = count[short] > k
                rest[more] = rest[more] * step + word[first[short][more] + k]
            at_row = np.concatenate([at_row, row[first[short]]])
            code = np.concatenate([code, rest + count[short].astype(np.uint64)])
    return at_row, mix(code)


def gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of the ranges ``start .. start + length``, one after another."""
    total = int(length.sum())
    begin = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - begin, length)
