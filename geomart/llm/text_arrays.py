"""Whole columns of text as numpy arrays: words, word hashes and word n-grams.

The text operators read Arrow batches inside Spark tasks. Working on the
column's byte buffer instead of one Python string per row keeps a task's cost
near memory speed and its memory bounded by ``PIECE_BYTES`` (or by its longest
text, which is never cut).

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased and every other byte kept. Null
texts count as empty. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
PIECE_ROWS = 1 << 12

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, equal for equal bytes wherever they lie."""
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, whole rows only."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
            end = min(end, start + PIECE_ROWS)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """The words of a piece of a column: byte ranges, hashes, and each row's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(column: pa.Array, lower: bool = True) -> Words:
    raw, at = text_bytes(column)
    data = _LOWER[raw] if lower else raw
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)  # a word never runs on into the next row
    breaks[at] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, at), range_hashes(data, start, end))


def ngrams(w: Words, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every n-gram of words; with ``short``, a row of fewer words gives one n-gram of them all."""
    total = len(w.hash)
    h = np.zeros(max(0, total - n + 1), np.uint64)
    for k in range(n):
        h = mix(h + w.hash[k:total - n + 1 + k]) if len(h) else h
    row = w.rows
    same = row[:len(h)] == row[n - 1:] if len(h) else np.zeros(0, bool)
    rows, hashes = row[:len(h)][same], h[same]
    counts = w.counts
    few = np.flatnonzero((counts > 0) & (counts < n)) if short else []
    if len(few):
        whole = np.full(len(few), n, np.uint64)
        for k in range(n - 1):
            more = counts[few] > k
            whole[more] = mix(whole[more] + w.hash[w.first[few[more]] + k] + np.uint64(k + 1))
        rows, hashes = np.concatenate([rows, few]), np.concatenate([hashes, whole])
    return rows, hashes


def distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes, sorted by row and hash, cut to 52 bits.

    Row number and hash share one 64-bit value, so one plain sort does it; pieces
    hold at most ``PIECE_ROWS`` rows for that reason.
    """
    both = (rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))
    both.sort()
    if len(both):
        both = both[np.concatenate([[True], both[1:] != both[:-1]])]
    return (both >> np.uint64(52)).astype(np.int64), both & np.uint64((1 << 52) - 1)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's range; zero for empty rows."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Tally:
    """Counts of 64-bit keys, held as sorted arrays; ``full`` says when to pass them on."""

    LIMIT = 1 << 21

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        found = np.unique(keys, return_counts=True)
        self.parts.append(found)
        self.size += len(found[0])
        if self.size > self.LIMIT:
            self.parts = [self.total()]
            self.size = len(self.parts[0][0])

    @property
    def full(self) -> bool:
        return self.size > self.LIMIT // 2 and len(self.parts) == 1

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return summed(*(np.concatenate(x) for x in zip(*self.parts)))

    def flush(self) -> tuple[np.ndarray, np.ndarray]:
        out = self.total()
        self.parts, self.size = [], 0
        return out
