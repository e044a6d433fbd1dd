"""Vectorised word handling for Arrow text columns.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. All functions work on whole slices of a batch at
once, so the cost per word is a few numpy operations, and a slice holds about
a megabyte of text (or one longer document), so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Words:
    """The words of consecutive rows ``first`` to ``last`` (exclusive) of a batch.

    ``splits[r]`` to ``splits[r + 1]`` are the words of row ``first + r``;
    ``starts`` and ``ends`` are byte offsets into ``data``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    splits: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """For each word, its row within the slice."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.splits))

    def part_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes between offsets, the same wherever they stand."""
        inverses = _power_tables(len(self.data) + 1)[1]
        return mix((self.sums[ends] - self.sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))

    @property
    def room(self) -> np.ndarray:
        """For each word, how many words its document still has, itself included."""
        return np.repeat(self.splits[1:], np.diff(self.splits)) - np.arange(len(self.starts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD) ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        tables = np.ones((2, size), np.uint64)
        tables[0, 1:], tables[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = tuple(np.cumprod(tables, axis=1, dtype=np.uint64))
    return _powers


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, last row (exclusive),
    bytes, and the byte offset at which each row begins (and the end)."""
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_slices(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of each slice with a 64-bit hash of each word's bytes;
    ``lower`` folds A-Z first. A null text has no words."""
    for first, last, data, offsets in text_slices(texts):
        if lower:
            data = _LOWER[data]
        inside = ~_SPACE[data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[heads], closes[tails] = inside[heads], inside[tails]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        powers = _power_tables(len(data) + 1)[0]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
        words = Words(first, last, data, starts, ends, np.searchsorted(starts, offsets), starts, sums)
        words.hashes = words.part_hashes(starts, ends)
        yield words


def hash_word(word: str) -> np.uint64:
    """The hash that :func:`word_slices` gives a word."""
    return next(word_slices(pa.array([word]))).hashes[0]


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values from each position on; shorter than the input
    by ``n - 1``. Built by doubling, so it takes about log2(n) passes."""
    total = len(hashes)
    if total < n:
        return np.zeros(0, np.uint64)
    block, width, out, done = hashes, 1, None, 0
    while True:
        if n & width:
            if out is None:
                out = block
            else:
                keep = total - done - width + 1
                out = mix(out[:keep] * np.uint64(_BASE) + block[done:done + keep])
            done += width
            if done == n:
                return out
        block = mix(block[:-width] * np.uint64(_BASE) + block[width:])
        width *= 2


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def int_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and per-row splits of a list column; null lists are empty."""
    n = len(column)
    splits = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int32)
    return column.values.to_numpy(zero_copy_only=False), splits.astype(np.int64)
