"""Hashes of the words of many texts at once, computed with numpy over Arrow buffers.

A text's words are its runs of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  All of these are
single bytes in UTF-8, so the bytes can be split without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; nulls are empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most `limit` bytes of text, or a single longer text."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """64-bit hashes of words; the tables of powers grow to the longest block seen."""

    def __init__(self, *, lower: bool = True):
        self.code = np.arange(1, 257, dtype=np.uint64)
        if lower:
            self.code[65:91] += np.uint64(32)
        self.space = np.zeros(256, bool)
        self.space[[32, 9, 10, 11, 12, 13]] = True
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and for each text the index of its first word."""
        if len(self.up) < len(data):
            size = max(len(data), BLOCK_BYTES)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(self.space[data], out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        breaks = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[breaks] = inside[breaks]
        starts = np.flatnonzero(begins)
        stops = inside & ~np.append(inside[1:] & ~begins[1:], False)
        ends = np.flatnonzero(stops) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.code[data] * self.up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return hashes, np.searchsorted(starts, offsets)


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's windows of `size` words, and the index of its first window.

    A text with fewer words, but at least one, has one window: its whole sequence.
    """
    counts = np.diff(bounds)
    joined = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        joined[: len(words) - k] = joined[: len(words) - k] * np.uint64(_BASE) + words[k:]
    keep = np.minimum(counts, np.maximum(counts - size + 1, 1))
    starts = np.concatenate([[0], np.cumsum(keep)])
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], keep)
    hashes = mix(joined[at])
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        whole = np.full(1, counts[row], np.uint64)
        for word in words[bounds[row] : bounds[row + 1]]:
            whole = whole * np.uint64(_BASE) + word
        hashes[starts[row]] = mix(whole)[0]
    return hashes, starts
