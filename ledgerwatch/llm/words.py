"""Words, lines and word windows of UTF-8 text columns as flat arrays.

A text column arrives in a Python worker as one Arrow buffer.  The functions
here find words and hash them for many documents at once, so no Python code
runs per word.  A word is a run of bytes other than the six ASCII white-space
characters; documents never share a word.  Null texts count as empty.

Hashes are 64 bits wide and depend only on the bytes hashed, so they agree
between workers, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text held in work arrays at a time; one longer document is handled alone.
BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Separators that leave runs of letters; all bytes of characters beyond ASCII count as letters.
NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (MurmurHash3 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]


class TextBlock(NamedTuple):
    """Rows ``first`` .. ``first + len(offsets) - 2`` of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``max_bytes``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield TextBlock(start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_TABLES = {"up": _powers(_BASE, BLOCK_BYTES + 1), "down": _powers(_BASE_INVERSE, BLOCK_BYTES + 1)}


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A hash of the bytes ``starts[i]`` to ``ends[i]`` for every i."""
    n = len(data)
    up, down = (_TABLES["up"], _TABLES["down"]) if n <= BLOCK_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Byte spans of all words of a block; ``bounds`` cuts them into rows."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(block: TextBlock, separators: np.ndarray = SPACE) -> Words:
    data, offsets = block.data, block.offsets
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    at = offsets[:-1][offsets[:-1] < len(data)]
    first[at] = inside[at]
    at = offsets[1:][offsets[1:] > 0] - 1
    last[at] = inside[at]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of every item, from the bounds of the rows."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one row, and the index of each run's first word."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + count]
    room = np.repeat(bounds[1:], np.diff(bounds))[:count] - np.arange(count)
    keep = np.flatnonzero(room >= size)
    return mix(total[keep]), keep


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes of every row, and their bounds; a row with fewer words has its whole sequence as one."""
    hashes, at = window_hashes(words, bounds, size)
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = k < lengths[short]
            whole[there] = whole[there] * np.uint64(_BASE) + words[(bounds[short] + k)[there]]
        hashes = np.concatenate([hashes, mix(whole + lengths[short].astype(np.uint64))])
        at = np.concatenate([at, bounds[short]])
        order = np.argsort(at, kind="stable")
        hashes, at = hashes[order], at[order]
    return hashes, np.searchsorted(at, bounds)
