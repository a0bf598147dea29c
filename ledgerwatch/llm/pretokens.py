"""Splitting text as byte-level BPE tokenizers do, for many documents at once.

These tokenizers first cut a text into short pieces with the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and then encode each piece on its own.  ``find_pieces`` computes the same cuts
from arrays of character classes.  ``PieceCodes`` remembers the tokens of pieces
already seen in a worker, by their 64-bit hash.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import numpy as np
import regex

from ledgerwatch.llm.words import TextBlock, span_hashes

LETTER, NUMBER, WHITE, OTHER = range(1, 5)
# Pieces remembered by a worker, at some tens of bytes each; beyond that it starts afresh.
MAX_PIECES = 1_000_000


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for number, name in ((LETTER, "L"), (NUMBER, "N"), (WHITE, "White_Space")):
        for found in regex.finditer(rf"\p{{{name}}}+", every):
            classes[ord(every[found.start()]):ord(every[found.end() - 1]) + 1] = number
    return classes


def piece_starts(chars: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Which characters begin a piece.  ``edge`` marks the characters that begin a separate text."""
    kind = character_classes()[chars]
    white = kind == WHITE
    start = np.ones(len(chars), bool)
    inner = ~edge[1:]
    # A new class begins a piece, except after one blank, which the piece takes along.
    start[1:] = ~inner | ((kind[1:] != kind[:-1]) & (white[1:] | (chars[:-1] != ord(" "))))
    # The last of several white-space characters before a word stands apart from the others.
    start[:-1] |= white[:-1] & ~white[1:] & inner
    at = np.flatnonzero(start & (chars == ord("'")))
    after = np.full((2, len(at)), 0, chars.dtype)
    for k in (1, 2):
        there = at + k < len(chars)
        there[there] = ~edge[at[there] + k]
        if k == 2:
            there &= after[0] != 0
        after[k - 1, there] = chars[at[there] + k]
    short = np.isin(after[0], list(map(ord, "stmd")))
    long = np.zeros(len(at), bool)
    for first, second in ("re", "ve", "ll"):
        long |= (after[0] == ord(first)) & (after[1] == ord(second))
    for hit, length in ((short, 2), (long, 3)):
        for k in range(1, length):
            start[at[hit] + k] = False
        end = at[hit] + length
        start[end[end < len(chars)]] = True
    return start


class Pieces:
    """Byte spans of all pieces of a block, in order; ``special`` has a token number for special strings, else -1."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, special: np.ndarray, bounds: np.ndarray):
        self.starts, self.ends, self.special, self.bounds = starts, ends, special, bounds


def find_pieces(block: TextBlock, specials: dict[str, int]) -> Pieces:
    """Cut every row of a block; ``specials`` are strings that stand for one token wherever they occur."""
    data = block.data
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
    edge_bytes = np.zeros(len(data) + 1, bool)
    edge_bytes[block.offsets] = True
    spans = []
    if specials:
        pattern = re.compile(b"|".join(re.escape(s.encode()) for s in sorted(specials, key=len, reverse=True)))
        at = 0
        while found := pattern.search(data, at):
            crossed = np.flatnonzero(edge_bytes[found.start() + 1:found.end()])
            at = found.start() + 1 + int(crossed[0]) if len(crossed) else found.end()
            if not len(crossed):
                spans.append((found.start(), found.end(), specials[found[0].decode()]))
    for start, end, _ in spans:
        edge_bytes[[start, end]] = True
    starts = first_bytes[piece_starts(chars, edge_bytes[first_bytes])] if len(chars) else first_bytes
    special = np.full(len(starts), -1, np.int64)
    if spans:
        low, high, numbers = map(np.array, zip(*spans, strict=True))
        owner = np.searchsorted(low, starts, "right") - 1
        inside = (owner >= 0) & (starts < high[owner])
        head = inside & (starts == low[owner])
        special[head] = numbers[owner[head]]
        keep = ~inside | head
        starts, special = starts[keep], special[keep]
    return Pieces(starts, np.append(starts[1:], len(data)), special, np.searchsorted(starts, block.offsets))


class PieceCodes:
    """Tokens of the pieces seen so far.  ``encode`` turns a list of new pieces (bytes) into lists of token numbers."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], max_pieces: int = MAX_PIECES):
        self.encode, self.max_pieces = encode, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.tokens, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, block: TextBlock, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of every piece begin in ``tokens``, and how many they are.  Valid until the next call."""
        hashes = span_hashes(block.data, pieces.starts, pieces.ends)
        hashes[pieces.special >= 0] = pieces.special[pieces.special >= 0].astype(np.uint64)
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(unique) > self.max_pieces:
            self._clear()
        at = np.searchsorted(self.hashes, unique)
        known = np.zeros(len(unique), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == unique[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            raw = block.data.tobytes()
            spelled = [i for i in new if pieces.special[first[i]] < 0]
            found = dict(zip(spelled, self.encode([raw[pieces.starts[first[i]]:pieces.ends[first[i]]] for i in spelled]), strict=True))
            lists = [found[i] if i in found else [int(pieces.special[first[i]])] for i in new]
            slots = len(self.ends) - 1 + np.arange(len(new))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in lists]))
            self.tokens = np.append(self.tokens, np.fromiter((t for x in lists for t in x), np.int32))
            self.hashes, self.slots = np.insert(self.hashes, at[new], unique[new]), np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.hashes, unique)
        slot = self.slots[at][inverse]
        return self.ends[slot], self.ends[slot + 1] - self.ends[slot]
