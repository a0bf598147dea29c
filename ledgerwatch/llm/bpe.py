"""Byte-level BPE: text to token numbers and back.

Distinct pieces of text are encoded through a trie.  Each node stands for a
prefix and keeps one thing: the last token of that prefix's encoding.  The token
is the longest one that ends there and may follow the last token of what is left
before it; so the tokens of a piece are read off by walking back from its end.
Pieces with a common prefix share its nodes, and a depth-first walk, which is the
order of the sorted pieces, computes each node once.

Whether one token may follow another is decided by the merge rules alone: it may,
unless a merge across their border would have come before the merges that built
the two.

Null texts are empty and have no tokens.  Unknown token numbers cannot be decoded
and raise an error.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.pretokens import PieceCodes, find_pieces
from ledgerwatch.llm.words import text_blocks
from ledgerwatch.session import ship_package

_NEVER = 1 << 60
# Answers that a worker remembers about pairs of tokens.
REMEMBERED_PAIRS = 500_000
# Texts that are spelled out before they are passed on.
DECODED_ROWS = 256


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary from the text of its ``tokenizer.json``."""

    def __init__(self, source: str):
        parts = json.loads(source)
        letters = byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in parts["model"]["vocab"]}
        self.numbers = {spelled[token]: number for token, number in parts["model"]["vocab"].items()}
        self.specials = {added["content"]: added["id"] for added in parts["added_tokens"]}
        self.bytes = {number: token for token, number in self.numbers.items()} | {n: s.encode() for s, n in self.specials.items()}
        self.longest = max(map(len, self.numbers))
        # Rank of the merge of two tokens, and the merge that built each token.
        self.merges: dict[tuple[int, int], int] = {}
        self.built: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(parts["model"]["merges"]):
            left, right = (self.numbers[spelled[t]] for t in (merge if isinstance(merge, list) else merge.split(" ")))
            self.merges[left, right] = rank
            self.built.setdefault(self.numbers[self.bytes[left] + self.bytes[right]], (left, right, rank))
        self._may_follow: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stood at one end of ``token`` while it was built, with the rank at which each was merged away."""
        found, until = [(token, _NEVER)], token
        while until in self.built:
            *parts, rank = self.built[until]
            until = parts[side]
            found.append((until, rank))
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' text is these two tokens."""
        pair = left << 32 | right
        known = self._may_follow.get(pair)
        if known is None:
            if len(self._may_follow) >= REMEMBERED_PAIRS:
                self._may_follow.clear()
            # On equal ranks the merge further left comes first.
            known = self._may_follow[pair] = not any(
                rank < gone_left and rank <= gone_right
                for a, gone_left in self._edge(left, 1) for b, gone_right in self._edge(right, 0)
                if (rank := self.merges.get((a, b))) is not None)
        return known

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Token numbers of every piece."""
        numbers, longest, may_follow = self.numbers, self.longest, self.may_follow
        results: list[list[int]] = [[] for _ in pieces]
        # Nodes on the way to the current piece: last token and its length, by depth.
        last, size, before = [-1], [0], b""
        for place in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece = pieces[place]
            depth = 0
            for a, b in zip(before, piece, strict=False):
                if a != b:
                    break
                depth += 1
            del last[depth + 1:], size[depth + 1:]
            for end in range(depth + 1, len(piece) + 1):
                for start in range(max(0, end - longest), end):
                    token = numbers.get(piece[start:end])
                    if token is not None and (not start or may_follow(last[start], token)):
                        last.append(token)
                        size.append(end - start)
                        break
            end, tokens = len(piece), results[place]
            while end:
                tokens.append(last[end])
                end -= size[end]
            tokens.reverse()
            before = piece
        return results

    @cached_property
    def codes(self) -> PieceCodes:
        return PieceCodes(self.encode)


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file on the driver; operators send it to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _without(df: DataFrame, *columns: str) -> tuple[list[str], str]:
    kept = [f for f in df.schema.fields if f.name not in columns]
    return [f.name for f in kept], "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Replace the column ``text`` by ``tokens``, an array of token numbers."""
    ship_package(docs.sparkSession)
    source = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keep, schema = _without(docs, text, tokens)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(source.value)
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(text)):
                pieces = find_pieces(block, vocab.specials)
                begins, counts = vocab.codes.look_up(block, pieces)
                ends = np.concatenate([[0], np.cumsum(counts)])
                flat = vocab.codes.tokens[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
                lists = pa.ListArray.from_arrays(pa.array(ends[pieces.bounds].astype(np.int32)), pa.array(flat))
                part = batch.slice(at, len(lists))
                at += len(lists)
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), lists], [*keep, tokens])

    return docs.select(*keep, text).mapInArrow(encoded, f"{schema}`{tokens}` array<int>")


def decode(encoded: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Add the column ``text``, which the token numbers stand for; bytes that are not UTF-8 become U+FFFD."""
    ship_package(encoded.sparkSession)
    source = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    keep, schema = _without(encoded, text)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _vocabulary(source.value).bytes
        for batch in batches:
            column = batch.column(tokens)
            for at in range(0, len(column), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = [b"".join(map(spelled.__getitem__, row.values.to_numpy())).decode("utf-8", "replace") if row.is_valid else None
                         for row in part.column(tokens)]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), pa.array(texts, pa.string())], [*keep, text])

    return encoded.select(*keep).mapInArrow(decoded, f"{schema}`{text}` string")
