"""Token counts as the ``tokenizers`` library gives them, for texts of any length.

A huge text is counted in chunks that overlap.  Each chunk is cut into pieces on
its own, and the cuts near its ends may be wrong.  Cutting only ever looks ahead,
though: from a cut that is right, the rest of a chunk is cut as in the whole text.
So two neighbours are joined at a cut that both have in their overlap and that
lies so far before the end of the first that it must be right there.  If there is
none, for example inside an endless word, the overlap is doubled.  Memory depends
on the chunk, not on the text, as long as the text has any cut at all.

Every distinct piece is encoded by the library once per worker.  Null and empty
texts have no bytes and no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerwatch.llm.pretokens import PieceCodes, Pieces, find_pieces
from ledgerwatch.llm.words import TextBlock, text_blocks
from ledgerwatch.session import ship_package

CHUNK_BYTES = 1 << 18
OVERLAP_BYTES = 1 << 10


class Counter:
    """Counts tokens with the tokenizer of a ``tokenizer.json`` text that splits text as byte-level BPE does."""

    def __init__(self, source: str, chunk_bytes: int = CHUNK_BYTES, overlap_bytes: int = OVERLAP_BYTES):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = {t.content: number for number, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.margin = max([1, *(len(s.encode()) for s in self.specials)])
        self.codes = PieceCodes(self._encode)
        self.chunk_bytes, self.overlap_bytes = chunk_bytes, overlap_bytes

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        texts = [p.decode("utf-8", "replace") for p in pieces]
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count_rows(self, block: TextBlock) -> np.ndarray:
        """Tokens of every row of a block."""
        if len(block.offsets) == 2 and len(block.data) > self.chunk_bytes:
            return np.array([self.count_huge(block.data)])
        pieces = find_pieces(block, self.specials)
        sums = np.concatenate([[0], np.cumsum(self.codes.look_up(block, pieces)[1])])
        return sums[pieces.bounds[1:]] - sums[pieces.bounds[:-1]]

    def _chunk(self, data: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Cuts of ``data[start:end]`` as places in ``data``, and the tokens before each."""
        part = TextBlock(0, data[start:end], np.array([0, end - start]))
        pieces: Pieces = find_pieces(part, self.specials)
        return pieces.starts + start, np.concatenate([[0], np.cumsum(self.codes.look_up(part, pieces)[1])])

    def count_huge(self, data: np.ndarray) -> int:
        """Tokens of one long text, given as bytes."""
        def character(at: int) -> int:
            at = min(at, len(data))
            while at < len(data) and data[at] & 0xC0 == 0x80:
                at += 1
            return at

        total, begin, joined, overlap = 0, 0, 0, self.overlap_bytes
        while True:
            following = character(begin + self.chunk_bytes)
            end = character(following + overlap)
            cuts, sums = self._chunk(data, begin, end)
            first = np.searchsorted(cuts, joined)
            if end >= len(data):
                return int(total + sums[-1] - sums[first])
            # The last two cuts before a special string that the end may have torn can be wrong.
            sure = cuts[cuts <= end - self.margin][:-2]
            ahead, _ = self._chunk(data, following, end)
            common = np.intersect1d(sure[sure > joined], ahead)
            if not len(common):
                overlap *= 2
                continue
            total += int(sums[np.searchsorted(cuts, common[0])] - sums[first])
            joined, begin, overlap = int(common[0]), following, self.overlap_bytes


@lru_cache(maxsize=2)
def _counter(source: str) -> Counter:
    return Counter(source)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``n_bytes`` and ``n_tokens``; ``tokenizer`` is the text of a ``tokenizer.json``."""
    ship_package(docs.sparkSession)
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [f for f in docs.schema.fields if f.name not in (text, "n_bytes", "n_tokens")]
    keep = [f.name for f in kept]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(source.value)
        for batch in batches:
            sizes, counts = [], []
            for block in text_blocks(batch.column(text), CHUNK_BYTES):
                sizes.append(np.diff(block.offsets))
                counts.append(counter.count_rows(block))
            if counts:
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(np.concatenate(sizes).astype(np.int64)),
                                                  pa.array(np.concatenate(counts).astype(np.int64))], [*keep, "n_bytes", "n_tokens"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(*keep, text).mapInArrow(counted, f"{schema}n_bytes bigint, n_tokens bigint")
