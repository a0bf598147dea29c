"""Which tokens of two tokenizers stand for the same text, and how often each pair does.

Both tokenizers cut the same bytes, a space and the text.  Sorted by their start, the
tokens of both are intervals: a group ends where the next start reaches the greatest
end so far, which is where both tokenizers have a border.  Tokens of one group are
linked with each other.  ``align`` computes the groups and links of every document,
``link_counts`` in how many documents each pair of token ids is linked, and
``weigh_links`` the weight that these counts give to a document's links.

The first tokenizer is a byte-level BPE of the ``tokenizers`` library, the second a
``sentencepiece`` model whose pieces have spaces at their start only, so that the
words of a text can be encoded one by one.  Strings of special tokens are plain text.

Null and empty texts have no tokens and no groups, nor have texts that a tokenizer
does not spell in full, such as one with the character U+2581.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerwatch.llm.bpe import byte_letters
from ledgerwatch.llm.pretokens import PieceCodes, Pieces, find_pieces
from ledgerwatch.llm.words import TextBlock, text_blocks
from ledgerwatch.session import materialize, ship_package

# Pairs whose counts every worker gets; rarer ones are joined.
COMMON_PAIRS = 1 << 20
# An id pair is one number: the first id times this plus the second.
SECOND_IDS = 1 << 20
# Token of a text that the tokenizer does not spell in full.
MISSPELT = -1
ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>")


class Aligner:
    """Both tokenizers with the length of each token in bytes."""

    def __init__(self, first: str, second: bytes):
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        letters = byte_letters()
        spelled = {number: len(token) for token, number in self.first.get_vocab().items() if all(c in letters for c in token)}
        self.lengths_a = np.zeros(self.first.get_vocab_size(), np.int64)
        self.lengths_a[list(spelled)] = list(spelled.values())

        self.second = SentencePieceProcessor(model_proto=second)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces with a space after other characters cannot be encoded word by word")
        self.spelled = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.lengths_b = np.array([len(s) for s in self.spelled])
        self.names = np.array([str(i) for i in range(max(len(self.lengths_a), len(names)))], object)
        self.codes_a, self.codes_b = PieceCodes(self._encode_a), PieceCodes(self._encode_b)

    def _encode_a(self, pieces: list[bytes]) -> list[list[int]]:
        encoded = self.first.encode_batch([p.decode() for p in pieces], add_special_tokens=False)
        return [e.ids if self.lengths_a[e.ids].sum() == len(p) else [MISSPELT] for e, p in zip(encoded, pieces, strict=True)]

    def _encode_b(self, pieces: list[bytes]) -> list[list[int]]:
        # The model puts a space before every text; a lone space has no text after it.
        blank = [self.second.piece_to_id("▁")]
        encoded = self.second.encode([p[1:].decode() for p in pieces], num_threads=1)
        tokens = [ids if len(p) > 1 else blank for ids, p in zip(encoded, pieces, strict=True)]
        return [ids if b"".join(map(self.spelled.__getitem__, ids)) == p else [MISSPELT] for ids, p in zip(tokens, pieces, strict=True)]

    def tokens(self, block: TextBlock, codes: PieceCodes, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block and how many each row has."""
        begins, counts = codes.look_up(block, pieces)
        ends = np.concatenate([[0], np.cumsum(counts)])
        return codes.tokens[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])], np.diff(ends[pieces.bounds])

    def align(self, block: TextBlock) -> list[pa.Array]:
        """The columns ``ALIGNED`` of a block whose rows begin with a space or are empty."""
        rows = len(block.offsets) - 1
        ids_a, counts_a = self.tokens(block, self.codes_a, find_pieces(block, {}))
        ids_b, counts_b = self.tokens(block, self.codes_b, _spaced_words(block))
        row_a, row_b = np.repeat(np.arange(rows), counts_a), np.repeat(np.arange(rows), counts_b)
        good = np.ones(rows, bool)
        good[row_a[ids_a == MISSPELT]] = False
        good[row_b[ids_b == MISSPELT]] = False
        ids_a, row_a, ids_b, row_b = ids_a[good[row_a]], row_a[good[row_a]], ids_b[good[row_b]], row_b[good[row_b]]

        ids, rows_of = np.concatenate([ids_a, ids_b]).astype(np.int64), np.concatenate([row_a, row_b])
        side = np.repeat(np.array([0, 1], np.int8), [len(ids_a), len(ids_b)])
        ends = np.concatenate([np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])])
        starts = ends - np.concatenate([self.lengths_a[ids_a], self.lengths_b[ids_b]])
        order = np.lexsort((side, starts))
        reached = np.maximum.accumulate(ends[order])
        group = np.zeros(len(order), np.int64)
        group[1:] = np.cumsum(starts[order][1:] >= reached[:-1])
        # Within a group the tokens of the first tokenizer come first.
        by_side = np.argsort(group * 2 + side[order], kind="stable")
        order, group = order[by_side], group[by_side]
        ids, side, row = ids[order], side[order], rows_of[order]

        n_groups = np.bincount(row[np.diff(group, prepend=-1) > 0], minlength=rows)
        pair_row, pairs, times = _linked_pairs(row, group, side, ids)
        pair_bounds = np.searchsorted(pair_row, np.arange(rows + 1)).astype(np.int32)
        sums = np.concatenate([[0], np.cumsum(times)])
        return [pa.array(np.bincount(row_a, minlength=rows)), pa.array(np.bincount(row_b, minlength=rows)), pa.array(n_groups),
                pa.array(np.diff(sums[pair_bounds])), pa.array(self._spell(ids, side, group, row, rows), pa.string()),
                pa.ListArray.from_arrays(pair_bounds, pairs), pa.ListArray.from_arrays(pair_bounds, times)]

    def _spell(self, ids: np.ndarray, side: np.ndarray, group: np.ndarray, row: np.ndarray, rows: int) -> list[str]:
        """The groups of every row, like ``a1,a2|b1;a3|b2,b3``."""
        parts = np.empty(2 * len(ids), object)
        parts[::2] = self.names[ids]
        after = np.ones(len(ids), np.int64)
        after[:-1] = np.where(group[1:] != group[:-1], 2, np.where(side[1:] != side[:-1], 1, 0))
        after[:-1][row[1:] != row[:-1]] = 3
        after[-1:] = 3
        parts[1::2] = np.array([",", "|", ";", ""], object)[after]
        bounds = 2 * np.searchsorted(row, np.arange(rows + 1))
        return ["".join(parts[low:high].tolist()) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


def _spaced_words(block: TextBlock) -> Pieces:
    """Runs of spaces, each with the text up to the next space."""
    blank = block.data == 0x20
    start = blank.copy()
    start[1:] &= ~blank[:-1]
    start[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(start)
    return Pieces(starts, np.append(starts[1:], len(block.data)), np.full(len(starts), -1), np.searchsorted(starts, block.offsets))


def _counted(*keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct rows of ``keys`` in order, and how often each occurs or the sum of its ``weights``."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    sums = np.arange(len(order) + 1) if weights is None else np.concatenate([[0], np.cumsum(weights[order])])
    return *(k[first] for k in keys), np.diff(sums[np.append(first, len(order))])


def _linked_pairs(row: np.ndarray, group: np.ndarray, side: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, id pair and number of links of every distinct pair.  Equal ids of a group are counted before they are paired."""
    if not len(ids):
        return (np.zeros(0, np.int64),) * 3
    row_of_group = row[np.flatnonzero(np.diff(group, prepend=-1))]
    group_a, first, times_a = _counted(group[side == 0], ids[side == 0])
    group_b, second, times_b = _counted(group[side == 1], ids[side == 1])
    low, high = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, "right")
    partners = high - low
    a = np.repeat(np.arange(len(group_a)), partners)
    b = np.arange(len(a)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(low, partners)
    return _counted(row_of_group[group_a[a]], first[a] * SECOND_IDS + second[b], weights=times_a[a] * times_b[b])


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def align(docs: DataFrame, first: str, second: bytes, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by its tokens' numbers, groups and links; columns named like new ones are replaced too.

    ``first`` is the text of a ``tokenizer.json``, ``second`` the content of a ``.model`` file.
    ``groups`` has the token ids, like ``a1,a2|b1;a3|b2,b3``; ``pairs`` has the distinct
    linked id pairs and ``times`` the number of links of each.
    """
    ship_package(docs.sparkSession)
    source = docs.sparkSession.sparkContext.broadcast((first, second))
    new = [field.split()[0] for field in ALIGNED.split(", ")]
    kept = [f for f in docs.schema.fields if f.name not in (text, *new)]
    keep = [f.name for f in kept]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*source.value)
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                part = batch.slice(block.first, len(block.offsets) - 1)
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), *aligner.align(block)], [*keep, *new])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    spaced = F.when(F.col(text) != "", F.concat(F.lit(" "), text)).alias(text)
    return docs.select(*keep, spaced).mapInArrow(aligned, schema + ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``docs`` (how many documents have it linked) and ``is_best``: no other pair of its first id has more."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")), "pair-counts")
    first = F.expr(f"pair div {SECOND_IDS}").alias("first")
    # One row for each id of the first vocabulary.
    best = counts.groupBy(first).agg(F.max("docs").alias("most"))
    return counts.withColumn("first", first).join(F.broadcast(best), "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("is_best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best``, the links with a best pair, and ``count_sum``, the sum of ``docs`` over all links.

    Few pairs make up most links.  The counts of the ``COMMON_PAIRS`` most common ones go
    to every worker; only the links of all others are moved to their counts.
    ``aligned`` needs a column ``row_id`` that tells its rows apart.  Columns named like new ones are replaced.
    """
    head = counts.orderBy(F.desc("docs"), "pair").limit(COMMON_PAIRS).toPandas().sort_values("pair")
    source = aligned.sparkSession.sparkContext.broadcast((head["pair"].to_numpy(), head["docs"].to_numpy(), head["is_best"].to_numpy(bool)))
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times", "n_best", "count_sum")]
    keep = [f.name for f in kept]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, is_best = source.value
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("pairs")).to_numpy())])
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = []
            for value in (is_best, docs):
                links = np.zeros(len(pairs), np.int64)
                links[found] = value[at[found]] * times[found]
                sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(links)])[bounds])))
            others = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *sums, pa.ListArray.from_arrays(others, rare)],
                                             [*keep, "n_best", "count_sum", "_rare"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    partly = materialize(aligned.mapInArrow(weighed, f"{schema}n_best bigint, count_sum bigint, _rare array<struct<pair:bigint,times:bigint>>"), "common-links")
    rare = (partly.select("row_id", F.inline("_rare")).join(counts, "pair").groupBy("row_id")
            .agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("docs")).alias("_sum")))
    return partly.drop("_rare").join(rare, "row_id", "left").select(
        *keep, (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
