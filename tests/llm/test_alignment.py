"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import alignment, bpe

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Odd texts, made up: special strings, a character that the second tokenizer takes for a space, no spaces at all.
TEXTS = [None, "", " ", "a", "The unbelievable café", "The unbelievable café", "<|endoftext|> <s> <0x41>", "under▁line", "  two  spaces \n\n ", "ab" * 4000,
         "=" * 333, "漢字かな交じり文 😀", "x\x00y\t", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizers():
    with open(FILES[1], "rb") as file:
        return bpe.read_vocabulary(FILES[0]), file.read()


def plain_groups(texts):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = bpe.byte_letters()
    spelled_a = {number: bytes(letters[c] for c in token) for token, number in first.get_vocab().items() if set(token) <= set(letters)}

    def spelled_b(token):
        piece = second.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(token) else piece.replace("▁", " ").encode()

    for text in texts:
        if not text:
            yield []
            continue
        a = [(token, spelled_a[token]) for token in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(token, spelled_b(token)) for token in second.encode(text)]
        groups, at = [], [0, 0]
        if b"".join(s for _, s in b) == (" " + text).encode():
            ends = [{}, {}]
            for side, tokens in enumerate((a, b)):
                for token, s in tokens:
                    at[side] += len(s)
                    ends[side][at[side]] = token
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[token for end, token in side.items() if start < end <= cut] for side in ends])
                start = cut
        yield groups


@pytest.mark.parametrize("common", [1 << 20, 3])
def test_alignment_matches_plain_walk(spark, tokenizers, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "row_id long, text string, n_best string").repartition(3)
    aligned = alignment.align(docs, *tokenizers)
    got = {r.row_id: r for r in alignment.weigh_links(aligned, alignment.link_counts(aligned)).collect()}
    groups = list(plain_groups(TEXTS))
    links = [Counter((a, b) for one, other in row for a in one for b in other) for row in groups]
    counts = Counter(pair for row in links for pair in row)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    for i, row in enumerate(groups):
        r = got[i]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in row)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(g[0]) for g in row), sum(len(g[1]) for g in row), len(row), links[i].total())
        assert r.n_best == sum(n for pair, n in links[i].items() if counts[pair] == best[pair[0]])
        assert r.count_sum == sum(n * counts[pair] for pair, n in links[i].items())
    assert not got[7].n_groups and got[4].groups == got[5].groups


def test_no_documents(spark, tokenizers):
    docs = spark.createDataFrame([], "row_id long, text string")
    aligned = alignment.align(docs, *tokenizers)
    assert alignment.weigh_links(aligned, alignment.link_counts(aligned)).where(F.lit(True)).collect() == []
