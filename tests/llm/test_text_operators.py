"""Operators that read texts, against plain Python on small rows with odd cases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import bpe, fingerprints, quality, similar, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"
TEXTS = [None, "", " \n\t", "one", "One", "a b c d e f", "x " * 40, "é" * 3000, "same line\nother\nsame line\n", "Ünï cödé 漢字 # $ words\x1fhere"]


def rows_of(texts):
    return [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_measures_match_plain_counts(spark):
    got = {r.doc_id: r for r in quality.text_measures(spark.createDataFrame(rows_of(TEXTS), SCHEMA), block_bytes=64).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_limits_follow_the_group(spark):
    # Made-up texts: plain ones, and one full of symbols.
    rng = random.Random(1)
    plain = [" ".join(f"w{rng.randrange(9999)}" for _ in range(50)) for _ in range(60)]
    docs = spark.createDataFrame(rows_of([*plain, "### ".join(plain[0].split()), "too short"]), SCHEMA)
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(docs).collect()}
    assert all(kept[i] for i in range(60)) and not kept[60] and not kept[61]
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_quality_limits_differ_between_sources(spark):
    # Made-up texts: one source writes short words, the other long ones and a symbol in every tenth.
    rng = random.Random(3)

    def words(length, every=0):
        return " ".join(("#" if every and k % every == 0 else "") + "".join(rng.choices("abcdefgh", k=length + k % 2)) for k in range(60))

    rows = [(i, words(4), "en", "short") if i % 2 else (i, words(9, 10), "en", "long") for i in range(600)]
    odd = [(600, words(7), "en", "short"), (601, words(4, 10), "en", "short"), (602, words(9, 10), "en", "long"), (603, words(9, 3), "en", "long")]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert all(kept[i] for i in range(600))
    assert [kept[i] for i in range(600, 604)] == [False, False, True, False]


def plain_components(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(60)]
    texts = list(TEXTS)
    for _ in range(120):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words[:rng.choice([60, 60, 55, 50])]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert got == plain_components(texts)


def test_encoding_matches_library_and_round_trips(spark, vocabulary):
    rng = random.Random(3)
    parts = ["'", "s", "ll", " ", "  ", "\n", "a", "é", "7", "...", "<|endoftext|>", "<|endof", "\x85", "\x1c", "漢字", "👍🏽", "'s", " word"]
    texts = [*TEXTS, *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500))]
    library = Tokenizer.from_str(vocabulary)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.tokens == expected and r.text == (texts[r.doc_id] or "") and counts[r.doc_id] == len(expected)


def test_huge_texts_are_spliced_exactly(vocabulary):
    rng = random.Random(4)
    counter = token_counts.Counter(vocabulary, chunk_bytes=60, overlap_bytes=8)
    parts = ["'", "s", "re", " ", "   ", "\n", "a", "é", "...", "<|endoftext|>", "<|endof", "漢字", " another", "a" * 45]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(30, 200)))
        assert counter.count_huge(np.frombuffer(text.encode(), np.uint8)) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_winnowing_keeps_rightmost_least_hashes(spark):
    texts = [*TEXTS, "the quick brown fox jumps over the lazy dog and runs from the other dogs " * 3]
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(fingerprints.WORD_PATTERN), F.lit(0))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).select(words.alias("words"), fingerprints.winnow(F.col("text")).alias("kept"))
    for r in docs.select("words", "kept", F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 5))).alias("all")).collect():
        grams = r["all"][:max(len(r.words) - 4, min(len(r.words), 1))]
        expected = []
        for start in range(max(len(grams) - 7, min(len(grams), 1))):
            window = grams[start:start + 8]
            least = min(h >> 31 for h in window)
            at = start + max(k for k, h in enumerate(window) if h >> 31 == least)
            if at not in expected:
                expected.append(at)
        assert [(k.hash, k.position) for k in r.kept] == [(grams[at], at) for at in expected]


def test_short_texts_resemble_their_edited_copies(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(n, " ".join(words[:n]), " ".join(words[:n - n // 3] + ["new"] * (n // 3))) for n in range(3, 60)]
    rows += [(100, " ".join(words[:39]), " ".join(words[:41])), (101, "word", "wora"), (102, "two words", "two woABC")]
    docs = spark.createDataFrame(rows, "n int, text string, edited string")
    like = fingerprints.likeness(fingerprints.text_hashes(F.col("text")), fingerprints.text_hashes(F.col("edited")))
    other = fingerprints.likeness(fingerprints.text_hashes(F.col("text")), fingerprints.text_hashes(F.lit("quite a plain line")))
    assert all(r.like > 0 and r.other == 0 for r in docs.select(like.alias("like"), other.alias("other")).collect())


def test_toxicity_finds_held_out_abuse(spark):
    # Made-up texts: insults stand for abuse, and only some of them are confirmed.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    texts, toxic = [], set()
    for i in range(600):
        words = rng.choices(vocabulary, k=40)
        if i % 6 == 0:
            toxic.add(i)
            words[rng.randrange(40)] = rng.choice(["blockhead", "nitwit"])
        texts.append(" ".join(words))
    docs = spark.createDataFrame(rows_of([*texts, None, ""]), SCHEMA)
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(0, 600, 2)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(scores) == 602 and scores[600].score == scores[601].score < 0.5
    held_out = [i for i in range(600) if scores[i].held_out]
    assert len(held_out) > 60 and all(scores[i].predicted == (i in toxic) for i in held_out)
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_large_group_of_edited_copies_matches_all_pairs(spark):
    # Made-up copies of one text with one or two words replaced: few link with each other, but chains of them do.
    rng = random.Random(11)
    base = [f"w{k}" for k in range(70)]
    texts = []
    for _ in range(260):
        words = list(base)
        for at in rng.sample(range(70), rng.choice([1, 2, 2])):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words[:rng.choice([70, 70, 64])]))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    smallest = list(range(len(texts)))

    def find(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((find(i), find(j)))
                smallest[high] = low
    got = {r.doc_id: r.component_id for r in similar.similar_documents(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert got == {i: find(i) for i in range(len(texts))}


def test_quality_limits_are_the_same_on_every_run(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("".join(rng.choices("abc#", k=rng.randrange(1, 9))) for _ in range(30)), f"l{i % 3}", f"s{i % 5}") for i in range(400)]
    measures = quality.text_measures(spark.createDataFrame(rows, SCHEMA))
    first, again = (sorted(quality.adaptive_limits(m).collect()) for m in (measures, measures.repartition(7)))
    assert first == again and len(first) == 15
