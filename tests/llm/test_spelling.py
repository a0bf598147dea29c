"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from ledgerwatch.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k:] == b[k + 1:] or (len(a) == len(b) and a[k + 1:] == b[k + 1:]))


def made_up_words(rng, count):
    """Words over few letters, so that many are near each other, with copies that have one edit."""
    words = set()
    while len(words) < count:
        word = "".join(rng.choices("abé", k=rng.randrange(6, 12))) if rng.random() < 0.5 or not words else rng.choice(sorted(words))
        at = rng.randrange(len(word))
        words.add(rng.choice([word, word[:at] + "c" + word[at:], word[:at] + "c" + word[at + 1:], word[:at] + word[at + 1:] if len(word) > 6 else word]))
    return sorted(words)


def test_variants_match_all_pairs(spark):
    rng = random.Random(7)
    counts = {word: rng.choice([5, 6, 30, 200, 5000]) for word in made_up_words(rng, 500)}
    near = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * counts[word]:
            forms[word] = best

    def root(word):
        while word in forms:
            word = forms[word]
        return word

    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert forms and len(got) == len(counts)
    for word, n in counts.items():
        r = got[word]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (n, len(near[word]), forms.get(word), counts.get(forms.get(word)), root(word))


def test_near_words_share_a_list_with_any_dictionary():
    rng = random.Random(3)
    words = made_up_words(rng, 300)
    places = Counter(spelling.padded(w)[k:k + length] for w in words for length in range(3, 6) for k in range(len(w) + 2 * spelling.PADDING - length + 1))
    for share in (0.0, 0.2, 0.7, 1.0):
        grams = spelling.Grams({gram: n for gram, n in places.items() if rng.random() < share})
        lists = {word: set(grams.lists(word)) for word in words}
        assert all(lists[a] & lists[b] for a, b in combinations(words, 2) if one_edit_apart(a, b))


def test_words_are_counted_without_case(spark):
    texts = [None, "", "Straße straße STRASSE", "straße, straßE! 123straße", "short Short short short short", "École école É" + "cole"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs, min_count=1).collect()}
    assert got == {"straße": 5, "strasse": 1}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).collect() == []
