"""Spelling variants: frequent words that differ from a much more frequent one by a single character.

Words are found in each other's neighbourhood through an index of grams of variable length:

* the dictionary of grams has the longer grams only where a shorter one occurs in many
  words, and leaves rare ones out; its size is bounded;
* a word is cut into the longest grams that begin at each place, without those that lie
  inside another one;
* one edit changes only some of a word's grams.  From the dictionary follows how many at
  most, so two near words share one of that many and one more of their rarest grams.  Only
  these enter the lists of the index;
* words that meet in a list and are about equally long are compared.

Any dictionary gives the same result; it only decides how long the lists are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import materialize, ship_package

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent as a variant its form must be.
FORM_RATIO = 5
SHORTEST, LONGEST = 3, 5
# A gram is extended if it has more than one in this many of all gram places.
FREQUENT_GRAMS = 1 << 13
# An extension is kept if it has at least this part of the places of a gram that is extended.
RARE_PART = 8
# Words are padded so that no single edit can touch all their grams.
PADDING = LONGEST - MIN_LENGTH // 2
BEFORE, AFTER = "\x02", "\x03"


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences; A-Z count as a-z."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({WORD})"))).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (runs.where(F.length("run") >= min_length).groupBy(word.alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def padded(word: str) -> str:
    return BEFORE * PADDING + word + AFTER * PADDING


class Grams:
    """A dictionary of grams with their frequencies.  Grams of the shortest length belong to it even if not listed."""

    def __init__(self, frequencies: dict[str, int]):
        self.frequencies = frequencies
        self.heads = {gram[:k] for gram in frequencies for k in range(1, len(gram))}
        self.tails = {gram[-k:] for gram in frequencies for k in range(1, len(gram))}

    def cut(self, text: str) -> list[tuple[int, int]]:
        """Where the grams of a padded word begin and end."""
        spans, reached = [], 0
        for start in range(len(text) - SHORTEST + 1):
            end = next((end for end in range(min(start + LONGEST, len(text)), start + SHORTEST, -1) if text[start:end] in self.frequencies),
                       start + SHORTEST)
            if end > reached:
                spans.append((start, end))
                reached = end
        return spans

    def affected(self, text: str, spans: list[tuple[int, int]]) -> int:
        """How many of the grams a single edit of the word can change at most."""
        least = len(spans)
        for left in range(PADDING, len(text) - PADDING + 1):
            # Grams from here on may have reached into the edited place, or may do so afterwards.
            first = next((k for k in range(max(left - LONGEST + 1, 0), left) if left - k < SHORTEST or text[k:left] in self.heads), left)
            before = sum(start < first for start, _ in spans)
            # An insertion keeps the next character, other edits don't.
            for right in (left, left + 1):
                last = next((k for k in range(min(right + LONGEST - 1, len(text)), right, -1)
                             if k - right < SHORTEST or text[right:k] in self.tails), right)
                least = min(least, before + sum(start >= right and end > last for start, end in spans))
        return len(spans) - least

    def lists(self, word: str) -> list[str]:
        """The rarest grams of a word, of which it shares at least one with every near word."""
        text = padded(word)
        spans = self.cut(text)
        seen: Counter[str] = Counter()
        ordered = []
        for start, end in spans:
            gram = text[start:end]
            # A gram that occurs again is another one.
            ordered.append((self.frequencies.get(gram, 0), gram, seen[gram]))
            seen[gram] += 1
        return [f"{gram}{again or ''}" for _, gram, again in sorted(ordered)[:self.affected(text, spans) + 1]]


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Grams and the number of their places in ``words``, pruned by frequency.

    At most ``FREQUENT_GRAMS * RARE_PART`` grams of each length reach the driver.
    """
    text = F.concat(F.lit(BEFORE * PADDING), "word", F.lit(AFTER * PADDING))

    def grams(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text) - length + 1), lambda at: F.substring(text, at, F.lit(length)))

    places = words.select(F.sum(F.length(text)).alias("places")).first()["places"] or 0
    every = words.select(F.explode(F.concat(*(grams(k) for k in range(SHORTEST, LONGEST + 1)))).alias("gram"))
    counts = every.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * FREQUENT_GRAMS * RARE_PART >= places)
    found = {row["gram"]: row["n"] for row in counts.toLocalIterator()}
    return {gram: n for gram, n in found.items() if len(gram) == SHORTEST or found[gram[:-1]] * FREQUENT_GRAMS > places}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that one inserted, deleted or replaced character tells apart, in both directions.

    Columns: ``word``, ``n``, ``near``, ``near_n``.  All words must have at least ``MIN_LENGTH`` characters.
    """
    spark = words.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(gram_dictionary(words))

    def listed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams(shared.value)
        for frame in frames:
            yield frame.assign(list=[grams.lists(word) for word in frame["word"]])

    index = materialize(words.select("word", "n").mapInPandas(listed, "word string, n long, list array<string>")
                        .select("word", "n", F.explode("list").alias("list"), F.length("word").alias("size")), "gram-lists")
    # Words meet at the length of the shorter one.
    one = index.select("list", "size", F.col("word").alias("a"), F.col("n").alias("n_a"))
    other = index.select("list", F.explode(F.array("size", F.col("size") - 1)).alias("size"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    near = (F.levenshtein("a", "b", 1) == 1) & ((F.length("b") > F.col("size")) | (F.col("a") < F.col("b")))
    met = one.join(other.withColumnRenamed("list", "other").withColumnRenamed("size", "other_size"),
                   (F.col("list") == F.col("other")) & (F.col("size") == F.col("other_size")) & near)
    pairs = materialize(met.select("a", "n_a", "b", "n_b").distinct(), "near-words")
    return reduce(DataFrame.unionByName, [
        pairs.select(F.col(x).alias("word"), F.col(f"n_{x}").alias("n"), F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n"))
        for x, y in ("ab", "ba")])


def spelling_variants(words: DataFrame) -> DataFrame:
    """The form of each of ``words`` (``word``, ``n``), and the root to which the forms of forms lead.

    The form is the most frequent near word, the first one among equals, if it is
    ``FORM_RATIO`` times as frequent as the word; otherwise null.  A word without a
    form is its own root.  ``n_near`` counts near words, ``form_n`` is the count of the form.
    """
    words = materialize(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    named = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")
    # Each step doubles the way; counts grow along it, so it is short.
    steps = materialize(named.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        steps = moved.drop("further")
        if moved.where("further IS NOT NULL").isEmpty():
            break
    return named.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
