"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and from every ``WINDOW`` neighbouring
hashes the least is kept, the rightmost one on a tie.  Two texts that share a
passage of ``GRAM + WINDOW - 1`` words therefore share a kept hash, wherever the
passage stands; the kept positions tell where it is.

A short text can lose all its kept hashes by one edit.  So ``text_hashes`` adds the
hash of every run of ``SHORT_GRAM`` words for texts with fewer than ``SHORT_WORDS``
words, and of every ``TINY_GRAM`` characters below ``TINY_WORDS`` words.  They come on top of the others: a text just below that length still shares
hashes with one just above it.

All of it is one column expression, so Spark computes it where the text is read.
A text with fewer than ``GRAM`` words has one hash of all its words.  Null and
empty texts keep nothing, and two such fingerprints are alike.  Equal texts have
equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GRAM = 5
WINDOW = 8
SHORT_GRAM = 2
SHORT_WORDS = 40
TINY_GRAM = 3
TINY_WORDS = 8
# Order and position share a number: 33 bits of hash above 31 bits that fall with the position.
_PLACES = (1 << 31) - 1


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``then``."""
    return F.transform(F.array(value), then)[0]


def _runs(items: Column, size: int) -> Column:
    """The first item of every run of ``size`` items; of a shorter list, the first item."""
    return F.slice(items, 1, F.greatest(F.size(items) - (size - 1), F.least(F.size(items), F.lit(1))))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def _run_hashes(words: Column, gram: int) -> Column:
    return F.transform(_runs(words, gram), lambda _, i: F.xxhash64(F.slice(words, i + 1, gram)))


def _winnow_words(words: Column, gram: int, window: int) -> Column:
    def keep(grams: Column) -> Column:
        ranked = F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(F.lit(_PLACES) - i))
        return _let(ranked, lambda ranks: F.transform(
            F.array_distinct(F.transform(_runs(ranks, window), lambda _, i: F.array_min(F.slice(ranks, i + 1, window)))),
            lambda r: _let((F.lit(_PLACES) - r.bitwiseAND(F.lit(_PLACES))).cast("int"), lambda at: F.struct(
                F.get(grams, at).alias("hash"), at.alias("position")))))

    return _let(_run_hashes(words, gram), keep)


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of ``(hash, position)``, position being the first word's, from 0."""
    return _let(_words(text), lambda words: _winnow_words(words, gram, window))


def hashes(fingerprint: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda f: f["hash"]))


def text_hashes(text: Column) -> Column:
    """The distinct hashes that tell how like a text is to others, short texts included."""
    def every(words: Column) -> Column:
        none = F.array().cast("array<bigint>")
        short = F.when(F.size(words) < SHORT_WORDS, _run_hashes(words, SHORT_GRAM)).otherwise(none)
        characters = F.filter(F.split(F.array_join(words, " "), ""), lambda c: c != "")
        tiny = F.when(F.size(words) < TINY_WORDS, _let(characters, lambda cs: _run_hashes(cs, TINY_GRAM))).otherwise(none)
        return F.array_distinct(F.concat(hashes(_winnow_words(words, GRAM, WINDOW)), short, tiny))

    return _let(_words(text), every)


def as_text(kept: Column) -> Column:
    """Kept hashes as hexadecimal text."""
    return F.array_join(F.transform(kept, lambda h: F.lower(F.hex(h))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of kept hashes that two documents have in common, from 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    total = F.size(left) + F.size(right) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)
