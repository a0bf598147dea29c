"""Language of web pages from several pieces of evidence.

The text speaks through the letter trigrams of each language.  The page's own
markup may declare a language, its address ends in a suffix, and other pages of
the same host tend to share its language.  ``identify`` adds the logarithms of
these likelihoods, as Bayes' rule does for independent evidence:

* trigram counts come from documents of known language, in one grouped sum;
* how far a declaration or a suffix can be trusted is counted from the pages
  themselves, by what their texts alone say;
* a host's prior is its own language mix, smoothed towards that of its parent
  domain, which is smoothed towards that of all pages.

Neighbouring trigrams are not independent, so the text counts with the weight
of ``TEXT_EVIDENCE`` trigrams at most.  A page without text, declaration and
address gets the overall most frequent language.  Null languages teach nothing.
Repeated pages are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.urls import parse
from ledgerwatch.llm.words import LOWER_CODES, mix, text_blocks
from ledgerwatch.session import materialize, ship_package

TRIGRAM_BITS = 14
TEXT_EVIDENCE = 40.0
SMOOTHING = 5.0


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of a block, and the bounds of its rows."""
    codes = LOWER_CODES[data]
    count = max(len(codes) - 2, 0)
    numbers = mix(codes[:count] + codes[1:count + 1] * np.uint64(3) + codes[2:count + 2] * np.uint64(9))
    return (numbers >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64), np.minimum(offsets, count)


def trigram_model(docs: DataFrame) -> pd.DataFrame:
    """Log-likelihood of every trigram number (rows) per language (columns), from ``lang`` and ``text``."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for block in text_blocks(batch.column("text")):
                numbers, bounds = _trigrams(block.data, block.offsets)
                for row in range(len(bounds) - 1):
                    total = totals.setdefault(langs[block.first + row], np.zeros(1 << TRIGRAM_BITS, np.int64))
                    total += np.bincount(numbers[bounds[row]:bounds[row + 1]], minlength=1 << TRIGRAM_BITS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                             ["lang", "trigram", "n"])

    known = docs.where("lang IS NOT NULL").select("lang", "text")
    counts = (known.mapInArrow(counted, "lang string, trigram long, n long").groupBy("lang", "trigram")
              .agg(F.sum("n").alias("n")).toPandas())
    table = counts.pivot(index="trigram", columns="lang", values="n").reindex(range(1 << TRIGRAM_BITS)).fillna(0) + 0.5
    return np.log(table / table.sum())


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles and tags."""
    return F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The language that the page's ``html`` element declares, without region; null if none."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))


def text_evidence(pages: DataFrame, model: pd.DataFrame) -> DataFrame:
    """Replace ``text`` by ``evidence``, the log-likelihood of each language of ``model``."""
    ship_package(pages.sparkSession)
    keep = [c for c in pages.columns if c != "text"]
    table = np.ascontiguousarray(model.to_numpy())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = np.zeros((batch.num_rows, table.shape[1]))
            for block in text_blocks(batch.column("text")):
                numbers, bounds = _trigrams(block.data, block.offsets)
                for k in range(table.shape[1]):
                    sums = np.concatenate([[0.0], np.cumsum(table[numbers, k])])
                    total = sums[bounds[1:]] - sums[bounds[:-1]]
                    evidence[block.first:block.first + len(total), k] = total * np.minimum(
                        1.0, TEXT_EVIDENCE / np.maximum(np.diff(bounds), 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(list(evidence), pa.list_(pa.float64()))],
                                             [*keep, "evidence"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "text")
    return pages.mapInArrow(scored, f"{schema}, evidence array<double>")


def _best(evidence: Column, langs: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, langs)), F.array_position(evidence, F.array_max(evidence)).cast("int"))


def _counts(pages: DataFrame, key: str, langs: list[str]) -> DataFrame:
    """Pages per value of ``key``, as an array with one count per language."""
    return pages.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array(*(F.count_if(F.col("by_text") == lang).cast("double") for lang in langs)).alias(f"{key}_counts"))


def _smoothed(counts: Column, prior: Column) -> Column:
    """Language shares of a group, drawn towards those of its parent when it has few pages."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.when(counts.isNull(), prior).otherwise(
        F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING)))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``lang``, its ``probability``, and what text and markup say alone (``by_text``, ``declared``)."""
    model = trigram_model(docs)
    langs = list(model.columns)
    if not langs:
        return pages.select("page_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("lang", "string"), ("probability", "double"), ("by_text", "string"), ("declared", "string"))))
    host, _ = parse(F.col("url"))
    seen = pages.select("page_id", host.alias("host"), declared_language(F.col("html")).alias("declared"),
                        visible_text(F.col("html")).alias("text"))
    heard = text_evidence(seen, model).select(
        "page_id", "declared", "evidence", F.nullif("host", F.lit("")).alias("host"),
        F.nullif(F.regexp_extract("host", r"[^.]+\.[^.]+$", 0), F.lit("")).alias("domain"),
        F.nullif(F.regexp_extract("host", r"[^.]+$", 0), F.lit("")).alias("suffix"),
        _best(F.col("evidence"), langs).alias("by_text"))
    heard = materialize(heard, "page-evidence")

    overall = heard.agg(*(F.count_if(F.col("by_text") == lang) for lang in langs)).first()
    share = [(n + 1) / (sum(overall) + len(langs)) for n in overall]
    everywhere = F.array(*map(F.lit, share))
    joined = heard
    for key in ("host", "domain", "declared", "suffix"):
        joined = joined.join(_counts(heard, key, langs), key, "left")

    def likelihood(key: str) -> Column:
        """How much likelier each language makes this value of ``key``."""
        return F.zip_with(_smoothed(F.col(f"{key}_counts"), everywhere), everywhere, lambda p, q: F.ln(p / q))

    prior = F.transform(_smoothed(F.col("host_counts"), _smoothed(F.col("domain_counts"), everywhere)), lambda p: F.ln(p))
    total = F.col("evidence")
    for part in (prior, likelihood("declared"), likelihood("suffix")):
        total = F.zip_with(total, part, lambda a, b: a + b)
    fused = joined.withColumn("total", total)
    scale = F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("total")))
    return fused.select("page_id", _best(F.col("total"), langs).alias("lang"), (1 / scale).alias("probability"), "by_text", "declared")
