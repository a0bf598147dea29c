"""Quality rules: fixed floor rules, then thresholds that adapt to each language and source.

``text_measures`` reads every text once.  ``adaptive_limits`` sketches each measured
ratio per language and source by the number of rows in every range of values.  The
ranges grow by 1%, so a sketch is small, and sketches merge by adding their numbers:
Spark combines partial ones before the shuffle, a source that holds most of the rows
costs no more than others, and reruns give the same limits.  ``judge`` joins the
limits back and keeps the documents inside them.

A ratio is judged against its own group.  The limit is the upper quartile plus
``spread`` times the distance between the quartiles, plus room for the group's
tail: ``spread`` times the distance from the upper quartile to the 99th
percentile.  Poor documents can make up that tail, so the room has an upper bound;
a quarter of the bound is granted always, because in many groups most values are
equal.

A few rows say little about their group.  So every limit is averaged with the mean
limit of the language, which counts like ``prior_rows`` further rows, and that one
in the same way with the mean limit of all groups.

Null and empty texts have no words and fail.  A null language or source is a
group of its own.  Repeated rows are judged one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerwatch.llm.words import (BLOCK_BYTES, SPACE, TextBlock, find_words, mix, row_of, span_hashes, text_blocks,
                                   window_hashes)
from ledgerwatch.session import materialize, ship_package

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_stutters")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Ratios with an upper limit, and the most room that a group's tail can add to it.
TAIL_ROOM = {"symbols_per_word": 0.1, "dup_lines_per_word": 0.02, "repeat_share": 0.2, "upper_share": 0.1,
             "stutter_share": 0.1, "chars_per_word": 1.0}
SPREAD = 3.0
PRIOR_ROWS = 20
# A range of the sketches ends this much above its start.
RANGE_GROWTH = 1.01


def _count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one, and which equal any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def _within_rows(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(rows + 1))


def measure_block(block: TextBlock) -> dict[str, np.ndarray]:
    """All measures of a block's rows."""
    data, offsets = block.data, block.offsets
    words = find_words(block)
    inside = ~SPACE[data]
    upper = (data >= ord("A")) & (data <= ord("Z"))
    lower = (data >= ord("a")) & (data <= ord("z"))
    ups, lows = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (upper, lower))
    shouted = (ups[words.ends] - ups[words.starts] > 1) & (lows[words.ends] == lows[words.starts])

    cuts = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    starts, ends = cuts[:-1], cuts[1:].copy()
    ends[data[ends - 1] == ord("\n")] -= 1
    filled = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    has_word = filled[ends] > filled[starts]
    starts, ends = starts[has_word], ends[has_word]
    line_bounds = np.searchsorted(starts, offsets)
    later, _ = _repeats(_within_rows(span_hashes(data, starts, ends), row_of(line_bounds)))

    hashes = span_hashes(data, words.starts, words.ends)
    stutters = np.zeros(len(hashes), bool)
    stutters[1:] = hashes[1:] == hashes[:-1]
    stutters[words.bounds[:-1][words.bounds[:-1] < len(hashes)]] = False
    windows, at = window_hashes(hashes, words.bounds, REPEAT_WINDOW)
    _, shared = _repeats(_within_rows(windows, row_of(words.bounds)[at]))
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, at[shared], 1)
    np.add.at(change, at[shared] + REPEAT_WINDOW, -1)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": _count(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _count(SYMBOLS[data], offsets),
        "n_dup_lines": _count(later, line_bounds),
        "n_repeat_words": _count(np.cumsum(change[:-1]) > 0, words.bounds),
        "n_upper_words": _count(shouted, words.bounds),
        "n_stutters": _count(stutters, words.bounds),
    }


def text_measures(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source"),
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns of ``keep`` with one long column per measure of ``MEASURES``."""
    ship_package(docs.sparkSession)
    chosen = docs.select(*keep, F.col(text).alias("_text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [measure_block(b) for b in text_blocks(batch.column("_text"), block_bytes)]
            if blocks:
                arrays = [pa.array(np.concatenate([b[m] for b in blocks]).astype(np.int64)) for m in MEASURES]
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *arrays], [*keep, *MEASURES])

    return chosen.mapInArrow(measured, StructType([*chosen.schema.fields[:-1], *(StructField(m, LongType()) for m in MEASURES)]))


def base_failed() -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "dup_lines_per_word": F.col("n_dup_lines") / words,
            "repeat_share": F.col("n_repeat_words") / words, "upper_share": F.col("n_upper_words") / words,
            "stutter_share": F.col("n_stutters") / words,
            "chars_per_word": F.col("word_chars") / words}


def value_counts(measures: DataFrame) -> DataFrame:
    """The sketches: ``rows`` per ``lang``, ``source``, ``ratio`` and ``value``, the end of a range of values."""
    listed = F.explode(F.array(*(F.struct(F.lit(name).alias("ratio"), ratio.alias("exact")) for name, ratio in ratios().items())))
    step = F.when(F.col("item.exact") > 0, F.ceil(F.log(F.col("item.exact")) / math.log(RANGE_GROWTH))).cast("int")
    counts = (measures.where(~base_failed()).select("lang", "source", listed.alias("item"))
              .groupBy("lang", "source", "item.ratio", step.alias("step")).agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("lang", "source", "ratio", "rows", F.coalesce(F.pow(F.lit(RANGE_GROWTH), "step"), F.lit(0.0)).alias("value"))


def adaptive_limits(measures: DataFrame, spread: float = SPREAD, prior_rows: int = PRIOR_ROWS) -> DataFrame:
    """One row per language and source with ``limit_<ratio>``."""
    group = Window.partitionBy("lang", "source", "ratio")
    upto = F.sum("rows").over(group.orderBy("value"))
    ranked = value_counts(measures).withColumns({"upto": upto, "total": F.sum("rows").over(group)})
    low, high, tail = (F.min(F.when(F.col("upto") >= share * F.col("total"), F.col("value"))) for share in (0.25, 0.75, 0.99))
    quantiles = ranked.groupBy("lang", "source", "ratio").agg(
        F.max("total").alias("total"), low.alias("low"), high.alias("high"), tail.alias("tail"))
    most = F.element_at(F.create_map(*(F.lit(x) for item in TAIL_ROOM.items() for x in item)), F.col("ratio"))
    room = F.least(F.greatest(spread * (F.col("tail") - F.col("high")), most / 4), most)
    # Decimal sums do not depend on the order of their rows.
    own = (F.col("high") + spread * (F.col("high") - F.col("low")) + room).cast("decimal(18,6)")
    limits = materialize(quantiles.select("lang", "source", "ratio", "total", own.alias("own")), "group-limits")

    mean = (F.sum(F.col("own") * F.col("total")).cast("double") / F.sum("total")).alias("mean")
    by_lang = limits.groupBy(F.col("lang").alias("_lang"), F.col("ratio").alias("_ratio")).agg(mean, F.sum("total").alias("lang_total"))
    overall = limits.groupBy(F.col("ratio").alias("_all_ratio")).agg(mean.alias("all_mean"))

    def averaged(value: str, rows: str, prior: Column) -> Column:
        return (F.col(value) * F.col(rows) + prior * prior_rows) / (F.col(rows) + prior_rows)

    # One row per ratio, and one per ratio and language.
    joined = (limits.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("ratio") == F.col("_ratio")))
              .join(F.broadcast(overall), F.col("ratio") == F.col("_all_ratio")))
    smooth = averaged("own", "total", averaged("mean", "lang_total", F.col("all_mean")))
    return joined.groupBy("lang", "source").agg(
        *(F.max(F.when(F.col("ratio") == name, F.round(smooth, 6))).alias(f"limit_{name}") for name in TAIL_ROOM))


def judge(measures: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the measures."""
    named = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measures.join(named, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    inside = F.lit(True)
    for name, ratio in ratios().items():
        inside &= F.coalesce(ratio <= F.col(f"limit_{name}"), F.lit(True))
    return joined.select(*measures.columns, base_failed().alias("base_failed"), (~base_failed() & inside).alias("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``)."""
    measures = materialize(text_measures(docs), "text-measures")
    return judge(measures, adaptive_limits(measures))
