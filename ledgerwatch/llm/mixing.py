"""Mixing sources to target weights by dependent rounding.

``source_targets`` says how many words the mix should take from each source;
``mix`` turns the targets into whole copies of documents.  Every document of a
source is wanted the same number of times, for example 1.4: once for certain
and once more with a chance of 0.4.  Independent draws would miss the target by
chance.  The pivotal method instead lets two documents trade: a random one of
the two gains expected words and the other loses as many, until one of them is
in or out for good.  The sum of expected words never changes and neither does
any document's chance, so a source misses its target by half a document at most.

Documents trade inside small groups.  What a group leaves open, at most one
document, meets the leftovers of other groups one level up, so the work is a
reduction tree of a few shuffles in which no group grows with its source.  The
random numbers are hashes of document ids and levels: reruns agree, also after
an executor is lost.

Empty and null texts have size 0 and are taken as they are, with no words.
Null sources are one source, the last in order.  Rows of a source that share an id
are one document: they are taken equally often.  An empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
# Documents that trade in one group, on average.
GROUP_ROWS = 32


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MAX_COPIES) -> DataFrame:
    """One row per source with its ``source_size`` and ``target`` in words.

    Sources in code-point order weigh ``weights``, repeating.  Together they get
    ``share`` of all words; none gets more than ``most`` times its own, and the
    excess goes to the others by weight.  The share per unit of weight that
    results is found in one pass over the sources by how early they fill up.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    full = most * F.col("source_size")
    by_fill = Window.orderBy(full / F.col("weight"), "source")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    ranked = per_source.withColumn("weight", weight).withColumn("level", level).withColumn("full", full)
    unfilled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))).over(everything)
    return ranked.select("source", "source_size", "source_rows",
                         F.least(F.col("full").cast("double"), F.coalesce(unfilled * F.col("weight"), F.col("full"))).alias("target"))


def _trade(left: Column, right: Column, level: int) -> Column:
    """Trade expected words between two open documents; the result is ``(left, right)``.

    ``chance`` is what is still open of a document.  The pair moves along the
    line of equal expected words to one of its two ends, with odds that keep
    both chances right on average.
    """
    draw = F.pmod(F.xxhash64(left["doc_id"], right["doc_id"], F.lit(level)), F.lit(1 << 40)) / float(1 << 40)
    # Words that may move to the left document, and to the right one.
    gain = F.least((1 - left["chance"]) * left["size"], right["chance"] * right["size"])
    loss = F.least(left["chance"] * left["size"], (1 - right["chance"]) * right["size"])
    moved = F.when(draw * (gain + loss) < loss, gain).otherwise(-loss)

    def after(doc: Column, change: Column) -> Column:
        chance = doc["chance"] + change / doc["size"]
        # The last bits of a sum must not leave a settled document open.
        settled = F.when(chance < 1e-9, 0.0).when(chance > 1 - 1e-9, 1.0).otherwise(chance)
        return F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), settled.alias("chance"))

    return F.struct(after(left, moved).alias("left"), after(right, -moved).alias("right"))


def _is_open(doc: Column) -> Column:
    return (doc["chance"] > 0) & (doc["chance"] < 1)


def _reduce_groups(rows: DataFrame, level: int, last: bool) -> DataFrame:
    """Let the open documents of each group trade until at most one of them is open."""
    entry = F.struct("doc_id", "size", "chance")
    members = rows.groupBy("source", "group").agg(F.array_sort(F.collect_list(entry)).alias("members"))
    kind = "struct<doc_id:bigint,size:bigint,chance:double>"
    start = F.struct(F.element_at("members", 1).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))

    def meet(state: Column, doc: Column) -> Column:
        pair = F.transform(F.array(_trade(state["open"], doc, level)), lambda p: F.struct(
            F.when(_is_open(p["left"]), p["left"]).otherwise(p["right"]).alias("open"),
            F.when(_is_open(p["left"]), p["right"]).otherwise(p["left"]).alias("done")))[0]
        both = F.transform(F.array(pair), lambda p: F.struct(
            p["open"].alias("open"), F.concat(state["done"], F.array(p["done"])).alias("done")))[0]
        # A document that was settled when it came to trade leaves the newcomer open.
        return F.when(_is_open(state["open"]), both).otherwise(
            F.struct(doc.alias("open"), F.concat(state["done"], F.array(state["open"])).alias("done")))

    folded = members.select("source", F.aggregate(F.slice("members", 2, F.size("members")), start, meet).alias("state"))
    every = folded.select("source", F.explode(F.concat("state.done", F.array("state.open"))).alias("doc")).select("source", "doc.*")
    if not last:
        return every
    # One document per source may stay open; it goes to the nearer side.
    return every.withColumn("chance", F.round("chance"))


def _grouped(rows: DataFrame, groups: Column, level: int) -> DataFrame:
    return rows.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.greatest(groups.cast("long"), F.lit(1))))


def mix(sizes: DataFrame, targets: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Copies of every document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``targets`` is the result of
    ``source_targets``, a row per source.
    """
    named = targets.withColumnRenamed("source", "_source")
    wanted = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "wanted", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0)))
    whole = F.floor(F.col("wanted") + 1e-9)
    wanted = materialize(wanted.withColumn("whole", whole).withColumn("chance", F.greatest(F.col("wanted") - whole, F.lit(0.0))),
                         "mix-wanted")
    is_open = (F.col("chance") > 1e-9) & (F.col("size") > 0)
    rows = wanted.where(is_open).groupBy("source", "doc_id").agg(
        F.sum("size").alias("size"), F.max("chance").alias("chance"), F.max("source_rows").alias("source_rows"))
    most = targets.agg(F.max("source_rows")).first()[0] or 1
    levels = max(1, math.ceil(math.log(max(most, 2), group_rows)))
    settled = []
    groups = F.ceil(F.col("source_rows") / group_rows)
    for level in range(levels):
        last = level == levels - 1
        grouped = _grouped(rows, F.lit(1) if last else groups, level)
        reduced = materialize(_reduce_groups(grouped, level, last), "mix-level")
        settled.append(reduced.where((F.col("chance") == 0) | (F.col("chance") == 1)))
        rows = reduced.where((F.col("chance") > 0) & (F.col("chance") < 1))
        if not last:
            named = targets.select(F.col("source").alias("_source"), "source_rows")
            rows = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            groups = F.ceil(F.col("source_rows") / group_rows ** (level + 2))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    extra = extra.select(F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.col("chance").cast("long").alias("extra"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return wanted.join(extra, same, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies"))


def mix_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Copies of every document of ``docs`` under the default weights."""
    sizes = materialize(docs.select("doc_id", "source", word_count(text).alias("size")), "mix-sizes")
    return mix(sizes, materialize(source_targets(sizes), "mix-targets"))
