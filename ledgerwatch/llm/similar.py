"""Documents that share most of their word n-grams: an exact Jaccard self-join.

A document's set is its distinct runs of ``SHINGLE`` words, lower-cased; a shorter
text is one run.  Think of the documents as rows and the n-grams as columns of a
sparse matrix: its product with its own transpose counts what two documents share.
The join computes of it only what can matter:

* equal sets are one row;
* two sets with a similarity of t share one of the first ``n - ceil(t * n) + 1``
  n-grams of each in any common order, so only those columns enter.  N-grams that
  a sample of documents shows to be common come last in the order, the others are
  in order of their hashes;
* columns are dealt to blocks.  A block multiplies its part and gives, for every
  column with several rows, the rows whose sizes allow a link;
* two sets need an overlap of ``t / (1 + t) * (n + m)``.  Pairs whose n-grams fall
  into too few equal classes to reach it are dropped first, by short profiles;
  the overlap of the others is counted over their whole sets.

Rows that are linked already need no link of their own.  So each column first
pairs its rows with its smallest one only, then, where that left several components,
with the most central one and with neighbours in the order of their profiles.  This
joins groups of copies without listing all their pairs; afterwards only pairs between
different components are left to test.  Nothing is capped: every link between different components is found.

Sets are told apart by 64-bit hashes.  Null texts and texts without words have
an empty set and are linked with nothing.  Document ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.components import components
from ledgerwatch.llm.words import LOWER_CODES, TextBlock, find_words, mix, row_of, shingles, span_hashes, text_blocks
from ledgerwatch.session import discard, materialize, ship_package

SHINGLE = 5
# Least similarity in percent.
PERCENT = 80
# Documents looked at to learn which n-grams are common, and how many of them must share one.
SAMPLE_ROWS = 20_000
COMMON_ROWS = 4
BLOCK_BYTES = 32 << 20
ENTRY = np.dtype([("column", "<u4"), ("size", "<u4"), ("row", "<i8")])
# Counts that bound from above what two sets share: n-grams by hash value modulo this.
PROFILE = 256
# Classes that the join of pairs compares first; they already tell most unlike sets apart.
FIRST_CLASSES = 64
# Classes by which the rows of a list are put in order.
ORDER_CLASSES = 32
# List ids that a row carries to meet another row once; its smallest ones.
OWN_LISTS = 16
# Passes over neighbours before all remaining pairs are made.
ROUNDS = 2
# Bits of the filter that keeps documents without any candidate from being moved; its size is fixed.
FILTER_BITS = 26


def _sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every row, ascending, and the bounds of the rows."""
    words = find_words(block)
    hashes, bounds = shingles(span_hashes(block.data, words.starts, words.ends, LOWER_CODES), words.bounds, SHINGLE)
    row = row_of(bounds)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(bounds)))


def _set_names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _profiles(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many n-grams of each row fall into each of ``PROFILE`` classes."""
    row = row_of(bounds)
    counts = np.bincount(row * PROFILE + (hashes % np.uint64(PROFILE)).astype(np.int64), minlength=(len(bounds) - 1) * PROFILE)
    return counts.reshape(-1, PROFILE)


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node``, which equal sets have in common (null for an empty set),
    ``profile`` and ``outline``.

    A profile has one byte per class, in which 255 stands for any larger number; an
    outline has the same numbers up to 127 as an array.
    """
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, bounds = _sets(block)
                sizes, profiles = np.diff(bounds), _profiles(hashes, bounds)
                outlines = np.minimum(profiles, 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(sizes)), pa.array(sizes.astype(np.int64)),
                     pa.array(_set_names(hashes, bounds), mask=sizes == 0),
                     pa.array([p.tobytes() for p in np.minimum(profiles, 255).astype(np.uint8)], pa.binary()),
                     pa.array(list(outlines), pa.list_(pa.int8()))], ["doc_id", "n_shingles", "node", "profile", "outline"])

    return docs.select("doc_id", "text").mapInArrow(named, "doc_id long, n_shingles long, node long, profile binary, outline array<tinyint>")


def common_shingles(docs: DataFrame, rows: int) -> np.ndarray:
    """Hashes of n-grams that several documents of a bounded sample share, ascending."""
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("common")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(_sets(block)[0].view(np.int64))], ["shingle"])

    counts = sample.select("text").mapInArrow(listed, "shingle long").groupBy("shingle").count()
    found = counts.where(F.col("count") >= COMMON_ROWS).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def matrix_blocks(docs: DataFrame, common: np.ndarray, blocks: int) -> DataFrame:
    """Matrix entries that can matter, packed: ``block`` and ``entries``.  Equal sets of a task enter once."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = shared.value, set()
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, bounds = _sets(block)
                names, sizes = _set_names(hashes, bounds), np.diff(bounds)
                fresh = np.zeros(len(sizes), bool)
                for row, name in enumerate(names.tolist()):
                    fresh[row] = sizes[row] > 0 and name not in seen
                    seen.add(name)
                row = row_of(bounds)
                at = np.minimum(np.searchsorted(last, hashes), max(len(last) - 1, 0))
                is_common = last[at] == hashes if len(last) else np.zeros(len(hashes), bool)
                order = np.lexsort((is_common, row))
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
                needed = sizes + (-PERCENT * sizes // 100) + 1
                keep = (place < needed[row]) & fresh[row]
                chosen, owner = hashes[order][keep], row[keep]
                entries = np.empty(len(chosen), ENTRY)
                entries["column"], entries["size"], entries["row"] = chosen & np.uint64(0xFFFFFFFF), sizes[owner], names[owner]
                part = ((chosen >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
                by_part = np.argsort(part, kind="stable")
                entries, part = entries[by_part], part[by_part]
                numbers, cuts = np.unique(part, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers.astype(np.int32)), pa.array([e.tobytes() for e in np.split(entries, cuts[1:])] if len(cuts) else [],
                                                                  pa.binary())], ["block", "entries"])

    return docs.select("text").mapInArrow(packed, "block int, entries binary")


LIST_COLUMNS = ("list_id", "row", "size", "head", "head_size")


def multiply_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Columns of a block that have several rows, as ``LIST_COLUMNS``; columns with the same rows once.

    The rows of a column are in order of their sizes.  Each comes with the first one, the head.
    """
    entries = np.frombuffer(b"".join(rows["entries"]), ENTRY)
    entries = entries[np.lexsort((entries["row"], entries["size"], entries["column"]))]
    column, row, size = entries["column"], entries["row"].astype(np.int64), entries["size"].astype(np.int64)
    new = np.ones(len(entries), bool)
    new[1:] = (column[1:] != column[:-1]) | (row[1:] != row[:-1])
    column, row, size = column[new], row[new], size[new]
    starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]])[:len(column)])
    counts = np.diff(np.append(starts, len(column)))
    starts, counts = starts[counts > 1], counts[counts > 1]
    # A list is named by the hash of its rows.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(row.view(np.uint64)), dtype=np.uint64)])
    names, first = np.unique(mix(sums[starts + counts] - sums[starts]).view(np.int64), return_index=True)
    starts, counts = starts[first], counts[first]
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    head = np.repeat(starts, counts)
    return pd.DataFrame(dict(zip(LIST_COLUMNS, (np.repeat(names, counts), row[at], size[at], row[head], size[head]), strict=True)))


def _sizes_allow(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose profiles leave room for enough overlap."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(f"profile_{s}").to_pylist()), np.uint8).reshape(-1, PROFILE) for s in "ab")
            least = np.minimum(left, right)
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            room = (100 + PERCENT) * least.sum(axis=1, dtype=np.int64) >= PERCENT * sizes
            yield batch.select(["a", "b"]).filter(pa.array(room | (least == 255).any(axis=1)))

    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("profile").alias(f"profile_{side}"),
                                        F.col("n_shingles").alias(f"size_{side}")), side)
    return pairs.mapInArrow(bounded, "a long, b long")


def candidate_texts(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """``node`` and ``text`` for the documents of ``owners`` (``doc_id``, ``node``).

    A Bloom filter of fixed size drops most other documents before the join moves
    their texts.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    used = owners.select(F.shiftright(bit, 5).alias("place"), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(doc_id), {1 << FILTER_BITS}) % 32 AS INT))")
                         .alias("bits")).groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    words[used["place"].to_numpy(np.int64)] = used["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            hit = (shared.value[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1
            yield batch.filter(pa.array(hit))

    near = docs.select("doc_id", "text", bit.alias("place")).mapInArrow(passed, "doc_id long, text string, place long")
    return near.join(owners, "doc_id").select("node", "text")


def compared(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``apart``, the n-grams that only one of both sets has, and ``link``; written out."""
    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Both texts of a pair follow each other.
            both = pa.array([t for pair in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)
                             for t in pair], pa.large_string())
            apart, link = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, bool)
            blocks = text_blocks(both)
            sets, sizes = [], []
            for block in blocks:
                hashes, bounds = _sets(block)
                sets.append(hashes)
                sizes.append(np.diff(bounds))
            sizes = np.concatenate(sizes)
            ends = np.concatenate([[0], np.cumsum(sizes)])[::2]
            sets = np.concatenate(sets)
            for i in range(batch.num_rows):
                together = np.sort(sets[ends[i]:ends[i + 1]])
                overlap = int((together[1:] == together[:-1]).sum())
                apart[i] = len(together) - 2 * overlap
                link[i] = 100 * overlap >= PERCENT * (len(together) - overlap)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(apart), pa.array(link)], ["a", "b", "apart", "link"])

    pairs = materialize(pairs, "possible-pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    owners = materialize(nodes.join(used, "node").select("node", "doc_id"), "candidates")
    texts = materialize(candidate_texts(docs, owners), "candidate-texts")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    results = materialize(both.mapInArrow(tested, "a long, b long, apart long, link boolean"), "compared-pairs")
    discard(pairs, owners, texts)
    return results


def placed_rows(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of all lists with their components: ``list_id``, ``row``, ``size``, ``component``; written out."""
    placed = lists.select("list_id", "row", "size").join(labels.withColumnRenamed("node", "row"), "row", "left")
    return materialize(placed.withColumn("component", F.coalesce("component", "row")), "labelled-columns")


def mixed_lists(placed: DataFrame) -> DataFrame:
    """Those lists of ``placed`` whose rows are not yet in one component."""
    mixed = placed.groupBy("list_id").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(mixed.select("list_id"), "list_id")


def central_pairs(mixed: DataFrame, lists: DataFrame, first: DataFrame) -> DataFrame:
    """Pairs of each list's central row with the rows of other components.

    ``first`` has the comparisons with the lists' heads.  Copies with edits of their own in a
    common text are apart by the sum of their edits, and link if that is at most a ninth of
    the sum of their sizes (for 80%).  So the row with the most room, its share of the size
    less its distance from the head, links with every row that links with any other.
    """
    room = (100 - PERCENT) / (100 + PERCENT) * F.col("size") - F.col("apart")
    known = lists.join(first.select(F.col("a").alias("row"), F.col("b").alias("head"), "apart"), ["row", "head"], "left")
    central = known.groupBy("list_id").agg(F.max_by("row", F.struct(room, "row")).alias("centre"))
    placed = mixed.join(central, "list_id")
    centres = placed.where("row = centre").select("list_id", F.struct("size", "component").alias("centre_row"))
    return (placed.join(centres, "list_id").where("component <> centre_row.component").where(_sizes_allow("size", "centre_row.size"))
            .select(F.col("row").alias("a"), F.col("centre").alias("b")))


def neighbour_pairs(mixed: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """Pairs of rows that follow each other in a list and are in different components.

    The rows are in order of a part of their profiles, another one in each turn.  Copies
    edited at the same place lack the same n-grams, so they often stand side by side.
    """
    parts = [F.substring("profile", (2 * turn + k) * PROFILE // (2 * ROUNDS) + 1, ORDER_CLASSES).alias(f"order_{k}") for k in range(2)]
    drawn = mixed.join(nodes.select(F.col("node").alias("row"), *parts), "row")
    pairs = []
    for k in range(2):
        before = F.lag(F.struct("row", "size", "component")).over(Window.partitionBy("list_id").orderBy(f"order_{k}", "row"))
        pairs.append(drawn.withColumn("before", before).where("before.component <> component").where(_sizes_allow("size", "before.size"))
                     .select(F.col("row").alias("a"), F.col("before.row").alias("b")))
    return pairs[0].unionByName(pairs[1])


def crossing_pairs(mixed: DataFrame, nodes: DataFrame) -> DataFrame:
    """All pairs of a list's rows in different components whose outlines leave room for enough overlap.

    In a list, rows of its largest component only meet the rows outside it.
    Rows that share many lists would meet in each.  Every row carries its smallest
    list ids; where two rows have some of these in common, they meet in the first
    of them only.
    """
    own = mixed.groupBy("row").agg(F.slice(F.sort_array(F.collect_list("list_id")), 1, OWN_LISTS).alias("own"))
    largest = (mixed.groupBy("list_id", "component").agg(F.count(F.lit(1)).alias("rows"))
               .groupBy("list_id").agg(F.max_by("component", F.struct("rows", "component")).alias("largest")))
    drawn = mixed.join(nodes.select(F.col("node").alias("row"), "outline"), "row").join(own, "row").join(largest, "list_id")
    one, other = (drawn.select("list_id", *(F.col(c).alias(f"{c}_{side}") for c in ("row", "size", "component", "outline", "own", "largest")))
                  for side in "ab")
    one = one.where("component_a <> largest_a")

    def alike(a: Column, b: Column) -> Column:
        # n-grams that only one of two sets has number at least the sum of these differences, cut at 127 or not.
        apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0), lambda total, n: total + n)
        return (100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("size_a") + F.col("size_b"))

    meeting = F.array_min(F.array_intersect("own_a", "own_b"))
    once = (F.col("component_b") == F.col("largest_b")) | (F.col("component_a") < F.col("component_b"))
    near = ((F.col("component_a") != F.col("component_b")) & once & _sizes_allow("size_a", "size_b")
            & (F.coalesce(meeting, "list_id") == F.col("list_id"))
            & alike(F.slice("outline_a", 1, FIRST_CLASSES), F.slice("outline_b", 1, FIRST_CLASSES))
            & alike(F.col("outline_a"), F.col("outline_b")))
    return (one.withColumnRenamed("list_id", "other_list").join(other, (F.col("other_list") == F.col("list_id")) & near)
            .select(F.col("row_a").alias("a"), F.col("row_b").alias("b")))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with any one of the rows that share an id; only such rows move."""
    repeated = materialize(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id"), "repeated-ids")
    chosen = materialize(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "repeated-documents")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(chosen)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, of every document."""
    spark = docs.sparkSession
    ship_package(spark)
    sets = materialize(document_sets(docs), "document-sets")
    rows, total = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-total * (100 - PERCENT) * ENTRY.itemsize // (100 * BLOCK_BYTES)))
    entries = matrix_blocks(docs, common_shingles(docs, rows), blocks)
    lists = materialize(entries.groupBy("block").applyInPandas(multiply_block, ", ".join(f"{c} long" for c in LIST_COLUMNS))
                        .dropDuplicates(["list_id", "row"]), "shared-columns")

    firsts = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize(sets.drop("node").join(firsts, "doc_id"), "distinct-sets")
    members = materialize(sets.select("doc_id", "n_shingles", "node"), "set-members")
    discard(sets)

    tried_first = (lists.where("row <> head").where(_sizes_allow("size", "head_size"))
                   .select(F.col("row").alias("a"), F.col("head").alias("b")).distinct())
    tried_first = materialize(tried_first, "first-pairs")
    first = compared(possible(tried_first, nodes), nodes, docs)
    links, tried = first.where("link").select("a", "b"), tried_first
    labels = components(links)
    for turn in range(ROUNDS + 1):
        placed = placed_rows(lists, labels)
        mixed = mixed_lists(placed)
        if turn < ROUNDS:
            pairs = neighbour_pairs(mixed, nodes, turn)
            if not turn:
                pairs = pairs.unionByName(central_pairs(mixed, lists, first))
        else:
            pairs = crossing_pairs(mixed, nodes)
        both_ways = tried.unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = materialize(pairs.distinct().join(both_ways, ["a", "b"], "left_anti"), "further-pairs")
        discard(placed)
        tried = tried.unionByName(pairs)
        links = links.unionByName(compared(possible(pairs, nodes), nodes, docs).where("link").select("a", "b"))
        labels = components(links)

    reached = nodes.join(labels, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = reached.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = reached.join(smallest, "component").select("node", "component_id")
    return members.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
