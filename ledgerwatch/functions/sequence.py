"""Dense ordinals and bounded row frames without a global window.

A window partitioned by nothing (or by a key that holds a third of the rows)
runs in one task.  These helpers keep every window bounded:

* ``dense_ordinals`` numbers rows 1, 2, 3 ... in a total order.  Rows are cut
  into order-preserving buckets; the small table of bucket counts is
  prefix-summed, and ``row_number`` runs only inside a bucket.
* ``with_halo_blocks`` cuts a numbered sequence into fixed-size blocks and
  copies the last ``halo`` rows of each block into the next one, so a frame of
  ``rowsBetween(-halo, 0)`` evaluated per block equals the frame over the
  whole sequence.  Callers keep only rows whose home block is the block.
* ``with_ranges`` cuts the rows of each group into ranges of a value that hold
  about as many rows each, so that running sums need a window per range only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 250_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_ordinals(df: DataFrame, order: Sequence, buckets: Sequence[Column], by: Sequence[str] = (),
                   name: str = "ordinal") -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... following ``order`` within each ``by`` group.

    ``buckets`` must be a coarsening of ``order``: every row of an earlier
    bucket precedes every row of a later one.  Bucket sizes bound the work of a
    single task; the bucket count bounds the small prefix-sum table.
    """
    by = list(by)
    bucket_names = [f"_bucket{i}" for i in range(len(buckets))]
    tagged = df.withColumns(dict(zip(bucket_names, buckets)))
    counts = tagged.groupBy(*by, *bucket_names).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    within = Window.partitionBy(*by, *bucket_names).orderBy(*_cols(order))
    return (tagged.join(offsets, on=[*by, *bucket_names], how="inner")
            .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_offset", *bucket_names))


def with_ranges(df: DataFrame, by: str, value: str, name: str, ranges: int = 64) -> DataFrame:
    """Add ``name``, the number of the range of ``value`` within its ``by`` group, from 0; NULL is in the lowest one."""
    cuts = df.groupBy(F.col(by).alias("_by")).agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)]).alias("_cuts"))
    part = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut < F.col(value))))
    return df.join(cuts, F.col(by).eqNullSafe(F.col("_by"))).select(*df.columns, part.alias(name))


def with_halo_blocks(df: DataFrame, ordinal: str, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Tag rows with ``_home`` and ``_block``; rows near a block end appear twice."""
    if halo >= block_rows:
        raise ValueError("halo must be smaller than the block")
    zero_based = F.col(ordinal) - 1
    home = F.floor(zero_based / block_rows).cast("long")
    position = zero_based - home * block_rows
    blocks = F.when(position >= block_rows - halo, F.array(home, home + 1)).otherwise(F.array(home))
    return df.withColumn("_home", home).withColumn("_block", F.explode(blocks))


def halo_window(by: Sequence[str], ordinal: str, start: int, end: int = 0) -> Window:
    """The per-block frame ``rowsBetween(start, end)`` over ``ordinal``."""
    return Window.partitionBy(*by, "_block").orderBy(ordinal).rowsBetween(start, end)


def keep_home(df: DataFrame) -> DataFrame:
    return df.where(F.col("_home") == F.col("_block")).drop("_home", "_block")


def forward_fill(df: DataFrame, ordinal: str, by: Sequence[str], value: str, name: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Carry the latest non-NULL ``value`` forward in ``ordinal`` order per ``by``.

    Work is split into blocks of ordinals; each block's last non-NULL value is
    carried across blocks through a small per-block table.
    """
    by = list(by)
    blk = F.floor((F.col(ordinal) - 1) / block_rows).cast("long")
    tagged = df.withColumn("_blk", blk)
    inside = Window.partitionBy(*by, "_blk").orderBy(ordinal).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_ff", F.last(value, ignorenulls=True).over(inside))
    block_last = (tagged.where(F.col(value).isNotNull())
                  .groupBy(*by, "_blk").agg(F.max_by(value, ordinal).alias("_last")))
    # The value entering block b is the last value of the latest earlier block that has one.
    entering = block_last.select(*by, (F.col("_blk") + 1).alias("_blk"), F.col("_last").alias("_in"))
    latest_before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    blocks = tagged.select(*by, "_blk").distinct().unionByName(entering.select(*by, "_blk")).distinct()
    entering_all = (blocks.join(entering, on=[*by, "_blk"], how="left")
                    .withColumn("_in", F.last("_in", ignorenulls=True).over(latest_before)))
    return (tagged.join(entering_all, on=[*by, "_blk"], how="left")
            .withColumn(name, F.coalesce("_ff", "_in"))
            .drop("_blk", "_ff", "_in"))
