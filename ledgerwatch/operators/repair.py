"""Cleaning a damaged fact store: copies go, rows that fail a quality check are set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import time as tm
from ledgerwatch.functions.order import ordered
from ledgerwatch.operators.quality import negative_amount, null_keys, orphan_time

REASONS = ("null_keys", "orphan_time", "negative_amount", "reused_id")


def checked_rows(facts: DataFrame, span: Column) -> DataFrame:
    """One row for all copies of a fact, with ``copies`` (how many there were) and ``reasons`` against it.

    ``span`` is the last step of the time dimension.  Two different rows with one id both have
    the reason ``reused_id``.
    """
    rows = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
    # Ids are counted apart from the rows, so an id that many rows share does not gather them in one task.
    reused = rows.groupBy("tx_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("tx_id", F.lit(True).alias("_reused"))
    tests = (null_keys(), orphan_time(span), negative_amount(), F.col("_reused"))
    reasons = F.array_compact(F.array(*(F.when(test, name) for name, test in zip(REASONS, tests, strict=True))))
    return rows.join(reused, "tx_id", "left").select(*facts.columns, "copies", reasons.alias("reasons"))


def repair_report(checked: DataFrame) -> DataFrame:
    """Stored, removed, quarantined and clean rows per month, and how many rows each reason set apart."""
    bad = F.size("reasons") > 0
    counts = [F.count_if(F.array_contains("reasons", name)).alias(name) for name in REASONS]
    found = F.map_from_arrays(F.array(*map(F.lit, REASONS)), F.array(*REASONS))
    return (checked.groupBy(tm.month_number(F.col("step_number")).cast("int").alias("month_number"))
            .agg(F.sum("copies").alias("stored_rows"), F.sum(F.col("copies") - 1).alias("copies_removed"),
                 F.count_if(bad).alias("quarantined"), F.count_if(~bad).alias("clean_rows"), *counts)
            .select("month_number", "stored_rows", "copies_removed", "quarantined", "clean_rows",
                    F.map_filter(found, lambda _, rows: rows > 0).alias("reasons"))
            .transform(ordered("month_number")))


# Expected-result SQL (DuckDB): outcome of a repair per month.
REPAIR_REPORT_SQL = """
WITH span AS (
  SELECT greatest(744, coalesce(max(step_number), 0)) AS d FROM fact_transactions WHERE step_number <= 100000
), rows AS (
  SELECT *, count(*) AS copies FROM fact_transactions GROUP BY ALL
), checked AS (
  SELECT (step_number - 1) // 720 + 1 AS month_number, copies,
         time_key IS NULL OR type_key IS NULL OR amount IS NULL AS null_keys,
         NOT coalesce(time_key BETWEEN 1 AND d, false) AS orphan_time, coalesce(amount < 0, false) AS negative_amount,
         count(*) OVER (PARTITION BY tx_id) > 1 AS reused_id
  FROM rows, span
), counts AS (
  SELECT month_number, sum(copies) AS stored_rows, sum(copies - 1) AS copies_removed,
         count(*) FILTER (WHERE null_keys OR orphan_time OR negative_amount OR reused_id) AS quarantined,
         count(*) FILTER (WHERE null_keys) AS n, count(*) FILTER (WHERE orphan_time) AS o,
         count(*) FILTER (WHERE negative_amount) AS a, count(*) FILTER (WHERE reused_id) AS i, count(*) AS rows
  FROM checked GROUP BY month_number
)
SELECT CAST(month_number AS INTEGER) AS month_number, CAST(stored_rows AS BIGINT) AS stored_rows,
       CAST(copies_removed AS BIGINT) AS copies_removed, quarantined, rows - quarantined AS clean_rows,
       map_from_entries(list_filter([{'k': 'null_keys', 'v': n}, {'k': 'orphan_time', 'v': o},
                                     {'k': 'negative_amount', 'v': a}, {'k': 'reused_id', 'v': i}], lambda x: x.v > 0)) AS reasons
FROM counts
"""
