"""Warehouse quality checks.

Four checks are row predicates; the duplicate-id check needs the count per
``tx_id``.  ``quality_report`` runs all five in one scan: a single aggregate by
``tx_id`` (with map-side partial counts) feeds one global sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.star import in_time_dimension, time_span


def null_keys() -> Column:
    return F.col("time_key").isNull() | F.col("type_key").isNull() | F.col("amount").isNull()


def orphan_time(span: Column) -> Column:
    return ~in_time_dimension(F.col("time_key"), span)


def negative_amount() -> Column:
    return F.coalesce(F.col("amount") < 0, F.lit(False))


def balance_anomaly() -> Column:
    delta, amount = F.col("orig_balance_delta"), F.col("amount")
    return F.coalesce(~F.isnan(delta) & ~F.isnan(amount) & (delta > amount), F.lit(False))


def _status(count: Column, failing: str = "FAIL") -> Column:
    return F.when(count == 0, "PASS").otherwise(failing)


def single_check(facts: DataFrame, condition: Column, failing: str = "FAIL") -> DataFrame:
    return facts.agg(F.count_if(condition).alias("count")).withColumn("status", _status(F.col("count"), failing))


def duplicate_ids(facts: DataFrame) -> DataFrame:
    per_id = facts.groupBy("tx_id").agg(F.count(F.lit(1)).alias("_n"))
    return single_check(per_id, F.col("_n") > 1)


CHECKS = [
    ("null_keys", "FAIL", "facts missing a time key, type key or amount"),
    ("orphan_time", "FAIL", "facts whose time key has no time row"),
    ("negative_amount", "FAIL", "facts with a negative amount"),
    ("duplicate_ids", "FAIL", "transaction ids stored more than once"),
    ("balance_anomaly", "WARNING", "facts whose origin balance change exceeds the amount"),
]


def quality_report(facts: DataFrame) -> DataFrame:
    """The five checks with status and offending count, in one pass over the facts."""
    span = time_span(facts)
    per_id = facts.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(null_keys()).alias("null_keys"),
        F.count_if(orphan_time(span)).alias("orphan_time"),
        F.count_if(negative_amount()).alias("negative_amount"),
        F.count_if(balance_anomaly()).alias("balance_anomaly"))
    totals = per_id.agg(
        F.coalesce(F.sum("null_keys"), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum("orphan_time"), F.lit(0)).alias("orphan_time"),
        F.coalesce(F.sum("negative_amount"), F.lit(0)).alias("negative_amount"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_ids"),
        F.coalesce(F.sum("balance_anomaly"), F.lit(0)).alias("balance_anomaly"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("count"),
                 F.lit(failing).alias("_failing"), F.lit(text).alias("_text"))
        for name, failing, text in CHECKS]))
    return (totals.select(stacked.alias("c")).select("c.*")
            .select("check", F.when(F.col("count") == 0, "PASS").otherwise(F.col("_failing")).alias("status"),
                    "count", F.concat(F.col("count").cast("string"), F.lit(" "), F.col("_text")).alias("detail")))


_SPAN_SQL = """
WITH span AS (
  SELECT greatest(744, coalesce(max(step_number), 0)) AS d
  FROM fact_transactions WHERE step_number <= 100000
)
"""

# Expected-result SQL (DuckDB): the five checks with status and count.
QUALITY_REPORT_SQL = _SPAN_SQL + """, counts AS (
  SELECT
    (SELECT count(*) FROM fact_transactions WHERE time_key IS NULL OR type_key IS NULL OR amount IS NULL) AS null_keys,
    (SELECT count(*) FROM fact_transactions, span
      WHERE time_key IS NULL OR time_key < 1 OR time_key > span.d) AS orphan_time,
    (SELECT count(*) FROM fact_transactions WHERE amount < 0 AND NOT isnan(amount)) AS negative_amount,
    (SELECT count(*) FROM (SELECT tx_id FROM fact_transactions GROUP BY tx_id HAVING count(*) > 1)) AS duplicate_ids,
    (SELECT count(*) FROM fact_transactions
      WHERE NOT isnan(orig_balance_delta) AND NOT isnan(amount) AND orig_balance_delta > amount) AS balance_anomaly
)
SELECT c."check" AS "check",
       CASE WHEN c.count = 0 THEN 'PASS' WHEN c."check" = 'balance_anomaly' THEN 'WARNING' ELSE 'FAIL' END
         AS status, CAST(c.count AS BIGINT) AS count
FROM counts
CROSS JOIN LATERAL (VALUES ('null_keys', null_keys), ('orphan_time', orphan_time),
                           ('negative_amount', negative_amount), ('duplicate_ids', duplicate_ids),
                           ('balance_anomaly', balance_anomaly)) c("check", count)
"""

# Expected-result SQL of the single checks.
NULL_KEYS_SQL = """
SELECT count(*) AS count, CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM fact_transactions WHERE time_key IS NULL OR type_key IS NULL OR amount IS NULL
"""
ORPHAN_TIME_SQL = _SPAN_SQL + """
SELECT count(*) AS count, CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM fact_transactions, span WHERE time_key IS NULL OR time_key < 1 OR time_key > span.d
"""
NEGATIVE_AMOUNT_SQL = """
SELECT count(*) AS count, CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM fact_transactions WHERE amount < 0 AND NOT isnan(amount)
"""
DUPLICATE_IDS_SQL = """
SELECT count(*) AS count, CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT tx_id FROM fact_transactions GROUP BY tx_id HAVING count(*) > 1)
"""
BALANCE_ANOMALY_SQL = """
SELECT count(*) AS count, CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM fact_transactions WHERE NOT isnan(orig_balance_delta) AND NOT isnan(amount) AND orig_balance_delta > amount
"""
