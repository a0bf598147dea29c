"""The shared mining frame, feature vectors and a repeatable sample.

Training, clustering and rule mining read one cleaned, de-duplicated frame:
facts with a known type and finite numbers, one row per transaction
signature (the lowest ``tx_id`` wins).  Re-imports and retried appends
collapse; distinct rows that share a ``tx_id`` stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import is_finite
from ledgerwatch.operators.star import TYPE_NAMES, transaction_types
from ledgerwatch.session import materialize

# Names of the eight features, in vector order.
FEATURE_NAMES = ["Amount", "Origin balance change", "Destination balance change", "Type: PAYMENT",
                 "Type: TRANSFER", "Type: CASH_OUT", "Type: DEBIT", "Type: CASH_IN"]
MINING_COLUMNS = ["tx_id", "step", "type", "amount", "orig_balance_delta", "dest_balance_delta", "label"]
SIGNATURE_COLUMNS = ["step", "type", "amount", "orig_balance_delta", "dest_balance_delta", "label"]


def typed_facts(spark: SparkSession, facts: DataFrame) -> DataFrame:
    types = F.broadcast(transaction_types(spark).select("type_key", F.col("type_name").alias("type")))
    return facts.join(types, "type_key", "inner")


def _clean_condition() -> Column:
    return (is_finite(F.col("amount")) & is_finite(F.col("orig_balance_delta"))
            & is_finite(F.col("dest_balance_delta")) & F.col("step_number").isNotNull()
            & (F.col("amount") >= 0) & (F.col("step_number") >= 1))


def _by_signature(spark: SparkSession, facts: DataFrame) -> GroupedData:
    clean = typed_facts(spark, facts).where(_clean_condition())
    return clean.groupBy(F.col("step_number").alias("step"), "type", "amount", "orig_balance_delta",
                         "dest_balance_delta", F.col("is_fraud_actual").alias("label"))


def mining_frame(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """One row per transaction signature of the clean, typed facts.

    Grouping treats NULL labels as equal, which is exactly the signature
    rule; the aggregate is partial per task, so even a signature stored a
    million times moves one row per task.
    """
    return _by_signature(spark, facts).agg(F.min("tx_id").alias("tx_id")).select(*MINING_COLUMNS)


def predicted_frame(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """The mining frame with ``stored_prediction``, what the kept fact row says.

    Where rows with the same signature and ``tx_id`` disagree, the largest value counts.
    """
    kept = F.max(F.struct((-F.col("tx_id")).alias("place"), "is_fraud_pred")).alias("kept")
    return _by_signature(spark, facts).agg(F.min("tx_id").alias("tx_id"), kept).select(
        *MINING_COLUMNS, F.col("kept.is_fraud_pred").alias("stored_prediction"))


def mining_quality(spark: SparkSession, facts: DataFrame, frame: DataFrame | None = None) -> DataFrame:
    """Row counts of the cleaning: typed rows, invalid, duplicate signatures, unique rows.

    ``frame`` is the mining frame of ``facts`` where it is at hand.
    """
    frame = mining_frame(spark, facts) if frame is None else frame
    typed = typed_facts(spark, facts).withColumn("_ok", _clean_condition())
    totals = typed.agg(F.count(F.lit(1)).alias("warehouse_rows"), F.count_if(~F.col("_ok")).alias("invalid_excluded"))
    unique = frame.agg(F.count(F.lit(1)).alias("unique_rows"))
    return totals.crossJoin(unique).select(
        "warehouse_rows", "invalid_excluded",
        (F.col("warehouse_rows") - F.col("invalid_excluded") - F.col("unique_rows")).alias(
            "duplicate_signatures_excluded"),
        "unique_rows")


def feature_columns(type_col: str = "type") -> list[Column]:
    """The eight features as column expressions: amount, both deltas, one indicator per type in key order."""
    indicators = [F.when(F.col(type_col) == name, 1.0).otherwise(0.0) for name in TYPE_NAMES]
    return [F.col("amount").cast("double"), F.col("orig_balance_delta").cast("double"),
            F.col("dest_balance_delta").cast("double"), *indicators]


def feature_array(type_col: str = "type") -> Column:
    return F.array(*feature_columns(type_col))


def feature_vectors(frame: DataFrame) -> DataFrame:
    return frame.select("tx_id", "step", "label", feature_array().alias("features"))


def uniform_rank(seed: int) -> Column:
    """A repeatable uniform number in [0, 1) per mining-frame row (a seeded hash of the whole row)."""
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in MINING_COLUMNS])
    return (hashed.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))).cast("double")


def mining_sample(frame: DataFrame, n: int = 20_000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``min(n, rows)`` distinct rows.

    Rows are ranked by a seeded hash and the ``n`` smallest win, whatever the
    partitioning.  A threshold just above ``n / rows`` first keeps about ``n``
    candidates, so the final top-k never gathers ``n`` rows from every task;
    if the threshold keeps too few (a vanishingly rare draw) every row stays
    a candidate, so the result is exactly the ``n`` smallest either way.
    """
    n = int(n)
    total = frame.count()
    if n >= total:
        return frame
    ranked = frame.withColumn("_u", uniform_rank(seed))
    threshold = min(1.0, (n + 10.0 * n ** 0.5 + 10.0) / total)
    candidates = ranked.where(F.col("_u") < threshold).transform(materialize)
    if candidates.count() < n:
        candidates = ranked
    return candidates.orderBy("_u", *SIGNATURE_COLUMNS, "tx_id").limit(n).drop("_u")


# Expected-result SQL (DuckDB): the de-duplicated, cleaned mining frame.
MINING_FRAME_SQL = """
WITH types(type_key, type_name) AS (
  VALUES (1, 'PAYMENT'), (2, 'TRANSFER'), (3, 'CASH_OUT'), (4, 'DEBIT'), (5, 'CASH_IN')
)
SELECT min(tx_id) AS tx_id, step_number AS step, type_name AS type, amount, orig_balance_delta,
       dest_balance_delta, is_fraud_actual AS label
FROM fact_transactions JOIN types USING (type_key)
WHERE isfinite(amount) AND isfinite(orig_balance_delta) AND isfinite(dest_balance_delta)
  AND step_number IS NOT NULL AND amount >= 0 AND step_number >= 1
GROUP BY step_number, type_name, amount, orig_balance_delta, dest_balance_delta, is_fraud_actual
"""

# Expected-result SQL: the eight-number feature vector of each mining-frame row.
FEATURE_VECTORS_SQL = "WITH frame AS (" + MINING_FRAME_SQL + """)
SELECT tx_id, step, label,
       [amount, orig_balance_delta, dest_balance_delta,
        CASE WHEN type = 'PAYMENT' THEN 1.0 ELSE 0.0 END, CASE WHEN type = 'TRANSFER' THEN 1.0 ELSE 0.0 END,
        CASE WHEN type = 'CASH_OUT' THEN 1.0 ELSE 0.0 END, CASE WHEN type = 'DEBIT' THEN 1.0 ELSE 0.0 END,
        CASE WHEN type = 'CASH_IN' THEN 1.0 ELSE 0.0 END] AS features
FROM frame
"""

# Expected-result SQL: cleaning counts of the mining frame.
MINING_QUALITY_SQL = """
WITH types(type_key, type_name) AS (
  VALUES (1, 'PAYMENT'), (2, 'TRANSFER'), (3, 'CASH_OUT'), (4, 'DEBIT'), (5, 'CASH_IN')
), typed AS (
  SELECT f.*, coalesce(isfinite(amount) AND isfinite(orig_balance_delta) AND isfinite(dest_balance_delta)
                       AND step_number IS NOT NULL AND amount >= 0 AND step_number >= 1, false) AS ok
  FROM fact_transactions f JOIN types USING (type_key)
), frame AS (""" + MINING_FRAME_SQL + """)
SELECT count(*) AS warehouse_rows, count(*) FILTER (WHERE NOT ok) AS invalid_excluded,
       count(*) - count(*) FILTER (WHERE NOT ok) - (SELECT count(*) FROM frame) AS duplicate_signatures_excluded,
       (SELECT count(*) FROM frame) AS unique_rows
FROM typed
"""
