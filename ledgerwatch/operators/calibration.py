"""Real fraud rates behind the scores of saved models, and the fraud to expect among pending transactions.

Per model, ``fit_curves`` finds the non-decreasing rates closest to the test labels
(isotonic regression by pooling): neighbouring scores whose rates fall are pooled until
none falls.  Pools may be made in any order, so ranges of scores are pooled first and a
model's remaining pools, which are few, are pooled together at the end.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import is_finite
from ledgerwatch.functions.sequence import with_ranges

# Ranges of scores that are pooled on their own, per model.
SCORE_RANGES = 64
POOL_SCHEMA = "run_id string, low double, high double, rows long, frauds long"


def pool_falling_rates(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours of one model's ``pools`` until their fraud rates rise with the score."""
    kept: list[list] = []
    for low, high, rows, frauds in pools.sort_values("low")[["low", "high", "rows", "frauds"]].itertuples(index=False):
        while kept and kept[-1][3] * rows >= frauds * kept[-1][2]:
            low, _, earlier_rows, earlier_frauds = kept.pop()
            rows, frauds = rows + earlier_rows, frauds + earlier_frauds
        kept.append([low, high, int(rows), int(frauds)])
    merged = pd.DataFrame(kept, columns=["low", "high", "rows", "frauds"])
    merged.insert(0, "run_id", pools["run_id"].iloc[0])
    return merged


def score_counts(evaluations: DataFrame) -> DataFrame:
    """``run_id``, ``score``, ``test_rows`` and ``test_frauds`` of every distinct finite score."""
    return evaluations.where(is_finite(F.col("score")) & F.col("run_id").isNotNull()).groupBy("run_id", "score").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("actual") == 1).alias("test_frauds"))


def fit_curves(scores: DataFrame, ranges: int = SCORE_RANGES) -> DataFrame:
    """One row per model with ``curve``, its pools in order: ``low`` and ``high`` score and the fraud ``rate``."""
    pools = with_ranges(scores, "run_id", "score", "part", ranges).select(
        "run_id", F.col("score").alias("low"), F.col("score").alias("high"), F.col("test_rows").alias("rows"),
        F.col("test_frauds").alias("frauds"), "part")
    for keys in (["run_id", "part"], ["run_id"]):
        pools = pools.groupBy(*keys).applyInPandas(
            lambda key, rows: pool_falling_rates(rows).assign(part=key[1] if len(key) > 1 else 0), f"{POOL_SCHEMA}, part int")
    return pools.groupBy("run_id").agg(F.sort_array(F.collect_list(
        F.struct("low", "high", (F.col("frauds") / F.col("rows")).alias("rate")))).alias("curve"))


def calibrated(score: Column, curve: Column) -> Column:
    """The fraud rate of ``score``: its pool's, or on the line between the nearest scores of the pools around it."""
    before = F.element_at(F.filter(curve, lambda pool: pool["low"] <= score), -1)
    after = F.get(F.filter(curve, lambda pool: pool["low"] > score), F.lit(0))
    between = before["rate"] + (after["rate"] - before["rate"]) * (score - before["high"]) / (after["low"] - before["high"])
    return (F.when(score < curve[0]["low"], curve[0]["rate"])
            .when((score <= before["high"]) | after.isNull(), before["rate"]).otherwise(between))


def expected_frauds(scores: DataFrame, curves: DataFrame, facts: DataFrame) -> DataFrame:
    """Every score of the test rows and of pending facts with its calibrated rate and the frauds to expect."""
    pending = (facts.where(F.col("is_fraud_actual").isNull() & is_finite(F.col("fraud_probability")))
               .groupBy(F.col("model_version").alias("run_id"), F.col("fraud_probability").alias("score"))
               .agg(F.count(F.lit(1)).alias("pending_rows")))
    none = F.lit(0).cast("long")
    both = scores.withColumn("pending_rows", none).unionByName(pending.withColumns({"test_rows": none, "test_frauds": none}))
    totals = both.groupBy("run_id", "score").agg(*(F.sum(c).alias(c) for c in ("test_rows", "test_frauds", "pending_rows")))
    rated = totals.join(curves, "run_id").withColumn("calibrated", calibrated(F.col("score"), F.col("curve")))
    return rated.select("run_id", "score", "test_rows", "test_frauds", "calibrated", "pending_rows",
                        (F.col("pending_rows") * F.col("calibrated")).alias("expected_frauds"))
