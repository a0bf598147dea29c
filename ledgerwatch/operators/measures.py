"""Hourly measures of facts, which can be added up over loads, and OLAP answers from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import time as tm
from ledgerwatch.functions.order import ordered
from ledgerwatch.operators.olap import PIVOT_COLUMNS, period_of
from ledgerwatch.operators.star import STAR_CTE_SQL, in_time_dimension, scope_condition, transaction_types

KEYS = ["time_key", "step_number", "type_name", "label"]
SUMS = ["tx_count", "amount_count", "total_amount", "flagged_count"]


def hourly_measures(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Counts and amounts per time key, step, type and label, for facts of known type.

    Time keys beyond the time dimension stay, because a later load may extend it.
    """
    types = F.broadcast(transaction_types(spark).select("type_key", "type_name"))
    return (facts.where("time_key IS NOT NULL").join(types, "type_key")
            .groupBy("time_key", "step_number", "type_name", F.col("is_fraud_actual").alias("label"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.count("amount").alias("amount_count"), F.sum("amount").alias("total_amount"),
                 F.count_if(F.col("is_fraud_pred") == 1).alias("flagged_count")))


def merged_measures(parts: DataFrame, last_step: int) -> DataFrame:
    """The measures of several loads as if made in one; ``last_step`` is the largest step of all their facts."""
    inside = in_time_dimension(F.col("time_key"), F.lit(max(tm.MIN_TIME_ROWS, last_step)))
    return parts.where(inside).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))


def _timed(measures: DataFrame) -> DataFrame:
    """Measures with the columns that scopes and periods of star rows use."""
    timed = measures.withColumns(tm.time_attributes(F.col("time_key")))
    return timed.withColumns({"month_number": tm.month_number(F.col("step_number")), "is_fraud_actual": F.col("label")})


def _total(condition: Column | None = None) -> Column:
    count = F.col("tx_count") if condition is None else F.when(condition, F.col("tx_count")).otherwise(0)
    return F.sum(count)


def _totals(with_avg: bool) -> list[Column]:
    mean = F.try_divide(F.sum("total_amount"), F.sum("amount_count"))
    return [_total().alias("tx_count"), F.sum("total_amount").alias("total_amount"), *([mean.alias("avg_amount")] if with_avg else []),
            _total(F.col("label") == 1).alias("fraud_count"), _total(F.col("label").isNotNull()).alias("labelled_count")]


def rollup(measures: DataFrame, granularity: str = "WEEK", types=None, **scope) -> DataFrame:
    """What ``olap.rollup`` answers, from stored measures."""
    scoped = _timed(measures).where(scope_condition(types, **scope))
    return scoped.groupBy(period_of(granularity).alias("period")).agg(*_totals(True)).transform(ordered("period"))


def dice(measures: DataFrame, types=("TRANSFER", "CASH_OUT"), granularity: str = "WEEK", **scope) -> DataFrame:
    """What ``olap.dice`` answers, from stored measures."""
    scoped = _timed(measures).where(scope_condition([types] if isinstance(types, str) else types, **scope))
    return scoped.groupBy(period_of(granularity).alias("period"), "type_name").agg(*_totals(False)).transform(ordered("period", "type_name"))


def pivot(measures: DataFrame, row_dim: str = "day_of_week", col_dim: str = "type_name", **scope) -> DataFrame:
    """The amounts of ``olap.pivot``, from stored measures."""
    scoped = _timed(measures).where(scope_condition(**scope))
    table = scoped.groupBy(F.col(row_dim).cast("string").alias("row_label")).pivot(col_dim, PIVOT_COLUMNS[col_dim]).agg(F.sum("total_amount"))
    return table.transform(ordered("row_label"))


# Expected-result SQL (DuckDB): the measures of all star rows in one pass.
HOURLY_MEASURES_SQL = STAR_CTE_SQL + """
SELECT time_key, step_number, type_name, is_fraud_actual AS label, count(*) AS tx_count, count(amount) AS amount_count,
       sum(amount) AS total_amount, count(*) FILTER (WHERE is_fraud_pred = 1) AS flagged_count
FROM star GROUP BY ALL
"""
