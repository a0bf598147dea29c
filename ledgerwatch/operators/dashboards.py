"""Dashboard aggregates: headline totals, risk by type, trends and the heat map.

Confirmed fraud is the stored label (``is_fraud_actual = 1``); flagged fraud is
the model's prediction (``is_fraud_pred = 1``).  The two are never mixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import time as tm
from ledgerwatch.functions.order import ordered
from ledgerwatch.operators.star import STAR_CTE_SQL, TYPE_NAMES, facts_with_time, transaction_types



def confirmed() -> Column:
    return F.col("is_fraud_actual") == 1


def flagged() -> Column:
    return F.col("is_fraud_pred") == 1

NOT_SCORED = "Not scored"


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))


def overview_totals(facts: DataFrame) -> DataFrame:
    """One row over every stored fact: volume, amount, fraud, precision and recall."""
    totals = facts.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.count_if(confirmed()).alias("confirmed"),
        F.count_if(flagged()).alias("flagged"),
        F.count_if(confirmed() & flagged()).alias("true_positives"),
        F.count_if(flagged() & F.col("is_fraud_actual").isNotNull()).alias("labelled_flags"),
        F.min("step_number").alias("first_step"),
        F.max("step_number").alias("last_step"),
        F.max("ingested_at").alias("last_ingested"))
    return totals.withColumns({
        "precision": _ratio(F.col("true_positives"), F.col("labelled_flags")),
        "recall": _ratio(F.col("true_positives"), F.col("confirmed")),
    })


def risk_by_type(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Volume, confirmed and flagged fraud and amount per type; the type to review first.

    The aggregate leaves at most five rows, so the share and ranking windows
    over the result are free.
    """
    types = F.broadcast(transaction_types(spark).select("type_key", "type_name"))
    per_type = (facts.join(types, "type_key", "inner")
                .groupBy("type_name")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.count_if(confirmed()).alias("confirmed"),
                     F.count_if(flagged()).alias("flagged"),
                     F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")))
    everything = Window.partitionBy(F.lit(1))
    ranked = Window.partitionBy(F.lit(1)).orderBy(F.desc("confirmed"), F.desc("transactions"), "type_name")
    return (per_type
            .withColumn("fraud_share", _ratio(F.col("confirmed"), F.sum("confirmed").over(everything)))
            .withColumn("fraud_rate", _ratio(F.col("confirmed"), F.col("transactions")))
            .withColumn("priority", (F.row_number().over(ranked) == 1) & (F.col("confirmed") > 0))
            .transform(ordered(F.desc("confirmed"), F.desc("transactions"), "type_name")))


def weekly_risk_trend(facts: DataFrame) -> DataFrame:
    return (facts_with_time(facts).groupBy("week_number")
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(confirmed()).alias("confirmed"),
                 F.count_if(flagged()).alias("flagged"))
            .transform(ordered("week_number")))


def daily_volume(facts: DataFrame) -> DataFrame:
    return (facts_with_time(facts).groupBy("day_number")
            .agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
                 F.count_if(confirmed()).alias("confirmed"))
            .transform(ordered("day_number")))


def activity_heatmap(spark: SparkSession, star: DataFrame) -> DataFrame:
    """Type x period-of-day counts on the full 5 x 4 grid, with the ratio to the busiest cell."""
    grid = spark.createDataFrame([(t, p) for t in TYPE_NAMES for p in tm.PERIODS_OF_DAY],
                                 "type_name string, period_of_day string")
    counts = star.groupBy("type_name", "period_of_day").agg(F.count(F.lit(1)).alias("transactions"))
    cells = (grid.join(counts, ["type_name", "period_of_day"], "left")
             .withColumn("transactions", F.coalesce("transactions", F.lit(0)).cast("long")))
    busiest = F.max("transactions").over(Window.partitionBy(F.lit(1)))
    return cells.withColumn("intensity", F.coalesce(_ratio(F.col("transactions"), busiest), F.lit(0.0)))


def predictions_by_version(facts: DataFrame) -> DataFrame:
    return (facts.groupBy(F.coalesce("model_version", F.lit(NOT_SCORED)).alias("version"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(flagged()).alias("flagged"))
            .transform(ordered("version")))


def active_model_version(mining_runs: DataFrame) -> Column:
    """The newest classification run id, as a scalar subquery."""
    newest = (mining_runs.where(F.col("kind") == "classification")
              .agg(F.max_by("run_id", F.struct("created_at", "run_id")).alias("run_id")))
    return newest.scalar()


def latest_window_metrics(facts: DataFrame, version: Column, window_rows: int = 500) -> DataFrame:
    """Accuracy and F1 over the newest ``window_rows`` labelled scored rows of ``version``.

    A distributed top-k (each task keeps ``window_rows`` rows) replaces the
    full rolling computation when only the final value is needed.
    """
    scored = facts.where(F.col("is_fraud_actual").isNotNull() & F.col("is_fraud_pred").isNotNull()
                         & (F.col("model_version") == version))
    recent = scored.orderBy(F.desc("tx_id"), F.desc("ingested_at")).limit(window_rows)
    window = recent.agg(
        F.avg((F.col("is_fraud_pred") == F.col("is_fraud_actual")).cast("double")).alias("_acc"),
        F.count_if(confirmed() & flagged()).alias("_tp"),
        (F.count_if(confirmed()) + F.count_if(flagged())).alias("_pos"))
    labelled = scored.agg(F.count(F.lit(1)).alias("_labelled"))
    return window.crossJoin(labelled).select(
        "_labelled", F.col("_acc").alias("accuracy"),
        F.coalesce(F.try_divide(2.0 * F.col("_tp"), F.nullif(F.col("_pos"), F.lit(0))), F.lit(0.0)).alias("f1"))


def kpi_summary(facts: DataFrame, drift_events: DataFrame, mining_runs: DataFrame,
                min_labelled: int = 10) -> DataFrame:
    """Headline figures: stored rows, fraud percent, detections, active model's rolling metrics."""
    totals = facts.agg(F.count(F.lit(1)).alias("total_tx"), F.count_if(confirmed()).alias("_confirmed"))
    drifts = drift_events.agg(F.count(F.lit(1)).alias("drift_count"))
    metrics = latest_window_metrics(facts, active_model_version(mining_runs))
    enough = F.col("_labelled") > min_labelled
    return (totals.crossJoin(drifts).crossJoin(metrics)
            .select("total_tx",
                    F.when(F.col("total_tx") > 0,
                           F.round(100.0 * F.col("_confirmed") / F.col("total_tx"), 2)).otherwise(0.0)
                    .alias("fraud_rate"),
                    "drift_count",
                    F.when(enough, F.round("accuracy", 4)).otherwise(0.0).alias("accuracy"),
                    F.when(enough, F.round("f1", 4)).otherwise(0.0).alias("f1")))


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and 'name type' column list per table, in one job."""
    parts = []
    for name, df in tables.items():
        columns = [f"{field.name} {field.dataType.simpleString()}" for field in df.schema.fields]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.array(*[F.lit(c) for c in columns]).cast("array<string>").alias("columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Expected-result SQL (DuckDB): headline totals over every stored fact.
OVERVIEW_TOTALS_SQL = """
SELECT count(*) AS transactions, coalesce(sum(amount), 0.0) AS amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS confirmed,
       count(*) FILTER (WHERE is_fraud_pred = 1) AS flagged,
       count(*) FILTER (WHERE is_fraud_actual = 1 AND is_fraud_pred = 1) AS true_positives,
       count(*) FILTER (WHERE is_fraud_pred = 1 AND is_fraud_actual IS NOT NULL) AS labelled_flags,
       min(step_number) AS first_step, max(step_number) AS last_step, max(ingested_at) AS last_ingested,
       (count(*) FILTER (WHERE is_fraud_actual = 1 AND is_fraud_pred = 1))
         / nullif(count(*) FILTER (WHERE is_fraud_pred = 1 AND is_fraud_actual IS NOT NULL), 0) AS precision,
       (count(*) FILTER (WHERE is_fraud_actual = 1 AND is_fraud_pred = 1))
         / nullif(count(*) FILTER (WHERE is_fraud_actual = 1), 0) AS recall
FROM fact_transactions
"""

# Expected-result SQL: volume and fraud per type with share, rate and the review priority.
RISK_BY_TYPE_SQL = """
WITH types(type_key, type_name) AS (
  VALUES (1, 'PAYMENT'), (2, 'TRANSFER'), (3, 'CASH_OUT'), (4, 'DEBIT'), (5, 'CASH_IN')
), per_type AS (
  SELECT type_name, count(*) AS transactions, count(*) FILTER (WHERE is_fraud_actual = 1) AS confirmed,
         count(*) FILTER (WHERE is_fraud_pred = 1) AS flagged, coalesce(sum(amount), 0.0) AS amount
  FROM fact_transactions JOIN types USING (type_key) GROUP BY type_name
)
SELECT type_name, transactions, confirmed, flagged, amount,
       confirmed / nullif(sum(confirmed) OVER (), 0) AS fraud_share,
       confirmed / nullif(transactions, 0) AS fraud_rate,
       (row_number() OVER (ORDER BY confirmed DESC, transactions DESC, type_name) = 1 AND confirmed > 0) AS priority
FROM per_type
"""

_TIME_ROWS_SQL = """
WITH span AS (
  SELECT greatest(744, coalesce(max(step_number), 0)) AS d
  FROM fact_transactions WHERE step_number <= 100000
), timed AS (
  SELECT f.*, CAST((f.time_key - 1) // 24 + 1 AS INTEGER) AS day_number,
         CAST((f.time_key - 1) // 168 + 1 AS INTEGER) AS week_number
  FROM fact_transactions f, span WHERE f.time_key BETWEEN 1 AND span.d
)
"""

# Expected-result SQL: transactions, confirmed and flagged per week.
WEEKLY_RISK_TREND_SQL = _TIME_ROWS_SQL + """
SELECT week_number, count(*) AS transactions, count(*) FILTER (WHERE is_fraud_actual = 1) AS confirmed,
       count(*) FILTER (WHERE is_fraud_pred = 1) AS flagged
FROM timed GROUP BY week_number
"""

# Expected-result SQL: transactions, amount and confirmed per day.
DAILY_VOLUME_SQL = _TIME_ROWS_SQL + """
SELECT day_number, count(*) AS transactions, coalesce(sum(amount), 0.0) AS amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS confirmed
FROM timed GROUP BY day_number
"""

# Expected-result SQL: the type x period-of-day grid.
ACTIVITY_HEATMAP_SQL = STAR_CTE_SQL + """, grid AS (
  SELECT t.type_name, p.period_of_day FROM types t,
         (VALUES ('Night'), ('Morning'), ('Afternoon'), ('Evening')) p(period_of_day)
), cells AS (
  SELECT g.type_name, g.period_of_day, CAST(count(s.tx_id) AS BIGINT) AS transactions
  FROM grid g LEFT JOIN (SELECT type_name, period_of_day, 1 AS tx_id FROM star) s
    ON g.type_name = s.type_name AND g.period_of_day = s.period_of_day
  GROUP BY g.type_name, g.period_of_day
)
SELECT type_name, period_of_day, transactions,
       coalesce(transactions / nullif(max(transactions) OVER (), 0), 0.0) AS intensity
FROM cells
"""

# Expected-result SQL: rows and flags per model version.
PREDICTIONS_BY_VERSION_SQL = """
SELECT coalesce(model_version, 'Not scored') AS version, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud_pred = 1) AS flagged
FROM fact_transactions GROUP BY 1
"""

# Expected-result SQL: headline figures with the active model's latest 500-row window.
KPI_SUMMARY_SQL = """
WITH active AS (
  SELECT run_id FROM mining_runs WHERE kind = 'classification' ORDER BY created_at DESC, run_id DESC LIMIT 1
), scored AS (
  SELECT is_fraud_actual AS y, is_fraud_pred AS p,
         row_number() OVER (ORDER BY tx_id DESC, ingested_at DESC) AS r
  FROM fact_transactions
  WHERE model_version = (SELECT run_id FROM active) AND is_fraud_actual IS NOT NULL AND is_fraud_pred IS NOT NULL
), latest AS (
  SELECT avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS acc,
         count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) FILTER (WHERE y = 1) + count(*) FILTER (WHERE p = 1) AS pos
  FROM scored WHERE r <= 500
), totals AS (
  SELECT count(*) AS total_tx, count(*) FILTER (WHERE is_fraud_actual = 1) AS confirmed FROM fact_transactions
)
SELECT t.total_tx, CASE WHEN t.total_tx > 0 THEN round(100.0 * t.confirmed / t.total_tx, 2) ELSE 0.0 END AS fraud_rate,
       (SELECT count(*) FROM drift_events) AS drift_count,
       CASE WHEN (SELECT count(*) FROM scored) > 10 THEN round(l.acc, 4) ELSE 0.0 END AS accuracy,
       CASE WHEN (SELECT count(*) FROM scored) > 10 THEN round(coalesce(2.0 * l.tp / nullif(l.pos, 0), 0.0), 4)
            ELSE 0.0 END AS f1
FROM totals t, latest l
"""
