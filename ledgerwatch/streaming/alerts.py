"""The alert feed: review, confirmed and drift alerts from streamed facts and detections.

A fact raises ``review-<tx_id>`` when flagged and ``confirmed-<tx_id>`` when
labelled fraud; a detection raises ``drift-<drift_id>``.  A streaming
aggregate by alert id keeps each id once (with the smallest step) however
often its source row is stored or replayed.  Each micro-batch writes its
updated ids to its own epoch folder of ``alerts``, whose per-id minimum is the
feed, and those never seen before to ``delivered``, so a retried batch, a
restart or a repeated row never delivers an alert again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ALERT_SCHEMA = "alert_id string, kind string, source_id long, step int"


def fact_alerts(facts: DataFrame) -> DataFrame:
    kinds = F.array_compact(F.array(F.when(F.col("is_fraud_pred") == 1, F.lit("review")),
                                    F.when(F.col("is_fraud_actual") == 1, F.lit("confirmed"))))
    return (facts.select("tx_id", "step_number", F.explode(kinds).alias("kind"))
            .select(F.concat_ws("-", "kind", F.col("tx_id").cast("string")).alias("alert_id"), "kind",
                    F.col("tx_id").alias("source_id"), F.col("step_number").alias("step")))


def drift_alerts(events: DataFrame) -> DataFrame:
    return events.select(F.concat(F.lit("drift-"), F.col("drift_id").cast("string")).alias("alert_id"),
                         F.lit("drift").alias("kind"), F.col("drift_id").alias("source_id"),
                         F.col("detected_at_step").alias("step"))


def alert_rows(facts: DataFrame, events: DataFrame) -> DataFrame:
    """All alerts, one row per id (batch or streaming input)."""
    return (fact_alerts(facts).unionByName(drift_alerts(events))
            .groupBy("alert_id", "kind", "source_id").agg(F.min("step").alias("step")))


def start_alerts(facts: DataFrame, events: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    alerts = alert_rows(facts, events)

    def deliver(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{target}/alerts/epoch={epoch}")
        feed = spark.read.schema(f"{ALERT_SCHEMA}, epoch long").parquet(f"{target}/alerts")
        updated = feed.where(F.col("epoch") == epoch).drop("epoch")
        (updated.join(feed.where(F.col("epoch") < epoch).select("alert_id"), "alert_id", "left_anti")
         .write.mode("overwrite").parquet(f"{target}/delivered/epoch={epoch}"))

    writer = (alerts.writeStream.outputMode("update").foreachBatch(deliver)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The delivered feed: one row per alert id."""
    return (spark.read.parquet(f"{target}/alerts")
            .groupBy("alert_id", "kind", "source_id").agg(F.min("step").cast("int").alias("step")))


# Expected-result SQL (DuckDB): the drained alert feed.
ALERT_FEED_SQL = """
SELECT alert_id, kind, source_id, CAST(min(step) AS INTEGER) AS step FROM (
  SELECT 'review-' || CAST(tx_id AS VARCHAR) AS alert_id, 'review' AS kind, tx_id AS source_id, step_number AS step
  FROM fact_transactions WHERE is_fraud_pred = 1
  UNION ALL
  SELECT 'confirmed-' || CAST(tx_id AS VARCHAR), 'confirmed', tx_id, step_number
  FROM fact_transactions WHERE is_fraud_actual = 1
  UNION ALL
  SELECT 'drift-' || CAST(drift_id AS VARCHAR), 'drift', drift_id, detected_at_step FROM drift_events
) GROUP BY alert_id, kind, source_id
"""
