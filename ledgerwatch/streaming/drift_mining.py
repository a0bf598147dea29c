"""Rule mining around drift detections, from a stream of detections and a stream of facts.

Both arrive in one query.  A micro-batch adds the basket counts of its facts per step
to a store and mines every detection that is new or whose windows its facts fall into;
the newest mining of a detection replaces earlier ones.  So the order of arrival, late
facts and the cut into micro-batches don't change the final rules, and each
micro-batch reads counts, never earlier facts.  Every output goes to the micro-batch's
own ``epoch=<n>`` folder, which a repeated micro-batch rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import drift
from ledgerwatch.session import materialize
from ledgerwatch.streaming.alerts import drift_alerts

FACT_COLUMNS = ["type_key", "amount", "step_number", "orig_balance_delta", "is_fraud_actual"]


def detections(spark: SparkSession, target: str) -> DataFrame:
    """All detections that have arrived; one delivered again counts once."""
    return spark.read.parquet(f"{target}/detections").drop("epoch").dropDuplicates(["drift_id"])


def basket_counts(spark: SparkSession, target: str) -> DataFrame:
    """Basket counts per step of all facts that have arrived."""
    return spark.read.parquet(f"{target}/baskets").groupBy("step_number", "items").agg(F.sum("_weight").alias("_weight"))


def start_drift_mining(events: DataFrame, facts: DataFrame, target: str, checkpoint: str, window: int = 200,
                       available_now: bool = True):
    """Start the query; ``events`` and ``facts`` are streams."""
    spark = events.sparkSession

    def mine(batch: DataFrame, epoch: int) -> None:
        def write(df: DataFrame, table: str) -> None:
            df.write.mode("overwrite").parquet(f"{target}/{table}/epoch={epoch}")

        new = batch.where("event IS NOT NULL").select("event.*")
        write(new, "detections")
        write(drift_alerts(new), "alerts")
        write(drift.raw_baskets_per_step(spark, batch.where("fact IS NOT NULL").select("fact.*")), "baskets")
        known = detections(spark, target)
        steps = spark.read.parquet(f"{target}/baskets/epoch={epoch}").select("step_number").distinct()
        # One row per distinct detection step whose windows have new facts.
        changed = drift.window_steps(known, window).join(steps, "step_number").select(F.col("_s").alias("detected_at_step"))
        arrived = spark.read.parquet(f"{target}/detections/epoch={epoch}").select("detected_at_step")
        todo = materialize(known.join(changed.unionByName(arrived).distinct(), "detected_at_step", "left_semi"), "changed-detections")
        changes = materialize(drift.rules_around(todo, basket_counts(spark, target), window), "changed-rules")
        write(changes, "rules")
        summaries = todo.select("drift_id").join(drift.rule_summary_json(changes), "drift_id", "left")
        write(summaries.withColumn("rules_json", F.coalesce("rules_json", F.lit("{}"))), "summaries")

    both = events.select(F.struct(*events.columns).alias("event")).unionByName(
        facts.select(F.struct(*FACT_COLUMNS).alias("fact")), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(mine).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_mined(spark: SparkSession, target: str, window: int = 200) -> DataFrame:
    """The reported rules of every detection by its newest mining."""
    newest = spark.read.parquet(f"{target}/summaries").groupBy("drift_id").agg(F.max("epoch").alias("epoch"))
    rules = spark.read.parquet(f"{target}/rules").join(newest, ["drift_id", "epoch"]).drop("epoch")
    last_step = spark.read.parquet(f"{target}/baskets").agg(F.max("step_number").alias("m")).scalar()
    return drift.reported_rules(rules, detections(spark, target), last_step, window)


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    """The newest stored rule summary of every detection."""
    return spark.read.parquet(f"{target}/summaries").groupBy("drift_id").agg(F.max_by("rules_json", "epoch").alias("rules_json"))
