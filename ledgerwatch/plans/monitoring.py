"""Drift analysis and monitoring jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.order import ordered
from ledgerwatch.operators import adwin, drift, monitoring
from ledgerwatch.session import materialize, scratch_path
from ledgerwatch.sources.tables import Warehouse


def drift_comparison(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    """Per detection, period and type: transactions, confirmed and flagged fraud."""
    wh = Warehouse(spark, data_dir)
    return drift.drift_comparison(spark, wh.drift_events(), wh.facts(), window)


def drift_type_delta(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return drift.drift_type_delta(drift_comparison(spark, data_dir, window), wh.drift_events())


def strongest_type_shift(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    return drift.strongest_type_shift(drift_type_delta(spark, data_dir, window))


def drift_rules(spark: SparkSession, data_dir: str, window: int = 200, min_support: float = 0.01,
                min_confidence: float = 0.5, min_lift: float = 1.5) -> DataFrame:
    """Rule changes around every stored detection."""
    wh = Warehouse(spark, data_dir)
    return drift.drift_rules(spark, wh.drift_events(), wh.facts(), window, min_support, min_confidence, min_lift)


def rule_diff(spark: SparkSession, data_dir: str, window: int = 200, min_support: float = 0.01,
              min_confidence: float = 0.5, min_lift: float = 1.0) -> DataFrame:
    """Rule diff of the windows before and after every stored detection, weak rules included."""
    return drift_rules(spark, data_dir, window, min_support, min_confidence, min_lift)


def drift_triggered_mining(spark: SparkSession, data_dir: str, window: int = 200) -> DataFrame:
    """Reported rule changes per detection, with whether the later window is complete."""
    wh = Warehouse(spark, data_dir)
    changes = drift.drift_rules(spark, wh.drift_events(), wh.facts(), window)
    return drift.drift_triggered_mining(changes, wh.drift_events(), wh.facts(), window)


def drift_rule_summaries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store each detection's rule summary as JSON beside the detection rows."""
    wh = Warehouse(spark, data_dir)
    target = target or scratch_path(spark, "drift")
    summary = drift.rule_summary_json(drift.drift_rules(spark, wh.drift_events(), wh.facts()))
    updated = (wh.drift_events().drop("rules_json").join(summary, "drift_id", "left")
               .withColumn("rules_json", F.coalesce("rules_json", F.lit("{}"))))
    updated.write.mode("overwrite").parquet(f"{target}/drift_events")
    return spark.read.parquet(f"{target}/drift_events")


def _append_detections(spark: SparkSession, records: DataFrame, events: DataFrame, target: str, order: list[str]) -> None:
    """Append ``records`` below ``target`` with ids above those of ``events`` and of earlier appends."""
    ids = events.select("drift_id")
    try:
        ids = ids.unionByName(spark.read.parquet(f"{target}/drift_events").select("drift_id"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    drift.drift_event_log(records, ids, order=order).write.mode("append").parquet(f"{target}/drift_events")


def drift_event_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Log stored detections again as new rows (ids above every stored id) and append them."""
    events = Warehouse(spark, data_dir).drift_events()
    records = events.select("drift_id", "detected_at_step", "error_rate_before", "error_rate_after",
                            "model_version", "is_injected")
    target = target or scratch_path(spark, "drift_log")
    _append_detections(spark, records, events, target, ["drift_id"])
    return spark.read.parquet(f"{target}/drift_events")


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.rolling_metrics(Warehouse(spark, data_dir).facts())


def drift_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.drift_error_rates(Warehouse(spark, data_dir).facts())


def adwin_drift(spark: SparkSession, data_dir: str, delta: float = 0.002, burn_in: int = 100) -> DataFrame:
    """ADWIN detections on each model version's 0/1 error stream."""
    errors = monitoring.error_stream(Warehouse(spark, data_dir).facts())
    return adwin.detect_changes(errors, delta, burn_in).transform(ordered("model_version", "ordinal"))


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress every fifth fact: rolling accuracy, step and whether the row raised a detection."""
    facts = Warehouse(spark, data_dir).facts()
    labelled = monitoring.labelled_sequence(monitoring.global_sequence(facts)).transform(materialize)
    detections = adwin.detect_changes(monitoring.prediction_errors(labelled)).select("model_version", "ordinal")
    # Stored copies share their ids; the ordinal in its version tells which of them raised the detection.
    fired = labelled.join(detections, ["model_version", "ordinal"]).select("rows_processed")
    return monitoring.stream_progress(facts, fired)


def drift_monitor(spark: SparkSession, data_dir: str, target: str | None = None,
                  block_rows: int | None = None) -> DataFrame:
    """Detections with the error rates they record and the rolling metrics at that point.

    Each detection is also logged as a new detection row (``drift_event_log``)
    appended below ``target``.
    """
    wh = Warehouse(spark, data_dir)
    place = ["model_version", "ordinal"]
    seq = (monitoring.version_sequence(wh.facts())
           .select(*place, "tx_id", "step_number", "is_fraud_actual", "is_fraud_pred").transform(materialize))
    detections = adwin.detect_changes(monitoring.prediction_errors(seq), block_rows=block_rows).transform(materialize)
    # Rates and metrics exist for every fact; only the few of detections go on to the joins.
    rates = monitoring.error_rates(seq).join(detections.select(*place), place, "left_semi")
    metrics = monitoring.sequence_metrics(seq).join(detections.select(*place), place, "left_semi")
    found = (detections.join(rates.select(*place, "error_rate_before", "error_rate_after"), place, "left")
             .join(metrics.select(*place, "accuracy", "f1"), place, "left").transform(materialize))
    records = (found.select(F.col("step_number").alias("detected_at_step"), "error_rate_before", "error_rate_after",
                            "model_version", F.lit(False).alias("is_injected"), "tx_id"))
    target = target or scratch_path(spark, "drift_log")
    _append_detections(spark, records, wh.drift_events(), target, ["tx_id"])
    return (found.select("model_version", "ordinal", "tx_id", F.col("step_number").alias("detected_at_step"),
                         "estimate", "width", "error_rate_before", "error_rate_after",
                         F.round("accuracy", 4).alias("accuracy"), F.round("f1", 4).alias("f1"))
            .transform(ordered("model_version", "ordinal")))
