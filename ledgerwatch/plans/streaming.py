"""Streaming jobs run to completion over the stored tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.plans import registry
from ledgerwatch.session import scratch_path
from ledgerwatch.sources.streams import stream_table
from ledgerwatch.sources.tables import Warehouse
from ledgerwatch.streaming import alerts, drift_mining, ingest, monitor


def stream_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                  runs_dir: str | None = None) -> DataFrame:
    """Stream the uploaded lines through validation and scoring, appending facts; return the emitted rows.

    Lines are scored with the active model of ``runs_dir`` when one is saved.
    """
    target = target or scratch_path(spark, "stream_ingest")
    wh = Warehouse(spark, data_dir)
    lines = stream_table(spark, data_dir, "raw_transfers")
    query = ingest.start_ingest(lines, lambda: Warehouse(spark, data_dir).upload_files(), target, f"{target}/_checkpoint",
                                registry.active_scorer(spark, runs_dir), wh.accounts(), wh.facts(),
                                headers=stream_table(spark, data_dir, "upload_files"))
    query.awaitTermination()
    return ingest.read_emitted(spark, target)


def alert_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream facts and detections into the de-duplicated alert feed; return the feed."""
    target = target or scratch_path(spark, "alerts")
    facts = stream_table(spark, data_dir, "fact_transactions")
    events = stream_table(spark, data_dir, "drift_events")
    query = alerts.start_alerts(facts, events, target, f"{target}/_checkpoint")
    query.awaitTermination()
    return alerts.read_alerts(spark, target)


def drift_triggered_mining_stream(spark: SparkSession, data_dir: str, target: str | None = None,
                                  window: int = 200) -> DataFrame:
    """Mine rules around detections while they and the facts arrive; return the newest rules of each detection."""
    target = target or scratch_path(spark, "drift_mining")
    events, facts = (stream_table(spark, data_dir, name) for name in ("drift_events", "fact_transactions"))
    drift_mining.start_drift_mining(events, facts, target, f"{target}/_checkpoint", window).awaitTermination()
    return drift_mining.read_mined(spark, target, window)


def stream_monitor(spark: SparkSession, data_dir: str, target: str | None = None, batch_bytes: int = 64 << 20) -> DataFrame:
    """Follow the stored facts as a stream: rolling accuracy and F1 and ADWIN detections per model version.

    A task holds a version's rows of one micro-batch, so a backlog is read in
    micro-batches of whole files with up to ``batch_bytes``, or one larger file.
    """
    target = target or scratch_path(spark, "monitor")
    facts = stream_table(spark, data_dir, "fact_transactions", max_bytes_per_trigger=batch_bytes)
    monitor.start_monitor(facts, target, f"{target}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{target}/monitor")
