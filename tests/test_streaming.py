"""Streams equal their batch versions for any file split, across a restart, with redeliveries."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerwatch.sources import uploads
from ledgerwatch.sources.tables import Warehouse
from ledgerwatch.streaming import alerts, ingest
from tests.compare import assert_same_rows

RAW_COLUMNS = ["file_id", "line_no", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
               "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files of the same table into ``folder``."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64("file_id", "line_no")) % parts)
    for part in range(parts):
        tagged.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _batch_expected(files, raw):
    valid = uploads.valid_lines(files, raw)
    return sorted((r.file_id, r.line_no, r.step, r.type, r.amount, r.isFraud) for r in valid.collect())


def _emitted(spark, target):
    return sorted((r.file_id, r.line_no, r.step, r.type, r.amount, r.label)
                  for r in ingest.read_emitted(spark, target).collect())


def test_stream_ingest_equals_batch_across_restart(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    files, raw = wh.upload_files(), wh.raw_lines()
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    source, target = os.path.join(work, "lines"), os.path.join(work, "out")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    _split(first, source, 3)
    # Redeliver some lines byte for byte in a later file.
    first.limit(25).write.mode("append").parquet(source)
    schema = raw.schema

    def run():
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        ingest.start_ingest(lines, lambda: files, target, os.path.join(work, "checkpoint")).awaitTermination()

    run()
    _split(second, source, 2)
    run()
    emitted = _emitted(spark, target)
    assert emitted == _batch_expected(files, raw)
    assert len({(e[0], e[1]) for e in emitted}) == len(emitted)


def test_lines_wait_for_their_header(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    files, raw = wh.upload_files(), wh.raw_lines()
    work = tempfile.mkdtemp(prefix="stream-headers-")
    line_dir, header_dir, target = (os.path.join(work, n) for n in ("lines", "headers", "out"))
    ids = sorted(r.file_id for r in files.select("file_id").collect())
    early = F.col("file_id").isin(ids[::2])
    raw.write.parquet(line_dir)
    files.where(early).write.parquet(header_dir)

    def run():
        lines, headers = (spark.readStream.schema(table.schema).parquet(path)
                          for table, path in ((raw, line_dir), (files, header_dir)))
        ingest.start_ingest(lines, lambda: spark.read.schema(files.schema).parquet(header_dir), target,
                            os.path.join(work, "checkpoint"), headers=headers).awaitTermination()

    run()
    assert _emitted(spark, target) == _batch_expected(files.where(early), raw)
    files.where(~early).write.mode("append").parquet(header_dir)
    run()
    assert _emitted(spark, target) == _batch_expected(files, raw)


def test_alert_stream_equals_batch(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    facts, events = wh.facts(), wh.drift_events()
    work = tempfile.mkdtemp(prefix="alerts-")
    fact_dir, event_dir, target = (os.path.join(work, n) for n in ("facts", "events", "out"))
    _split(facts.withColumn("file_id", F.col("tx_id").cast("string")).withColumn("line_no", F.lit(0)),
           fact_dir, 4)
    facts.limit(30).withColumn("file_id", F.lit("x")).withColumn("line_no", F.lit(0)) \
        .write.mode("append").parquet(fact_dir)
    events.write.parquet(event_dir)
    fact_schema = spark.read.parquet(fact_dir).schema
    fact_stream = spark.readStream.schema(fact_schema).option("maxFilesPerTrigger", 1).parquet(fact_dir)
    event_stream = spark.readStream.schema(events.schema).parquet(event_dir)
    alerts.start_alerts(fact_stream, event_stream, target, os.path.join(work, "checkpoint")).awaitTermination()
    got = sorted(tuple(r) for r in alerts.read_alerts(spark, target).collect())
    expected = sorted(tuple(r) for r in alerts.alert_rows(facts, events)
                      .select("alert_id", "kind", "source_id", F.col("step").cast("int")).collect())
    assert got == expected
    assert len({g[0] for g in got}) == len(got)
    delivered = [r.alert_id for r in spark.read.parquet(f"{target}/delivered").collect()]
    assert sorted(delivered) == sorted(g[0] for g in got)


def test_drift_mining_stream_equals_batch(spark, medium_dir):
    from ledgerwatch.operators import drift
    from ledgerwatch.streaming import drift_mining
    wh = Warehouse(spark, medium_dir)
    facts, events = wh.facts(), wh.drift_events()
    work = tempfile.mkdtemp(prefix="drift-mining-")
    event_dir, fact_dir, target = (os.path.join(work, n) for n in ("events", "facts", "out"))

    def run():
        streams = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(path)
                   for table, path in ((events, event_dir), (facts, fact_dir)))
        drift_mining.start_drift_mining(*streams, target, os.path.join(work, "checkpoint")).awaitTermination()

    # Half the detections come before their facts, half after them; the last facts are late ones.
    parts = F.pmod(F.xxhash64("tx_id"), F.lit(3))
    events.where("drift_id % 2 = 0").coalesce(1).write.parquet(event_dir)
    facts.where((parts == 0) & (F.col("step_number") > 300)).coalesce(1).write.parquet(fact_dir)
    facts.where(parts == 1).coalesce(1).write.mode("append").parquet(fact_dir)
    run()
    events.where("drift_id % 2 = 1").coalesce(1).write.mode("append").parquet(event_dir)
    run()
    facts.where((parts == 2) | ((parts == 0) & (F.col("step_number") <= 300))).coalesce(1).write.mode("append").parquet(fact_dir)
    run()
    assert_same_rows(drift_mining.read_mined(spark, target), medium_dir, drift.TRIGGERED_MINING_SQL)
    assert drift_mining.read_summaries(spark, target).count() == events.count()
    assert spark.read.parquet(f"{target}/alerts").count() == events.count()


def test_monitor_stream_equals_batch(spark, small_dir):
    from ledgerwatch.operators import adwin, monitoring
    from ledgerwatch.streaming import monitor
    facts = Warehouse(spark, small_dir).facts()
    work = tempfile.mkdtemp(prefix="monitor-")
    source, target = os.path.join(work, "facts"), os.path.join(work, "out")
    # Deliver facts in tx_id order, a range of ids per file, as arrivals would.
    bounds = facts.agg(F.min("tx_id").alias("lo"), F.max("tx_id").alias("hi")).first()
    step = (bounds.hi - bounds.lo) // 3 + 1
    for part in range(3):
        lo = bounds.lo + part * step
        facts.where((F.col("tx_id") >= lo) & (F.col("tx_id") < lo + step)).coalesce(1) \
            .write.mode("append").parquet(source)
    stream = spark.readStream.schema(facts.schema).option("maxFilesPerTrigger", 1).parquet(source)
    monitor.start_monitor(stream, target, os.path.join(work, "checkpoint")).awaitTermination()
    got = {(r.model_version, r.ordinal): (r.tx_id, round(r.accuracy, 9), round(r.f1, 9))
           for r in spark.read.parquet(f"{target}/monitor").collect()}
    batch = {(r.model_version, r.ordinal): (r.tx_id, round(r.accuracy, 9), round(r.f1, 9))
             for r in monitoring.rolling_metrics(facts).collect()}
    assert got == batch
    fired = spark.read.parquet(f"{target}/monitor").where("drift_detected").count()
    assert fired == adwin.detect_changes(monitoring.error_stream(facts)).count()


def test_monitor_reads_a_backlog_in_parts(spark, small_dir):
    from ledgerwatch.plans import streaming
    facts = Warehouse(spark, small_dir).facts()
    work = tempfile.mkdtemp(prefix="monitor-backlog-")
    facts.repartition(3).write.parquet(os.path.join(work, "fact_transactions.parquet"))
    target = os.path.join(work, "out")
    seen = streaming.stream_monitor(spark, work, target, batch_bytes=1).count()
    scored = facts.dropna(subset=["model_version", "is_fraud_actual", "is_fraud_pred"]).count()
    batches = [name for name in os.listdir(os.path.join(target, "_checkpoint", "commits")) if name.isdigit()]
    assert seen == scored and len(batches) >= 3
    assert streaming.stream_monitor(spark, work).count() == scored
