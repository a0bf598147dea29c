"""A saved tree run scores uploads the same way in the batch load and in the stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerwatch.plans import ingestion, modeling, registry, streaming


def test_saved_model_scores_uploads_in_batch_and_stream(spark, medium_dir):
    runs = tempfile.mkdtemp(prefix="runs-")
    modeling.train_tree_job(spark, medium_dir, depth=3, runs_dir=runs)
    model, version = registry.active_model(spark, runs)
    assert model is not None and version.startswith("cart-")
    restored, same = modeling.restore_or_train(spark, medium_dir, runs)
    assert same == version and restored.toDebugString == model.toDebugString

    target = tempfile.mkdtemp(prefix="scored-")
    summary = ingestion.upload_ingest_job(spark, medium_dir, target=target, runs_dir=runs).collect()
    facts = spark.read.parquet(f"{target}/facts")
    assert facts.where(F.col("model_version") != version).count() == 0
    assert facts.where(F.col("fraud_probability").isNull()).count() == 0
    flagged = facts.groupBy("file_id").agg(F.count_if(F.col("is_fraud_pred") == 1).alias("n"))
    by_file = {r.file_id: r.n for r in flagged.collect()}
    assert all(r.fraud_flagged == by_file.get(r.file_id, 0) for r in summary if r.status == "LOADED")
    assert all(r.drift_triggered >= 0 for r in summary)

    stream_target = os.path.join(tempfile.mkdtemp(prefix="scored-stream-"), "out")
    emitted = streaming.stream_ingest(spark, medium_dir, target=stream_target, runs_dir=runs)
    batch = {(r.file_id, r.line_no): (r.is_fraud_pred, r.fraud_probability) for r in facts.collect()}
    stream = {(r.file_id, r.line_no): (r.verdict, r.fraud_probability) for r in emitted.collect()}
    assert stream == batch
    appended = spark.read.parquet(f"{stream_target}/facts")
    assert appended.count() == facts.count()
    assert appended.select("tx_id").distinct().count() == appended.count()
