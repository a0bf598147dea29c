"""ADWIN on error series with and without a planted change."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd

from ledgerwatch.operators import monitoring
from ledgerwatch.operators.adwin import CLOCK, Adwin, detect_changes, scan_blocks
from ledgerwatch.plans import monitoring as jobs


def _series(n_before, n_after, p_before, p_after, seed=1):
    rnd = random.Random(seed)
    return [int(rnd.random() < p_before) for _ in range(n_before)] + \
           [int(rnd.random() < p_after) for _ in range(n_after)]


def test_detects_a_step_change_soon_after_it():
    detector = Adwin()
    fired = [i for i, e in enumerate(_series(3000, 2000, 0.02, 0.2)) if detector.update(e) and detector.updates > 100]
    assert fired and 3000 <= fired[0] < 3300
    assert detector.estimate > 0.1


def test_constant_series_never_fires():
    detector = Adwin()
    assert not any(detector.update(0.0) for _ in range(5000))
    assert detector.width == 5000


def test_grouped_detection_per_version(spark):
    errors = _series(2000, 1500, 0.01, 0.25, seed=4)
    rows = [("v1", i + 1, 1000 + i, 1 + i // 10, e) for i, e in enumerate(errors)]
    rows += [("v2", i + 1, 9000 + i, 1 + i // 10, 0) for i in range(1500)]
    df = spark.createDataFrame(rows, "model_version string, ordinal long, tx_id long, step_number int, error int")
    found = detect_changes(df.repartition(3)).collect()
    assert {r.model_version for r in found} == {"v1"}
    assert min(r.ordinal for r in found) > 2000


def test_block_mode_detects_the_same_change(spark):
    errors = _series(4096, 2048, 0.01, 0.3, seed=8)
    rows = [("v1", i + 1, 1000 + i, 1 + i // 10, e) for i, e in enumerate(errors)]
    df = spark.createDataFrame(rows, "model_version string, ordinal long, tx_id long, step_number int, error int")
    exact = detect_changes(df).collect()
    blocked = detect_changes(df, block_rows=16).collect()
    assert exact and blocked
    assert 4096 < min(r.ordinal for r in blocked) < 4096 + 512
    assert all(r.ordinal % 16 == 0 for r in blocked)


def test_block_mode_on_constant_series_never_fires(spark):
    rows = [("v1", i + 1, i, 1, 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "model_version string, ordinal long, tx_id long, step_number int, error int")
    assert detect_changes(df, block_rows=32).count() == 0


def test_detections_equal_the_plain_detector(spark):
    series = {v: _series(2000, 1507, 0.02, 0.3, seed=v) + _series(900, 0, 0.05, 0) for v in range(3)}
    rows = [(f"v{v}", i + 1, 10 * i + v, i // 7, e) for v, errors in series.items() for i, e in enumerate(errors)]
    df = spark.createDataFrame(rows, "model_version string, ordinal long, tx_id long, step_number int, error int")
    expected = set()
    for v, errors in series.items():
        detector = Adwin()
        for i, e in enumerate(errors):
            if detector.update(float(e)) and detector.updates > 100:
                expected.add((f"v{v}", i + 1, 10 * i + v, i // 7, detector.estimate, detector.width))
    assert expected and {tuple(r) for r in detect_changes(df.repartition(5)).collect()} == expected


def test_a_stream_is_read_batch_by_batch():
    errors = _series(2048, 2048, 0.0, 0.5)
    read = []

    def batches():
        for start in range(0, len(errors), CLOCK):
            read.append(start)
            bits = sum(e << i for i, e in enumerate(errors[start:start + CLOCK]))
            yield pd.DataFrame({"_stream": ["a"], "model_version": ["a"], "ordinal": [start + CLOCK], "tx_id": [start],
                                "step_number": [1], "errors": [bits]})

    first = next(found for found in scan_blocks(batches(), 0.002, 100, 1) if len(found))
    assert first["ordinal"][0] == read[-1] + CLOCK < 2400


def test_progress_marks_only_the_row_that_raised_a_detection(spark):
    # Made-up errors that jump four times; every row is stored twice.
    errors = [e for k in range(5) for e in _series(400, 400, 0.02, 0.5, seed=k)]
    rows = [(i, 1 + i // 10, "v1", 0, e) for i, e in enumerate(errors) for _ in range(2)]
    facts = spark.createDataFrame(rows, "tx_id long, step_number int, model_version string, is_fraud_actual int, is_fraud_pred int") \
        .selectExpr("*", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS ingested_at")
    folder = tempfile.mkdtemp(prefix="progress-")
    facts.write.parquet(os.path.join(folder, "fact_transactions.parquet"))
    raised = {r.ordinal for r in detect_changes(monitoring.error_stream(facts)).collect()}
    progress = jobs.stream_progress(spark, folder).collect()
    assert len(progress) == len(rows) // 5 and any(n % 5 == 0 for n in raised)
    assert {r.rows_processed for r in progress if r.drift_state == "drift_detected"} == {n for n in raised if n % 5 == 0}
