"""Worked cases of drift narration and report coverage on hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.operators import drift

FACTS = ("tx_id long, time_key int, type_key int, orig_acc_key long, dest_acc_key long, amount double, "
         "orig_balance_delta double, dest_balance_delta double, is_fraud_actual int, is_fraud_pred int, "
         "fraud_probability double, prediction_error double, step_number int, ingested_at timestamp_ntz, "
         "model_version string")
WHEN = dt.datetime(2026, 1, 1)


def _facts(spark, rows):
    full = [(i + 1, s, t, 1, 2, 10.0, 0.0, 0.0, y, 0, 0.0, 0.0, s, WHEN, "v") for i, (s, t, y) in enumerate(rows)]
    return spark.createDataFrame(full, FACTS)


def test_strongest_shift_and_empty_later_window(spark):
    before = [(300 + i % 50, 3, 1 if i < 2 else 0) for i in range(100)]
    after = [(350 + i % 50, 3, 1 if i < 8 else 0) for i in range(100)]
    events = spark.createDataFrame([(1, 350), (2, 1000)], "drift_id long, detected_at_step int")
    facts = _facts(spark, before + after)
    delta = drift.drift_type_delta(drift.drift_comparison(spark, events, facts, 100), events)
    shift = {r.drift_id: r for r in drift.strongest_type_shift(delta).collect()}
    assert shift[1].status == "shift" and shift[1].type_name == "CASH_OUT"
    assert (shift[1].before_rate, shift[1].after_rate) == (0.02, 0.08)
    assert shift[2].status == "no_data" and shift[2].type_name is None and shift[2].overall_before_rate is None


def test_too_little_evidence(spark):
    rows = [(300 + i, 1, 0) for i in range(5)] + [(350 + i, 1, 1) for i in range(5)]
    events = spark.createDataFrame([(7, 350)], "drift_id long, detected_at_step int")
    facts = _facts(spark, rows)
    delta = drift.drift_type_delta(drift.drift_comparison(spark, events, facts, 100), events)
    assert [r.status for r in drift.strongest_type_shift(delta).collect()] == ["too_little"]
