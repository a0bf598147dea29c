"""Each dirty fact trips its own quality check (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.operators import quality

FACTS = ("tx_id long, time_key int, type_key int, orig_acc_key long, dest_acc_key long, amount double, "
         "orig_balance_delta double, dest_balance_delta double, is_fraud_actual int, is_fraud_pred int, "
         "fraud_probability double, prediction_error double, step_number int, ingested_at timestamp_ntz, "
         "model_version string")
WHEN = dt.datetime(2026, 1, 1)


def _row(tx_id, time_key=5, type_key=1, amount=10.0, delta=-10.0, step=5):
    return (tx_id, time_key, type_key, 1, 2, amount, delta, 0.0, 0, 0, 0.0, 0.0, step, WHEN, "v")


def test_each_dirty_row_trips_its_check(spark):
    rows = [_row(1), _row(1), _row(2, time_key=None), _row(3, type_key=None), _row(4, amount=None),
            _row(5, time_key=0), _row(6, time_key=745), _row(7, amount=-1.0), _row(8, amount=float("nan")),
            _row(9, amount=-0.0), _row(10, delta=20.0), _row(11, delta=float("inf")), _row(12, delta=float("nan")),
            _row(13, amount=5.0, delta=5.0)]
    facts = spark.createDataFrame(rows, FACTS)
    report = {r.check: (r.status, r["count"]) for r in quality.quality_report(facts).collect()}
    assert report["null_keys"] == ("FAIL", 3)
    assert report["orphan_time"] == ("FAIL", 3)
    assert report["negative_amount"] == ("FAIL", 1)
    assert report["duplicate_ids"] == ("FAIL", 1)
    assert report["balance_anomaly"] == ("WARNING", 2)


def test_clean_rows_pass(spark):
    facts = spark.createDataFrame([_row(1), _row(2, time_key=744, step=744)], FACTS)
    assert {r.status for r in quality.quality_report(facts).collect()} == {"PASS"}


def test_empty_table_passes(spark):
    facts = spark.createDataFrame([], FACTS)
    assert {(r.status, r["count"]) for r in quality.quality_report(facts).collect()} == {("PASS", 0)}
