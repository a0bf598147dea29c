"""Calibrated scores against plain least squares, and retraining that must beat the stored predictions."""

from __future__ import annotations

import json
import random

import numpy as np

from ledgerwatch.operators import calibration
from ledgerwatch.plans import modeling, registry
from ledgerwatch.session import ship_package


def plain_rates(counts):
    """Non-decreasing least squares by its min-max formula: {score: rate}."""
    scores = sorted(counts)
    rows, frauds = (np.array([counts[s][k] for s in scores], float) for k in (0, 1))

    def mean(i, j):
        return frauds[i:j + 1].sum() / rows[i:j + 1].sum()

    return {s: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, s in enumerate(scores)}


def test_calibration_matches_plain_least_squares(spark):
    ship_package(spark)
    rng = random.Random(4)
    tests = [(f"r{i % 2}", (s := rng.randrange(1, 90) / 100), int(rng.random() < s)) for i in range(900)]
    facts = [("r0", rng.randrange(0, 101) / 100, None) for _ in range(300)] + [("r0", 0.5, 1), ("r9", 0.5, None), (None, 0.5, None), ("r1", None, None)]
    odd = [("r0", float("nan"), 1), ("r0", None, 1), ("r0", float("inf"), 0)]
    scores = calibration.score_counts(spark.createDataFrame(tests + odd, "run_id string, score double, actual int"))
    stored = spark.createDataFrame(facts, "model_version string, fraud_probability double, is_fraud_actual int")
    got = {(r.run_id, r.score): r for r in calibration.expected_frauds(scores, calibration.fit_curves(scores, ranges=5), stored).collect()}
    assert {run for run, _ in got} == {"r0", "r1"}
    for run in ("r0", "r1"):
        counts = {}
        for name, score, actual in tests:
            if name == run:
                rows, frauds = counts.get(score, (0, 0))
                counts[score] = rows + 1, frauds + actual
        rates = plain_rates(counts)
        pending = [s for name, s, label in facts if name == run and s is not None and label is None]
        assert {s for name, s in got if name == run} == set(counts) | set(pending)
        for (name, score), r in got.items():
            if name == run:
                expected = np.interp(score, sorted(rates), [rates[s] for s in sorted(rates)])
                assert abs(r.calibrated - expected) < 1e-9 and (r.test_rows, r.test_frauds) == counts.get(score, (0, 0))
                assert r.pending_rows == pending.count(score) and abs(r.expected_frauds - r.pending_rows * expected) < 1e-6


def test_only_an_approved_candidate_becomes_active(spark, medium_dir, tmp_path):
    runs_dir = str(tmp_path)
    r = modeling.guarded_retrain_job(spark, medium_dir, runs_dir).first()
    assert r.current_tp + r.current_fn == r.candidate_tp + r.candidate_fn == r.frauds
    saved = registry.saved_runs(spark, runs_dir).first()
    assert json.loads(saved.report_json)["decision"]["approved"] == r.approved == (r.candidate_f1 > r.current_f1)
    assert registry.newest_run_id(spark, runs_dir) == (saved.run_id if r.approved else None)
