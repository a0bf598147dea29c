"""Laws of the fitted tree, k-means, scaling and projection on warehouse rows."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from ledgerwatch.plans import modeling
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import Warehouse


def test_split_and_tree_laws(spark, medium_dir):
    split = {r.side: r for r in modeling.chronological_split(spark, medium_dir).collect()}
    assert split["train"].last_step < split["train"].cutoff_step <= split["test"].first_step
    scored = modeling.train_tree(spark, medium_dir, depth=3, min_leaf=5).collect()
    assert scored and all(0.0 <= r.score <= 1.0 for r in scored)
    assert all(r.predicted == int(r.score > 0.5) for r in scored)
    assert all(r.step >= split["test"].first_step for r in scored)


def test_tree_job_report_laws(spark, medium_dir):
    report = {r.split: r for r in modeling.train_tree_job(spark, medium_dir, depth=3).collect()}
    for r in report.values():
        assert r.tn + r.fp + r.fn + r.tp == r.rows
    assert report["baseline"].tp == 0 and report["baseline"].fp == 0
    assert report["train"].last_step < report["test"].first_step


def test_scaling_laws(spark, small_dir):
    scaled = np.array([r.scaled for r in modeling.scale_features(spark, small_dir).collect()])
    assert np.allclose(scaled.mean(axis=0), 0.0, atol=1e-9)
    stds = scaled.std(axis=0)
    assert all(abs(s - 1.0) < 1e-9 or s == 0.0 for s in stds)


def exact_silhouette(pts, labels):
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(axis=2))
    s = []
    for i in range(len(pts)):
        same = labels == labels[i]
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) - {labels[i]})
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_cluster_job_saves_every_row(spark, small_dir, tmp_path):
    profiles = modeling.cluster_job(spark, small_dir, runs_dir=str(tmp_path)).collect()
    total = modeling.mining_frame(spark, small_dir).count()
    assert [r.cluster for r in profiles] == [0, 1, 2] and sum(r.rows for r in profiles) == total
    saved = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/cluster_assignments")
    assert saved.count() == total and saved.where("x IS NULL OR y IS NULL OR cluster IS NULL").count() == 0


def test_feature_importance_sums_to_one(spark, medium_dir):
    rows = modeling.feature_importance(spark, medium_dir).collect()
    assert rows and abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert all(0 < r.importance <= 1 for r in rows)


def test_mining_sample_is_repeatable_and_exact(spark, small_dir):
    frame = modeling.mining_frame(spark, small_dir)
    total = frame.count()
    first = modeling.mining_sample(spark, small_dir, n=50, seed=7).collect()
    again = modeling.mining_sample(spark, small_dir, n=50, seed=7).collect()
    assert len(first) == 50 and sorted(first) == sorted(again)
    assert len({tuple(r) for r in first}) == 50
    assert modeling.mining_sample(spark, small_dir, n=total + 5).count() == total


def test_mining_sample_equals_plain_top_n(spark, small_dir):
    from ledgerwatch.operators import mining
    frame = modeling.mining_frame(spark, small_dir)
    plain = frame.orderBy(mining.uniform_rank(7), *mining.SIGNATURE_COLUMNS, "tx_id").limit(40).collect()
    assert sorted(modeling.mining_sample(spark, small_dir, n=40, seed=7).collect()) == sorted(plain)


def test_refresh_saves_and_lists_runs(spark, medium_dir):
    runs_dir = tempfile.mkdtemp(prefix="refresh-")
    wh = Warehouse(spark, medium_dir)
    stored = {r.run_id: r["count"] for r in wh.model_evaluations().groupBy("run_id").count().collect()}
    for new in (3, 6):
        rows = modeling.model_refresh_job(spark, medium_dir, runs_dir).collect()
        assert [r.position for r in rows] == list(range(1, 9 + new + 1))
        assert [r.kind for r in rows[:3]] == ["association", "clustering", "classification"]
        assert all(r.is_new and r.newest_of_kind for r in rows[:3]) and not any(r.is_new or r.newest_of_kind for r in rows[3:])
        frame = modeling.mining_frame(spark, medium_dir).count()
        assert rows[1].evidence_rows == rows[1].unique_rows == frame and rows[0].evidence_rows == 0 < rows[2].evidence_rows < frame
        assert all(r.evidence_rows == stored.get(r.run_id, 0) for r in rows[new:])


def test_kmeans_starts_share_their_scans(spark, small_dir):
    spark.sparkContext.setJobGroup("elbow", "elbow curve")
    try:
        curve = modeling.elbow_curve(spark, small_dir).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [row.k for row in curve] == [2, 3, 4, 5, 6]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("elbow")) < 150


def test_cleaning_counts_take_a_frame_at_hand(spark, small_dir):
    frame = modeling.mining_frame(spark, small_dir).transform(materialize)
    assert modeling.cleaning_counts(spark, small_dir, frame) == modeling.cleaning_counts(spark, small_dir)
