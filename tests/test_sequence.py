"""Blocked ordinals and frames equal their plain single-window versions."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch.functions.sequence import dense_ordinals, forward_fill, halo_window, keep_home, with_halo_blocks
from ledgerwatch.operators import monitoring


def _rows(n, keys=("a", "b", "c"), seed=7):
    rnd = random.Random(seed)
    # One key holds most rows, as a hot model version would.
    return [(rnd.choice(keys) if rnd.random() < 0.3 else keys[0], i * 3 + rnd.randint(0, 2), rnd.randint(0, 1),
             rnd.randint(0, 1)) for i in range(n)]


def test_dense_ordinals_match_row_number(spark):
    df = spark.createDataFrame(_rows(700), "k string, t long, y int, p int")
    ours = dense_ordinals(df, order=["t"], buckets=[F.floor(F.col("t") / 50)], by=["k"], name="n")
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t")).cast("long"))
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_dense_ordinals_without_groups(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "t long")
    ours = dense_ordinals(df, order=["t"], buckets=[F.floor(F.col("t") / 10)], name="n")
    assert sorted((r.t, r.n) for r in ours.collect()) == [(t, t + 1) for t in range(101)]


def test_halo_blocks_equal_plain_frame(spark):
    df = spark.createDataFrame(_rows(900), "k string, t long, y int, p int")
    seq = dense_ordinals(df, order=["t"], buckets=[F.floor(F.col("t") / 64)], by=["k"])
    blocked = with_halo_blocks(seq, "ordinal", halo=29, block_rows=40)
    blocked = keep_home(blocked.withColumn("s", F.sum("y").over(halo_window(["k"], "ordinal", -29))))
    plain = seq.withColumn("s", F.sum("y").over(Window.partitionBy("k").orderBy("ordinal").rowsBetween(-29, 0)))
    assert sorted(blocked.select("k", "ordinal", "s").collect()) == sorted(plain.select("k", "ordinal", "s").collect())


def test_forward_fill_matches_pandas(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("xy"), i + 1, rnd.random() if rnd.random() < 0.2 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, n long, v double")
    ours = {(r.k, r.n): r.f for r in forward_fill(df, "n", ["k"], "v", "f", block_rows=17).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "n", "v"]).sort_values("n")
    pdf["f"] = pdf.groupby("k")["v"].ffill()
    for k, n, f in pdf[["k", "n", "f"]].itertuples(index=False):
        expected = None if pd.isna(f) else f
        assert ours[(k, n)] == expected


def test_rolling_metrics_blocks_equal_single_block(spark):
    rows = [(i + 1, 1 if i % 7 == 0 else 0, 1 if i % 5 == 0 else 0, "m1") for i in range(1300)]
    facts = spark.createDataFrame(rows, "tx_id long, is_fraud_actual int, is_fraud_pred int, model_version string") \
        .withColumn("ingested_at", F.to_timestamp(F.lit("2026-01-01 00:00:00")))
    small = {(r.ordinal): (r.accuracy, r.f1) for r in monitoring.rolling_metrics(facts, block_rows=600).collect()}
    whole = {(r.ordinal): (r.accuracy, r.f1) for r in monitoring.rolling_metrics(facts, block_rows=10_000).collect()}
    assert small == whole and len(small) == 1300


def test_error_rates_blocks_equal_single_block(spark):
    rows = [(i + 1, 1 if i % 9 == 0 else 0, 1 if (i % 4 == 0 or i > 700) else 0, "m1") for i in range(1100)]
    facts = spark.createDataFrame(rows, "tx_id long, is_fraud_actual int, is_fraud_pred int, model_version string") \
        .withColumn("ingested_at", F.to_timestamp(F.lit("2026-01-01 00:00:00")))
    seq = monitoring.version_sequence(facts)
    small = {r.ordinal: (r.error_rate_before, r.error_rate_after) for r in monitoring.error_rates(seq, 300).collect()}
    whole = {r.ordinal: (r.error_rate_before, r.error_rate_after) for r in monitoring.error_rates(seq, 5000).collect()}
    assert small == whole and len(small) == 1100
    assert small[1] == (0.0, 0.0) and small[50][0] == 0.0
