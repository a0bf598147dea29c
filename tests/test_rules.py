"""Itemsets, rules and the rule diff against a brute-force Python miner."""

from __future__ import annotations

import math
import random
from itertools import combinations


from ledgerwatch.operators import rules

ATTRIBUTES = {"type": ["PAYMENT", "TRANSFER", "CASH_OUT"], "amount_bin": ["LOW", "HIGH"],
              "time_period": ["MORNING", "EVENING"], "isFraud": ["FRAUD", "LEGIT", None]}


def _baskets(n, seed=11):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        items = []
        for attr, values in ATTRIBUTES.items():
            v = rnd.choice(values)
            if attr == "type" and rnd.random() < 0.4:
                v = "TRANSFER"
            if attr == "isFraud" and items[0] == "type=TRANSFER" and rnd.random() < 0.6:
                v = "FRAUD"
            if v is not None:
                items.append(f"{attr}={v}")
        out.append((i, sorted(items)))
    return out


def brute_itemsets(baskets, min_support):
    counts = {}
    for _, items in baskets:
        for k in range(1, 4):
            for combo in combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    n = len(baskets)
    return {c: v / n for c, v in counts.items() if v / n >= min_support}


def brute_rules(itemsets, min_confidence):
    out = {}
    for items, support in itemsets.items():
        if len(items) < 2:
            continue
        for k in range(1, len(items)):
            for ante in combinations(items, k):
                cons = tuple(i for i in items if i not in ante)
                conf = support / itemsets[ante]
                if conf >= min_confidence:
                    out[",".join(ante) + " -> " + ",".join(cons)] = (support, conf, conf / itemsets[cons])
    return out


def test_itemsets_and_rules_match_brute_force(spark):
    data = _baskets(600)
    df = spark.createDataFrame(data, "tx_id long, items array<string>")
    ours = {tuple(r["items"]): r["support"] for r in rules.frequent_itemsets(df, 0.05).collect()}
    expected = brute_itemsets(data, 0.05)
    assert ours.keys() == expected.keys()
    assert all(math.isclose(ours[k], expected[k]) for k in ours)
    found = {r.rule_id: (r.support, r.confidence, r.lift)
             for r in rules.association_rules(rules.frequent_itemsets(df, 0.05), 0.2).collect()}
    wanted = brute_rules(expected, 0.2)
    assert found.keys() == wanted.keys()
    for key, values in found.items():
        assert all(math.isclose(a, b) for a, b in zip(values, wanted[key]))
    assert any(len(r.split(" -> ")[1].split(",")) == 2 for r in found)


def test_weighted_baskets_equal_repeated_rows(spark):
    data = _baskets(200, seed=5)
    plain = spark.createDataFrame(data + data, "tx_id long, items array<string>")
    weighted = spark.createDataFrame([(i, b, 2) for i, b in data], "tx_id long, items array<string>, w long")
    a = {tuple(r["items"]): r["support"] for r in rules.frequent_itemsets(plain, 0.02).collect()}
    b = {tuple(r["items"]): r["support"] for r in rules.frequent_itemsets(weighted, 0.02, weight="w").collect()}
    assert a == b


def test_no_rows_gives_no_itemsets(spark):
    empty = spark.createDataFrame([], "tx_id long, items array<string>")
    assert rules.frequent_itemsets(empty, 0.05).count() == 0


def _rule_frame(spark, rows):
    return spark.createDataFrame(rows, "rule_id string, antecedents array<string>, consequents array<string>, "
                                       "support double, confidence double, lift double")


def test_rule_diff_statuses(spark):
    fraud = ["isFraud=FRAUD"]
    pre = _rule_frame(spark, [("a -> isFraud=FRAUD", ["a"], fraud, 0.1, 0.6, 2.0),
                              ("b -> isFraud=FRAUD", ["b"], fraud, 0.1, 0.6, 2.0),
                              ("c -> isFraud=FRAUD", ["c"], fraud, 0.1, 0.6, 2.0),
                              ("d -> x", ["d"], ["x"], 0.1, 0.9, 3.0)])
    post = _rule_frame(spark, [("b -> isFraud=FRAUD", ["b"], fraud, 0.1, 0.65, 2.1),
                               ("c -> isFraud=FRAUD", ["c"], fraud, 0.2, 0.8, 2.0),
                               ("e -> isFraud=FRAUD", ["e"], fraud, 0.1, 0.7, 4.0)])
    got = {(r.status, r.rule_id): r for r in rules.rule_diff(pre, post, 1.0).collect()}
    assert set(got) == {("EXTINCT", "a -> isFraud=FRAUD"), ("SHIFTED", "c -> isFraud=FRAUD"),
                        ("EMERGED", "e -> isFraud=FRAUD")}
    assert got[("EMERGED", "e -> isFraud=FRAUD")].pre_lift is None
    assert all(r.total_in_status == 1 and r.rank == 1 for r in got.values())


def test_discretize_items(spark):
    frame = spark.createDataFrame([(1, 25, "cash_out", 250000.0, -10.0, 0.0, 1), (2, 1, None, -5.0, 0.0, 0.0, None)],
                                  "tx_id long, step int, type string, amount double, orig_balance_delta double, "
                                  "dest_balance_delta double, label int")
    got = {r.tx_id: r["items"] for r in rules.discretize(frame).collect()}
    assert got[1] == ["amount_bin=HIGH", "drain_type=DECREASE", "isFraud=FRAUD", "time_period=LATE_NIGHT",
                      "type=CASH_OUT"]
    assert got[2] == ["amount_bin=VERY_HIGH", "drain_type=UNCHANGED", "time_period=LATE_NIGHT", "type=NONE"]
