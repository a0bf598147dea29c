"""Browsing on small hand-built facts (made up for the test), odd rows included."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.operators import browse

FACTS = ("tx_id long, time_key int, type_key int, orig_acc_key long, dest_acc_key long, amount double, "
         "orig_balance_delta double, dest_balance_delta double, is_fraud_actual int, is_fraud_pred int, "
         "fraud_probability double, prediction_error double, step_number int, ingested_at timestamp_ntz, "
         "model_version string")
WHEN = dt.datetime(2026, 1, 1)


def _fact(tx_id, type_key=3, pred=0, label=0, step=10, orig=1, dest=2):
    return (tx_id, step, type_key, orig, dest, 100.0, -100.0, 100.0, label, pred, 0.1, 0.1, step, WHEN, "v1")


def _frames(spark):
    facts = spark.createDataFrame([_fact(1, pred=1), _fact(2), _fact(3, pred=1, label=1), _fact(4, type_key=7),
                                   _fact(5, pred=None, label=None, orig=99), _fact(5, pred=None, label=None)], FACTS)
    accounts = spark.createDataFrame([(1, "C123456", "CUSTOMER", "C", 1, "LOW"), (2, "M1", "MERCHANT", "M", 1, "LOW")],
                                     "acc_key long, account_id string, account_type string, name_prefix string, "
                                     "first_seen_step int, risk_tier string")
    events = spark.createDataFrame([(1, 5), (2, 9)], "drift_id long, detected_at_step int")
    return facts, accounts, events


def test_recent_clamps_and_filters_before_limit(spark):
    facts, accounts, _ = _frames(spark)
    assert [r.tx_id for r in browse.recent_transactions(spark, facts, accounts, limit=0).collect()] == [5]
    flagged = browse.recent_transactions(spark, facts, accounts, limit=500, flagged_only=True).collect()
    assert [r.tx_id for r in flagged] == [3, 1]
    row = [r for r in browse.recent_transactions(spark, facts, accounts, 100).collect() if r.tx_id == 1][0]
    assert row.nameOrig == "C123456" and row.nameDest == "M1" and row.flow == "C→M"
    unknown = [r for r in browse.recent_transactions(spark, facts, accounts, 100).collect() if r.tx_id == 4][0]
    assert unknown.type == "TRANSFER"


def test_recent_rows_join_only_the_accounts_they_name(spark):
    facts, accounts, _ = _frames(spark)
    plan = browse.recent_transactions(spark, facts, accounts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2 and plan.count("Join LeftSemi") == 2


def test_search_ignores_case_and_keeps_spaces(spark):
    facts, _, _ = _frames(spark)
    assert {r.tx_id for r in browse.search_transactions(facts, "CASH OUT").collect()} == {1, 2, 3, 5}
    assert {r.tx_id for r in browse.search_transactions(facts, "cash_out").collect()} == {1, 2, 3, 5}
    assert [r.type for r in browse.search_transactions(facts, "4 ").collect()] == [""]
    assert browse.search_transactions(facts, "").count() == 6


def test_change_feed_pages_and_missing_cursor(spark):
    facts, _, events = _frames(spark)
    rows = browse.change_feed(facts, events, after_tx_id=-5, after_drift_id=1).collect()
    assert [(r.kind, r.id) for r in rows] == [("drift", 2), ("tx", 1), ("tx", 3)]
    assert {(r.next_tx_id, r.next_drift_id) for r in rows} == {(5, 2)}
    only = browse.change_feed(facts, events, after_tx_id=None, after_drift_id=0).collect()
    assert [(r.kind, r.next_tx_id, r.next_drift_id) for r in only] == [("cursor", 5, 2)]


def test_only_whole_json_objects_are_rule_summaries(spark):
    # Made-up summaries, most of them broken on purpose.
    texts = ['{"emerged":[1,2]}', "{'emerged':[1]}", '{"a":1} junk', '{"a":1}] x', '{"a":1}} x', "[1]", None, ""]
    events = spark.createDataFrame(
        [(i, 1, 0.1, 0.2, False, "m", t) for i, t in enumerate(texts)],
        "drift_id long, detected_at_step int, error_rate_before double, error_rate_after double, is_injected boolean, "
        "model_version string, rules_json string")
    listed = {r.drift_id: (r.rules_ok, r.total_emerged) for r in browse.drift_event_list(events).collect()}
    assert listed == {0: (True, 2)} | {i: (False, 0) for i in range(1, len(texts))}
