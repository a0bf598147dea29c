"""Laws of the ingestion operators on hand-built typed lines (made up for the test)."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.operators import ingest

LINES = ("file_id string, line_no int, received_at timestamp, source string, step int, type string, amount double, "
         "nameOrig string, oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double, "
         "newbalanceDest double, isFraud int")
ACCOUNTS = ("acc_key long, account_id string, account_type string, name_prefix string, first_seen_step int, "
            "risk_tier string")
EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def _lines(spark):
    rows = [("f2", 1, LATE, "CSV", 50, "CASH_OUT", 1000.0, "C9", 5000.0, 4000.0, "Mnew", 0.0, 0.0, 1),
            ("f1", 2, EARLY, "CSV", 40, "CASH_OUT", 300.0, "Cknown", 300.0, 0.0, "c_low", 0.0, 300.0, 1),
            ("f1", 1, EARLY, "CSV", 30, "PAYMENT", 10.0, "C9", 100.0, 90.0, "Mnew", 0.0, 0.0, None),
            ("f1", 3, EARLY, "CSV", 400, "TRANSFER", 12.345, "Cknown", 10.0, 0.0, "C9", 0.0, 0.0, 1)]
    return spark.createDataFrame(rows, LINES)


def test_new_accounts_follow_arrival_order(spark):
    stored = spark.createDataFrame([(7, "Cknown", "CUSTOMER", "C", 1, "LOW")], ACCOUNTS)
    added = {r.account_id: r for r in ingest.new_accounts(stored, _lines(spark)).collect()}
    assert {k: v.acc_key for k, v in added.items()} == {"C9": 8, "Mnew": 9, "c_low": 10}
    assert added["C9"].first_seen_step == 30 and added["c_low"].account_type == "UNKNOWN"
    assert added["Mnew"].account_type == "MERCHANT" and added["C9"].name_prefix == "C"
    merged = ingest.upsert_accounts(stored, _lines(spark))
    assert ingest.new_accounts(merged, _lines(spark)).count() == 0


def test_fact_rows_take_new_ids_in_arrival_order(spark):
    stored = spark.createDataFrame([(7, "Cknown", "CUSTOMER", "C", 1, "LOW")], ACCOUNTS)
    lines = ingest.unscored(_lines(spark))
    accounts = ingest.upsert_accounts(stored, lines)
    facts = spark.createDataFrame([(100,)], "tx_id long")
    rows = {(r.file_id, r.line_no): r for r in ingest.fact_rows(lines, accounts, facts).collect()}
    assert [rows[k].tx_id for k in [("f1", 1), ("f1", 2), ("f1", 3), ("f2", 1)]] == [101, 102, 103, 104]
    assert rows[("f1", 1)].is_fraud_actual is None and rows[("f1", 1)].prediction_error is None
    assert rows[("f2", 1)].orig_balance_delta == -1000.0 and rows[("f1", 2)].type_key == 3


def test_what_if_shift_laws(spark):
    lines = _lines(spark)
    once = ingest.what_if_shift(lines, from_step=350)
    twice = ingest.what_if_shift(once, from_step=350)
    by_key = {(r.file_id, r.line_no): r for r in once.collect()}
    assert once.count() == lines.count()
    shifted = by_key[("f1", 3)]
    assert shifted.type == "TRANSFER" and shifted.amount == 4.94 and shifted.newbalanceOrig == 5.06
    assert by_key[("f2", 1)].amount == 1000.0 and by_key[("f1", 1)].amount == 10.0
    again = {(r.file_id, r.line_no): r.amount for r in twice.collect()}
    assert again[("f1", 3)] == 1.98
