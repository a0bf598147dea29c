"""Header checks and line validation on hand-made odd lines (made up for the test)."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.sources import uploads

FULL = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest",
        "newbalanceDest", "isFraud", "isFlaggedFraud"]
RAW = ("file_id string, line_no int, step string, type string, amount string, nameOrig string, oldbalanceOrg string, "
       "newbalanceOrig string, nameDest string, oldbalanceDest string, newbalanceDest string, isFraud string, "
       "isFlaggedFraud string")


def _files(spark):
    when = dt.datetime(2026, 1, 1)
    no_names = [c for c in FULL if c not in ("nameOrig", "nameDest")]
    no_amount = [c for c in FULL if c != "amount"]
    return spark.createDataFrame([("f1", "CSV upload", FULL, when), ("f2", "CSV upload", no_names, when),
                                  ("f3", "CSV upload", no_amount, when), ("f4", "CSV upload", FULL, when)],
                                 "file_id string, source string, header array<string>, received_at timestamp")


def _line(file_id, n, step="10", type_="TRANSFER", amount="100.0", orig="C1", label="0", **kw):
    cells = {"oldbalanceOrg": "500", "newbalanceOrig": "400", "oldbalanceDest": "0", "newbalanceDest": "100"}
    cells.update(kw)
    return (file_id, n, step, type_, amount, orig, cells["oldbalanceOrg"], cells["newbalanceOrig"], kw.get("dest", "M1"),
            cells["oldbalanceDest"], cells["newbalanceDest"], label, "0")


def test_header_check(spark):
    raw = spark.createDataFrame([_line("f1", 1), _line("f1", 1)], RAW)
    scan = {r.file_id: r for r in uploads.csv_scan(_files(spark), raw).collect()}
    assert scan["f1"].ok and scan["f1"].lines == 1
    assert scan["f2"].ok and scan["f2"].lines == 0
    assert not scan["f3"].ok and scan["f3"].missing == ["amount"]


def test_reasons_in_order(spark):
    lines = [
        _line("f1", 1),                                        # valid
        _line("f1", 2, step="744.0", label=""),                 # valid, pending
        _line("f1", 3, step="12.5"),                            # bad_step
        _line("f1", 4, step="100001", type_="cash_out"),        # bad_step, bad_type
        _line("f1", 5, amount="1,250.00"),                      # bad_amount
        _line("f1", 6, amount="nan", oldbalanceOrg="-1"),       # bad_amount, bad_balance
        _line("f1", 7, orig=""),                                # bad_name
        _line("f1", 8, label="3"),                              # bad_label
        _line("f1", 9, label="1.0", type_=" PAYMENT"),          # bad_type
        _line("f1", 10, step="", amount="inf", label="yes"),    # bad_step, bad_amount, bad_label
    ]
    raw = spark.createDataFrame(lines, RAW)
    got = {r.line_no: r for r in uploads.validate_transactions(_files(spark), raw).collect()}
    assert got[1].valid and got[1].isFraud == 0 and got[1].step == 10
    assert got[2].valid and got[2].isFraud is None and got[2].step == 744
    assert got[3].reasons == ["bad_step"]
    assert got[4].reasons == ["bad_step", "bad_type"]
    assert got[5].reasons == ["bad_amount"]
    assert got[6].reasons == ["bad_amount", "bad_balance"]
    assert got[7].reasons == ["bad_name"]
    assert got[8].reasons == ["bad_label"]
    assert got[9].reasons == ["bad_type"]
    assert got[10].reasons == ["bad_step", "bad_amount", "bad_label"]
    assert got[3].step is None and got[3].amount is None


def test_absent_name_columns_default(spark):
    line = list(_line("f2", 1))
    line[5] = None
    line[8] = None
    raw = spark.createDataFrame([tuple(line)], RAW)
    row = uploads.validate_transactions(_files(spark), raw).collect()[0]
    assert row.valid and row.nameOrig == "C_MANUAL" and row.nameDest == "M_MANUAL"
