"""Exports read back as they were written."""

from __future__ import annotations

from ledgerwatch.session import scratch_path
from ledgerwatch.sources import export


def test_csv_keeps_texts_and_nulls(spark):
    rows = [(1, " a "), (2, ""), (3, None), (4, 'x\ny"z",'), (5, "\\"), (6, 'a\\"b'), (None, "#c"), (8, '""'), (8, '""')]
    written = spark.createDataFrame(rows, "n int, `the.text` string").repartition(3)
    back = export.write_csv_roundtrip(written, scratch_path(spark, "export"))
    assert back.schema == written.schema
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


def test_empty_result_keeps_its_header(spark):
    path = scratch_path(spark, "export")
    export.write_csv(spark.createDataFrame([], "n int, t string"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ['"n","t"']
