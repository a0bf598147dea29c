"""Loading laws: resuming adds nothing, and file-by-file loading equals the bulk load."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import ingest
from ledgerwatch.plans import ingestion
from ledgerwatch.sources import uploads
from ledgerwatch.sources.tables import Warehouse
from tests.compare import assert_same_rows


def _facts(spark, target):
    return {(r.file_id, r.line_no): (r.tx_id, r.orig_acc_key, r.dest_acc_key)
            for r in spark.read.parquet(f"{target}/facts").collect()}


def test_second_run_loads_nothing_and_reports_the_same(spark, small_dir):
    target = tempfile.mkdtemp(prefix="uploads-")
    first = sorted(ingestion.upload_ingest_job(spark, small_dir, target).collect())
    before = spark.read.parquet(f"{target}/facts").count()
    assert sorted(ingestion.upload_ingest_job(spark, small_dir, target).collect()) == first
    assert ingestion.stored(spark, target, "facts").count() == before
    assert before == ingestion.validate_transactions(spark, small_dir).where("valid").count()


def test_stopped_load_is_repeated_once(spark, small_dir, monkeypatch):
    target = tempfile.mkdtemp(prefix="stopped-")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingestion, "file_summary", stop)
        with pytest.raises(RuntimeError):
            ingestion.bulk_load(spark, small_dir, target)
    months = ingestion.bulk_load(spark, small_dir, target).collect()
    assert ingestion.bulk_load(spark, small_dir, target).collect() == months
    facts = ingestion.stored(spark, target, "facts")
    valid = ingestion.validate_transactions(spark, small_dir).where("valid").count()
    assert facts.count() == facts.select("file_id", "line_no").distinct().count() == valid
    assert spark.read.parquet(f"{target}/dim_time").count() >= facts.agg(F.max("step_number")).first()[0]


def test_import_loads_only_new_lines(spark, small_dir):
    target = tempfile.mkdtemp(prefix="imports-")
    report = ingestion.import_new_lines(spark, small_dir, target).collect()
    kept = ingestion.idempotent_import(spark, small_dir).where("keep").count()
    assert ingestion.stored(spark, target, "facts").count() == kept
    assert sum(r.valid - r.already_present for r in report) == kept


def test_incremental_import_counts_each_run(spark, medium_dir):
    target = tempfile.mkdtemp(prefix="incremental-")
    ids = sorted(r.file_id for r in Warehouse(spark, medium_dir).upload_files().select("file_id").collect())
    full = ingestion.incremental_import_job(spark, medium_dir, tempfile.mkdtemp(prefix="incremental-full-"))
    assert_same_rows(full, medium_dir, ingest.FIRST_IMPORT_SQL)
    full = {r.file_id: r for r in full.collect()}
    # The same files in two runs, of which the second also meets the signatures that the first has loaded.
    received = {r.file_id: r.received_at for r in Warehouse(spark, medium_dir).upload_files().collect()}
    first = sorted(ids, key=lambda i: (received[i], i))[:len(ids) // 2]
    ingestion.load_uploads(spark, medium_dir, target, only_files=first, only_new=True)
    second = {r.file_id: r for r in ingestion.incremental_import_job(spark, medium_dir, target).collect()}
    assert all(second[i].loaded == (0 if i in first else full[i].loaded) for i in ids)
    facts = ingestion.stored(spark, target, "facts").count()
    assert facts == sum(r.loaded for r in full.values())
    third = ingestion.incremental_import_job(spark, medium_dir, target).collect()
    assert all(r.loaded == 0 and r.already_present == full[r.file_id].already_present + full[r.file_id].loaded for r in third)
    assert all(r.rejected + r.already_present == r.total for r in third if r.status == "LOADED")
    assert ingestion.stored(spark, target, "facts").count() == facts


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_source_quality_comes_from_the_store(spark, name):
    folder, target = os.path.join(os.environ["TEST_DATA_DIR"], name), tempfile.mkdtemp(prefix="sources-")
    for _ in range(2):
        assert_same_rows(ingestion.source_quality_report(spark, folder, target), folder, uploads.SOURCE_QUALITY_SQL)


def test_file_by_file_equals_bulk(spark, small_dir):
    files = Warehouse(spark, small_dir).upload_files().orderBy("received_at", "file_id").collect()
    one_by_one = tempfile.mkdtemp(prefix="by-file-")
    for row in files:
        ingestion.load_uploads(spark, small_dir, one_by_one, only_files=[row.file_id])
    bulk = os.path.join(tempfile.mkdtemp(prefix="bulk-"), "store")
    months = ingestion.bulk_load(spark, small_dir, bulk)
    assert _facts(spark, one_by_one) == _facts(spark, bulk)
    stored = spark.read.parquet(f"{bulk}/facts")
    assert sum(r.loaded for r in months.collect()) == stored.count()
    accounts_a = {r.account_id: r.acc_key for r in spark.read.parquet(f"{one_by_one}/accounts").collect()}
    accounts_b = {r.account_id: r.acc_key for r in spark.read.parquet(f"{bulk}/accounts").collect()}
    assert accounts_a == accounts_b
    assert stored.where(F.col("month_number").isNull()).count() == 0
