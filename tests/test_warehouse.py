"""Stored measures and repaired fact stores."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import measures, quality, repair
from ledgerwatch.plans import warehouse
from ledgerwatch.sources.tables import Warehouse
from tests.compare import assert_same_rows


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("days", [7, 400])
def test_measures_match_one_pass(spark, medium_dir, days):
    for folder in (medium_dir, odd_dir()):
        assert_same_rows(warehouse.hourly_measures_job(spark, folder, load_days=days), folder, measures.HOURLY_MEASURES_SQL)


def test_repair_matches_sql_and_is_final(spark, medium_dir):
    for folder in (medium_dir, odd_dir()):
        target = tempfile.mkdtemp(prefix="repaired-")
        report = warehouse.fact_repair_job(spark, folder, target)
        assert_same_rows(report, folder, repair.REPAIR_REPORT_SQL)
        assert sum(r.copies_removed + r.quarantined + r.clean_rows for r in report.collect()) == Warehouse(spark, folder).facts().count()
        clean = warehouse.current_version(spark, target)
        span = F.lit(spark.read.parquet(f"{clean}/dim_time.parquet").count())
        facts = Warehouse(spark, clean).facts()
        failing = quality.null_keys() | quality.orphan_time(span) | quality.negative_amount()
        assert facts.where(failing).isEmpty() and facts.count() == facts.select("tx_id").distinct().count()
        again = warehouse.fact_repair_job(spark, clean, target).collect()
        assert all(r.copies_removed == r.quarantined == 0 and not r.reasons for r in again)
        second = warehouse.current_version(spark, target)
        assert second != clean and Warehouse(spark, second).facts().exceptAll(facts).isEmpty()
