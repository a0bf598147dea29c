"""Plan checks: filters reach the scan, unused columns are pruned, Python runs only where serial."""

from __future__ import annotations

import pytest

from ledgerwatch.operators import ingest
from ledgerwatch.plans import dashboards, ingestion, modeling, monitoring, reporting
from ledgerwatch.sources.tables import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reporting.olap_rollup, reporting.period_reports, reporting.enrich_transactions, dashboards.overview_totals,
    dashboards.quality_report, dashboards.kpi_summary, ingestion.validate_transactions, ingestion.csv_scan,
    modeling.mining_frame, modeling.scale_features, monitoring.rolling_metrics, monitoring.drift_error_rates,
    monitoring.drift_comparison,
], ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scope_reaches_the_scan_and_columns_are_pruned(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = reporting.olap_rollup(spark, small_dir, "WEEK", types="CASH_OUT", step_start=1, step_end=720)
    plan = _plan(df)
    assert "LessThanOrEqual(step_number,720)" in plan and "GreaterThanOrEqual(step_number,1)" in plan
    fact_scans = [line for line in plan.split("\n") if "fact_transactions" in line and "ReadSchema" in line]
    assert fact_scans and all("model_version" not in line and "ingested_at" not in line for line in fact_scans)


def test_type_dimension_is_broadcast(spark, small_dir):
    plan = _plan(reporting.star_join(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_never_compare_facts_with_requests(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reporting.period_reports(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above_facts = plan.split("fact_transactions")[0]
    assert "CartesianProduct" not in plan
    assert plan.count("BroadcastNestedLoopJoin") <= 1, above_facts  # the one-row coverage


def test_names_are_counted_before_they_meet_the_accounts(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    lines = ingestion.valid_lines(spark, small_dir)
    plan = ingest.first_mentions(wh.accounts(), lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and plan.index("Join LeftOuter") < plan.index("Aggregate")  # the join is above


def test_import_marks_join_on_the_place_of_a_line(spark, small_dir):
    frame = modeling.mining_frame(spark, small_dir)
    plan = ingest.import_marks(ingestion.valid_lines(spark, small_dir), frame)._jdf.queryExecution().optimizedPlan().toString()
    outer = next(line for line in plan.split("\n") if "Join LeftOuter" in line)
    assert "file_id" in outer and "line_no" in outer and "_s_step" not in outer
