"""Dashboard, quality, browsing and export jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import accounts, browse, dashboards, quality, star
from ledgerwatch.plans.reporting import olap_rollup, star_rows
from ledgerwatch.session import scratch_path
from ledgerwatch.sources import export
from ledgerwatch.sources.tables import WAREHOUSE_TABLES, Warehouse


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, fraud percent, detections and the active model's rolling accuracy and F1."""
    wh = Warehouse(spark, data_dir)
    return dashboards.kpi_summary(wh.facts(), wh.drift_events(), wh.mining_runs())


def overview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.overview_totals(Warehouse(spark, data_dir).facts())


def risk_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.risk_by_type(spark, Warehouse(spark, data_dir).facts())


def weekly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.weekly_risk_trend(Warehouse(spark, data_dir).facts())


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.daily_volume(Warehouse(spark, data_dir).facts())


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.activity_heatmap(spark, star_rows(spark, data_dir))


def predictions_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.predictions_by_version(Warehouse(spark, data_dir).facts())


def warehouse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column list of every stored table."""
    wh = Warehouse(spark, data_dir)
    return dashboards.table_stats({name: wh.table(name) for name in WAREHOUSE_TABLES})


def _check(spark: SparkSession, data_dir: str, condition_of, failing: str = "FAIL") -> DataFrame:
    facts = Warehouse(spark, data_dir).facts()
    return quality.single_check(facts, condition_of(facts), failing)


def dq_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, lambda f: quality.null_keys())


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, lambda f: quality.orphan_time(star.time_span(f)))


def dq_negative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, lambda f: quality.negative_amount())


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ids(Warehouse(spark, data_dir).facts())


def dq_balance_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, lambda f: quality.balance_anomaly(), "WARNING")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five quality checks in one pass over the facts."""
    return quality.quality_report(Warehouse(spark, data_dir).facts())


def recent_transactions(spark: SparkSession, data_dir: str, limit: int = 20, flagged_only: bool = False) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return browse.recent_transactions(spark, wh.facts(), wh.accounts(), limit, flagged_only)


def search_transactions(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    return browse.search_transactions(Warehouse(spark, data_dir).facts(), q)


def change_feed(spark: SparkSession, data_dir: str, after_tx_id: int | None = 0,
                after_drift_id: int | None = 0) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return browse.change_feed(wh.facts(), wh.drift_events(), after_tx_id, after_drift_id)


def drift_event_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.drift_event_list(Warehouse(spark, data_dir).drift_events())


def run_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return browse.run_registry(wh.mining_runs(), wh.model_evaluations(), wh.facts())


def export_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly roll-up as a fully quoted CSV (and a JSON report), then read the CSV back."""
    out_dir = out_dir or scratch_path(spark, "export")
    result = olap_rollup(spark, data_dir, "WEEK")
    back = export.write_csv_roundtrip(result, f"{out_dir}/rollup_csv")
    export.write_json(result.select(F.lit("olap_rollup").alias("report"), F.struct(*result.columns).alias("row")),
                      f"{out_dir}/rollup_json")
    return back


def account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account has sent and received, with the fraud on either side."""
    wh = Warehouse(spark, data_dir)
    return accounts.account_exposure(wh.facts(), wh.accounts())
