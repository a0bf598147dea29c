"""Star-schema, OLAP and report jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import olap, star
from ledgerwatch.sources.tables import Warehouse


def star_rows(spark: SparkSession, data_dir: str, with_account: bool = False) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    rows = star.star_join(spark, wh.facts(), wh.accounts() if with_account else None, with_account)
    return rows.select(*star.STAR_COLUMNS)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension covering every loaded step (at least 744)."""
    return star.time_dimension(spark, Warehouse(spark, data_dir).facts())


def dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.transaction_types(spark)


def star_join(spark: SparkSession, data_dir: str, with_account: bool = False) -> DataFrame:
    """Facts joined to time and type (and the origin account when asked)."""
    return star_rows(spark, data_dir, with_account)


def scope_filter(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Star rows inside an optional type / fraud / night / step scope."""
    rows = star.scope_filter(star_rows(spark, data_dir), **scope)
    return rows.select("tx_id", "step_number", "type_name", "amount", "is_fraud_actual", "is_night")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with readable names and a flow label."""
    wh = Warehouse(spark, data_dir)
    return star.enrich_transactions(spark, wh.facts(), wh.accounts())


def olap_rollup(spark: SparkSession, data_dir: str, granularity: str = "WEEK", **scope) -> DataFrame:
    """Roll-up by one time level within an optional scope (default: all rows by week)."""
    return olap.rollup(star_rows(spark, data_dir), granularity, **scope)


def weekly_cashout_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-out fraud by week over the first 30-day month (steps 1-720)."""
    return olap.rollup(star_rows(spark, data_dir), "WEEK", types="CASH_OUT", step_start=1, step_end=720)


def olap_drilldown(spark: SparkSession, data_dir: str, parent_granularity: str = "WEEK", parent_value: int = 1,
                   **scope) -> DataFrame:
    """Children of one parent period (default: the days of week 1)."""
    return olap.drilldown(star_rows(spark, data_dir), parent_granularity, parent_value, **scope)


def olap_slice_type(spark: SparkSession, data_dir: str, type_name: str = "CASH_OUT",
                    granularity: str = "WEEK") -> DataFrame:
    """Roll-up of one type (default: cash-outs by week)."""
    return olap.slice_type(star_rows(spark, data_dir), type_name, granularity)


def olap_slice_dimension(spark: SparkSession, data_dir: str, dimension: str = "account_type",
                         value: str = "CUSTOMER", granularity: str = "WEEK") -> DataFrame:
    """Roll-up of one value of type, origin account type or risk tier."""
    return olap.slice_dimension(star_rows(spark, data_dir, with_account=True), dimension, value, granularity)


def olap_dice(spark: SparkSession, data_dir: str, types=("TRANSFER", "CASH_OUT"), granularity: str = "WEEK",
              **scope) -> DataFrame:
    """Chosen types side by side per period."""
    return olap.dice(star_rows(spark, data_dir), types, granularity=granularity, **scope)


def olap_pivot(spark: SparkSession, data_dir: str, row_dim: str = "day_of_week", col_dim: str = "type_name",
               measure: str = "amount", **scope) -> DataFrame:
    """Measure by a row dimension against the fixed values of a column dimension."""
    return olap.pivot(star_rows(spark, data_dir), row_dim, col_dim, measure, **scope)


def report_totals(spark: SparkSession, data_dir: str, granularity: str = "WEEK", **scope) -> DataFrame:
    """A roll-up with its grand-total row and both fraud rates."""
    return olap.report_totals(olap_rollup(spark, data_dir, granularity, **scope))


def period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the stored report requests."""
    wh = Warehouse(spark, data_dir)
    return olap.period_reports(star_rows(spark, data_dir), wh.report_requests(), wh.facts())


def rejected_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report requests that cannot be answered, with the reason."""
    return olap.rejected_requests(Warehouse(spark, data_dir).report_requests())


def preset_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four saved report scopes over all steps."""
    return olap.preset_reports(spark, star_rows(spark, data_dir))
