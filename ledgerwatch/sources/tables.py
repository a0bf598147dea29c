"""Access to the stored tables of a warehouse folder.

Every table is one Parquet dataset named after the table.  Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = (
    "fact_transactions",
    "accounts",
    "raw_transfers",
    "upload_files",
    "drift_events",
    "mining_runs",
    "model_evaluations",
    "report_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Named accessors for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def facts(self) -> DataFrame:
        return self.table("fact_transactions")

    def accounts(self) -> DataFrame:
        return self.table("accounts")

    def raw_lines(self) -> DataFrame:
        return self.table("raw_transfers")

    def upload_files(self) -> DataFrame:
        return self.table("upload_files")

    def drift_events(self) -> DataFrame:
        return self.table("drift_events")

    def mining_runs(self) -> DataFrame:
        return self.table("mining_runs")

    def model_evaluations(self) -> DataFrame:
        return self.table("model_evaluations")

    def report_requests(self) -> DataFrame:
        return self.table("report_requests")
