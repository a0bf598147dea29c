"""A log of finished writes below a folder.

A job writes the tables of one step into folders of their own, then records the
step.  Readers look at recorded steps only, so they never see half of one, and a
step that was stopped is written again under the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerwatch.session import path_exists


def record(spark: SparkSession, folder: str, name: str, schema: str, *values) -> None:
    """Record the step ``name`` with one row of ``values``."""
    spark.createDataFrame([values], schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/log/step={name}")


def recorded(spark: SparkSession, folder: str) -> list[Row]:
    """The rows of all recorded steps, in order of their names; each has its name as ``step``."""
    if not path_exists(spark, f"{folder}/log"):
        return []
    return sorted(spark.read.parquet(f"{folder}/log").collect(), key=lambda r: r["step"])


def read_recorded(spark: SparkSession, folder: str, table: str, steps: list[str]) -> DataFrame:
    """The rows that the given steps wrote to ``table``."""
    return spark.read.option("basePath", f"{folder}/{table}").parquet(*(f"{folder}/{table}/step={s}" for s in steps))
