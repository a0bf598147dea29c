"""Saved mining runs: models, reports and per-row results below a runs folder.

A run is written in a fixed order: the model (classification runs), then its
per-row rows (evaluations or cluster assignments, partitioned by ``run_id``),
then the run row itself.  The run row is written last and acts as the commit:
readers list runs from the run table only, so a run interrupted before its run
row is never seen, and its partial folders are overwritten when it is redone.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.order import ordered
from ledgerwatch.operators import scoring
from ledgerwatch.session import path_exists

RUN_SCHEMA = "run_id string, kind string, report_json string"


def write_run(spark: SparkSession, runs_dir: str, run_id: str, kind: str, report: dict,
              rows: DataFrame | None = None, rows_table: str | None = None, model=None) -> None:
    if model is not None:
        model.write().overwrite().save(f"{runs_dir}/models/{run_id}")
    if rows is not None and rows_table:
        rows.write.mode("overwrite").parquet(f"{runs_dir}/{rows_table}/run_id={run_id}")
    (spark.createDataFrame([(run_id, kind, json.dumps(report, default=str))], RUN_SCHEMA)
     .withColumn("created_at", F.localtimestamp())
     .write.mode("append").parquet(f"{runs_dir}/mining_runs"))


def saved_runs(spark: SparkSession, runs_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{runs_dir}/mining_runs")
    except AnalysisException:  # no run saved yet
        return None


def newest_run_id(spark: SparkSession, runs_dir: str, kind: str = "classification") -> str | None:
    """The newest run of ``kind`` by created_at, then run_id, descending."""
    runs = saved_runs(spark, runs_dir)
    if runs is None:
        return None
    newest = (runs.where(F.col("kind") == kind)
              .agg(F.max_by("run_id", F.struct("created_at", "run_id")).alias("run_id")).first())
    return newest["run_id"] if newest else None


def active_model(spark: SparkSession, runs_dir: str):
    """(model, version) of the newest classification run, or (None, None) when there is none."""
    version = newest_run_id(spark, runs_dir)
    if version is None:
        return None, None
    path = f"{runs_dir}/models/{version}"
    if not path_exists(spark, path):  # the newest run has no saved model: it must be retrained
        return None, version
    return DecisionTreeClassificationModel.load(path), version


def active_scorer(spark: SparkSession, runs_dir: str | None):
    """A function scoring typed lines with the active model, or None when no model is active."""
    if not runs_dir:
        return None
    model, version = active_model(spark, runs_dir)
    if model is None:
        return None
    return lambda lines: scoring.score_lines_with_model(lines, model, version)


QUALITY_COUNTS = ("warehouse_rows", "invalid_excluded", "duplicate_signatures_excluded", "unique_rows")


def run_list(spark: SparkSession, runs_dir: str, earlier: list[str], other_runs: DataFrame, other_rows: DataFrame) -> DataFrame:
    """All runs below ``runs_dir`` and ``other_runs``, newest first, with their cleaning counts and number of saved rows.

    Runs below ``runs_dir`` that are not among the ids ``earlier`` are new and lead the list.
    There is one row per run, so a list of all of them is small.
    """
    columns = ["run_id", "kind", "created_at", "report_json"]
    runs = other_runs.select(*columns).withColumn("is_new", F.lit(False))
    evidence = other_rows.select("run_id")
    saved = saved_runs(spark, runs_dir)
    if saved is not None:
        runs = runs.unionByName(saved.select(*columns, (~F.col("run_id").isin(earlier)).alias("is_new")))
        for table in ("model_evaluations", "cluster_assignments"):
            if path_exists(spark, f"{runs_dir}/{table}"):
                evidence = evidence.unionByName(spark.read.parquet(f"{runs_dir}/{table}").select("run_id"))
    order = [F.desc("is_new"), F.desc("created_at"), F.desc("run_id")]
    counts = [F.get_json_object("report_json", f"$.quality.{name}").try_cast("long").alias(name) for name in QUALITY_COUNTS]
    rows = evidence.groupBy("run_id").agg(F.count(F.lit(1)).alias("evidence_rows"))
    return (runs.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int"))
            .withColumn("newest_of_kind", F.row_number().over(Window.partitionBy("kind").orderBy(*order)) == 1)
            .join(rows, "run_id", "left")
            .select("position", "run_id", "kind", "is_new", "newest_of_kind", *counts, F.coalesce("evidence_rows", F.lit(0)).alias("evidence_rows"))
            .transform(ordered("position")))
