"""Jobs that keep stores beside the facts: hourly measures and repaired versions of the fact table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import time as tm
from ledgerwatch.operators import measures, repair, star
from ledgerwatch.session import materialize, path_exists, scratch_path
from ledgerwatch.sources.commits import read_recorded, record, recorded
from ledgerwatch.sources.tables import Warehouse, read_table


def load_measures(spark: SparkSession, facts: DataFrame, target: str, since: datetime, until: datetime) -> None:
    """Add the measures of facts ingested after ``since`` and up to ``until`` to the store; doing it again changes nothing."""
    load = facts.where((F.col("ingested_at") > F.lit(since).cast("timestamp_ntz")) & (F.col("ingested_at") <= F.lit(until).cast("timestamp_ntz")))
    name = f"{until:%Y%m%dT%H%M%S%f}"
    measures.hourly_measures(spark, load).write.mode("overwrite").parquet(f"{target}/measures/step={name}")
    last_step = load.where(F.col("step_number") <= tm.MAX_STEP).agg(F.max("step_number")).first()[0] or 0
    record(spark, target, name, "until timestamp_ntz, last_step int", until, last_step)


def stored_measures(spark: SparkSession, target: str) -> DataFrame:
    """The measures of all finished loads."""
    loads = recorded(spark, target)
    parts = read_recorded(spark, target, "measures", [load["step"] for load in loads])
    return measures.merged_measures(parts, max(load["last_step"] for load in loads))


def hourly_measures_job(spark: SparkSession, data_dir: str, target: str | None = None, load_days: int = 30) -> DataFrame:
    """Bring the stored measures up to date and return them.

    Facts that the store has not seen, by their time of ingestion, are added in loads of up to
    ``load_days`` days.  A load reads its own facts only, so a daily run costs one day's facts.
    """
    target = target or scratch_path(spark, "measures")
    facts = Warehouse(spark, data_dir).facts()
    done = recorded(spark, target)
    since = done[-1]["until"] if done else None
    first, last = (facts if since is None else facts.where(F.col("ingested_at") > F.lit(since).cast("timestamp_ntz"))) \
        .agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if since is None:
        since = (first or datetime(1970, 1, 1)) - timedelta(microseconds=1)
        last = last or since
    while last is not None and (since < last or not recorded(spark, target)):
        until = min(since + timedelta(days=load_days), last)
        load_measures(spark, facts, target, since, until)
        since = until
    return stored_measures(spark, target)


def fact_repair_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write a clean version of the facts, and what failed a check, to the store ``target``; report the outcome per month.

    A version is a warehouse folder of its own, with ``fact_transactions``, ``quarantine`` and
    ``dim_time``.  It becomes the current one once all of it is written (``current_version``).
    A folder that has a time dimension keeps it; so repairing a repaired version changes nothing.
    """
    target = target or scratch_path(spark, "repaired")
    facts = read_table(spark, data_dir, "fact_transactions")
    known = path_exists(spark, f"{data_dir}/dim_time.parquet")
    steps = read_table(spark, data_dir, "dim_time") if known else star.time_dimension(spark, facts)
    span = steps.agg(F.max("step")).first()[0]
    checked = materialize(repair.checked_rows(facts, F.lit(span)), "checked-facts")
    name = f"{len(recorded(spark, target)):06d}"
    version = f"{target}/versions/{name}"
    bad = F.size("reasons") > 0
    checked.where(~bad).drop("copies", "reasons").write.mode("overwrite").parquet(f"{version}/fact_transactions.parquet")
    checked.where(bad).drop("copies").write.mode("overwrite").parquet(f"{version}/quarantine.parquet")
    steps.write.mode("overwrite").parquet(f"{version}/dim_time.parquet")
    record(spark, target, name, "last_step int", span)
    return repair.repair_report(checked)


def current_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest finished repair."""
    done = recorded(spark, target)
    return f"{target}/versions/{int(done[-1]['step']):06d}" if done else None
