"""Upload, validation and loading jobs.

The loading jobs write below a target folder (by default a fresh folder under
``spark.checkpoint.dir``) in a fixed order: quarantine, new accounts, time
rows, facts, and the audit rows last.  Each run writes to its own ``batch_id``
folders, and a batch counts only once its audit rows exist: ``stored`` skips
what a stopped run left behind, and the next run loads those files anew.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import time as tm
from ledgerwatch.functions.order import ordered
from ledgerwatch.operators import adwin, dashboards, ingest, mining, monitoring, star
from ledgerwatch.plans import registry
from ledgerwatch.session import checkpoint_root, materialize, scratch_path
from ledgerwatch.sources import uploads
from ledgerwatch.sources.commits import read_recorded, record, recorded
from ledgerwatch.sources.tables import Warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: are all required columns present, and how many distinct lines."""
    wh = Warehouse(spark, data_dir)
    return uploads.csv_scan(wh.upload_files(), wh.raw_lines())


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line of a passing file: typed record or rejection reasons."""
    wh = Warehouse(spark, data_dir)
    return uploads.validate_transactions(wh.upload_files(), wh.raw_lines())


def quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return uploads.write_quarantine(wh.upload_files(), wh.raw_lines(), path or scratch_path(spark, "quarantine"))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return uploads.valid_lines(wh.upload_files(), wh.raw_lines())


def materialized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed lines written once as a table below the checkpoint folder.

    Several steps read the lines (names, keys, ordinals); materialising them
    once avoids re-reading and re-validating the raw files for each, and cuts
    the lineage so a lost executor does not restart the validation.
    """
    checkpoint_root(spark)
    return valid_lines(spark, data_dir).transform(materialize)


def dim_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account dimension after merging the names of all valid uploaded lines."""
    return ingest.upsert_accounts(Warehouse(spark, data_dir).accounts(), materialized_lines(spark, data_dir))


def fact_load(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Fact rows for the valid uploaded lines (unscored unless ``scored`` lines are given)."""
    wh = Warehouse(spark, data_dir)
    lines = scored if scored is not None else ingest.unscored(materialized_lines(spark, data_dir))
    stored = wh.accounts()
    added = ingest.new_accounts(stored, lines).transform(materialize)
    accounts = stored.select(*added.columns).unionByName(added)
    return ingest.fact_rows(lines, accounts, wh.facts()).select(*ingest.FACT_COLUMNS)


def what_if_shift(spark: SparkSession, data_dir: str, from_step: int = 350) -> DataFrame:
    """Valid lines with fraud from ``from_step`` on rewritten into smaller transfers."""
    shifted = ingest.what_if_shift(valid_lines(spark, data_dir), from_step)
    return shifted.select("file_id", "line_no", "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
                          "isFraud")


def idempotent_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid line: keep only when its signature is new to the warehouse and to earlier lines."""
    wh = Warehouse(spark, data_dir)
    return ingest.import_marks(materialized_lines(spark, data_dir), mining.mining_frame(spark, wh.facts()))


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, how many considered lines an import skips as already present."""
    return ingest.already_present(idempotent_import(spark, data_dir))


def file_summary(files: DataFrame, raw: DataFrame, flagged: DataFrame | None = None,
                 detections: DataFrame | None = None, checked: DataFrame | None = None) -> DataFrame:
    """Per uploaded file: status, total, valid, rejected, flagged and drift counts.

    ``checked`` may pass lines already validated (``uploads.validate``) to
    avoid validating them again.
    """
    scan = uploads.csv_scan(files, raw)
    checked = checked if checked is not None else uploads.validate(uploads.accepted_lines(files, raw))
    counts = checked.groupBy("file_id").agg(F.count_if("valid").alias("_valid"),
                                            F.count_if(~F.col("valid")).alias("_rejected"))
    out = scan.join(counts, "file_id", "left")
    for extra, name in ((flagged, "fraud_flagged"), (detections, "drift_triggered")):
        if extra is not None:
            out = out.join(extra, "file_id", "left")
        else:
            out = out.withColumn(name, F.lit(0).cast("long"))
    loaded = F.col("ok")
    return out.select(
        "file_id", F.when(loaded, "LOADED").otherwise("FAILED").alias("status"), F.col("lines").alias("total"),
        F.when(loaded, F.coalesce("_valid", F.lit(0))).otherwise(0).cast("long").alias("valid"),
        F.when(loaded, F.coalesce("_rejected", F.lit(0))).otherwise(0).cast("long").alias("rejected"),
        F.when(loaded, F.coalesce("fraud_flagged", F.lit(0))).otherwise(0).cast("long").alias("fraud_flagged"),
        F.when(loaded, F.coalesce("drift_triggered", F.lit(0))).otherwise(0).cast("long").alias("drift_triggered"))


REPORT_COLUMNS = ["file_id", "status", "total", "valid", "rejected", "fraud_flagged", "drift_triggered"]


def _audit(spark: SparkSession, target: str) -> DataFrame | None:
    """One row per loaded file: its report, ``already_present`` and the batch that loaded it."""
    try:
        return spark.read.parquet(f"{target}/audit")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing loaded yet


def stored(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """Rows of ``table`` (``facts`` or ``accounts``) that completed runs wrote below ``target``; None before the first."""
    audit = _audit(spark, target)
    if audit is None:
        return None
    batches = [r["batch_id"] for r in audit.select("batch_id").distinct().collect()]
    folders = [f"{target}/{table}/batch_id={b}" for b in batches]
    return spark.read.option("basePath", f"{target}/{table}").parquet(*folders)


def detections_per_file(facts: DataFrame) -> DataFrame:
    """Drift detections raised while loading ``facts``, counted per file.

    The scored, labelled loaded rows form one 0/1 error stream per model
    version in tx_id order; ADWIN runs over each stream.
    """
    seq = monitoring.version_sequence(facts)
    errors = seq.select("model_version", "ordinal", "tx_id", "step_number",
                        (F.col("is_fraud_pred") != F.col("is_fraud_actual")).cast("int").alias("error"))
    found = adwin.detect_changes(errors)
    return (found.join(facts.select("tx_id", "file_id"), "tx_id", "inner")
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("drift_triggered")))


def _written(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite",
             partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: the written table is the lineage cut."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def indexed_signatures(spark: SparkSession, target: str, facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored signatures of the days that ``lines`` touch, from the index below ``target``.

    The index has one folder per day of the simulation.  It takes up facts of the warehouse that it
    has not seen yet, by their time of ingestion, and each import adds the signatures that it loads;
    so an import reads new facts and the days of its lines, not the whole warehouse.
    """
    index = f"{target}/signature_index"
    done = recorded(spark, index)
    new = facts
    if done:
        new = facts.where(F.col("ingested_at") > F.lit(max(step["until"] for step in done)).cast("timestamp_ntz"))
    until = new.agg(F.max("ingested_at")).first()[0]
    if until is not None:
        name = f"{until:%Y%m%dT%H%M%S%f}"
        write_signatures(ingest.stored_signatures(mining.mining_frame(spark, new)), f"{index}/signatures/step={name}")
        record(spark, index, name, "until timestamp_ntz", until)
        done = recorded(spark, index)
    # One row per day of the simulation at most.
    days = [row[0] for row in lines.select(tm.day_number(F.col("step"))).distinct().collect()]
    parts = [read_recorded(spark, index, "signatures", [step["step"] for step in done])] if done else []
    imported = stored(spark, target, "signatures")
    parts += [] if imported is None else [imported]
    if not parts:
        return ingest.line_signatures(lines).select(*ingest.SIGNATURE).limit(0)
    return reduce(DataFrame.unionByName, (part.where(F.col("day").isin(days)).select(*ingest.SIGNATURE) for part in parts))


def write_signatures(signatures: DataFrame, path: str) -> None:
    """Write signatures in folders by day; a busy day is spread over several files."""
    dated = signatures.withColumn("day", tm.day_number(F.col("_s_step")))
    dated.repartitionByRange("day", "_s_amount").write.mode("overwrite").partitionBy("day").parquet(path)


def load_uploads(spark: SparkSession, data_dir: str, target: str, scorer=None, partition_by_month: bool = False,
                 only_files: list[str] | None = None, only_new: bool = False) -> DataFrame:
    """Load every upload not yet audited under ``target``; report on every upload, those loaded earlier included.

    ``scorer`` maps typed valid lines to lines with ``verdict``,
    ``fraud_probability`` and ``model_version``; without it facts are stored
    unscored.  ``only_files`` restricts the run to those uploaded files.  With
    ``only_new`` a line is skipped, and counted as ``already_present``, when its
    signature is in the warehouse, in the store or in an earlier line.
    Lines are validated once (written and read back).  Order of writes:
    quarantine, new accounts, time rows, facts, file reports, then the audit
    rows, which mark the files as loaded.
    """
    checkpoint_root(spark)
    wh = Warehouse(spark, data_dir)
    files, raw = wh.upload_files(), wh.raw_lines()
    if only_files is not None:
        files = files.where(F.col("file_id").isin(list(only_files)))
    done = _audit(spark, target)
    if done is not None:
        done = done.join(files.select("file_id"), "file_id", "left_semi").transform(materialize)
        files = files.join(done, "file_id", "left_anti")
        if only_new and uploads.header_check(files).where("ok").isEmpty():
            failed = file_summary(files, raw).withColumn("already_present", F.lit(0).cast("long"))
            return failed.unionByName(done.select(*failed.columns))
    batch_id = uuid.uuid4().hex
    cells = [c for c in raw.columns if c not in ("file_id", "line_no")]
    accepted = uploads.accepted_lines(files, raw).withColumns({f"_raw_{c}": F.col(c) for c in cells})
    checked = uploads.validate(accepted).transform(materialize)
    (checked.where(~F.col("valid"))
     .select("file_id", "line_no", "reasons", *[F.col(f"_raw_{c}").alias(c) for c in cells])
     .write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}"))
    lines = checked.where("valid").select("file_id", "line_no", "received_at", "source",
                                          *uploads.VALID_SCHEMA_COLUMNS)
    earlier_facts, earlier_accounts = stored(spark, target, "facts"), stored(spark, target, "accounts")
    known_facts = wh.facts()
    if earlier_facts is not None:
        known_facts = known_facts.unionByName(earlier_facts.select(*known_facts.columns))
    present = None
    if only_new:
        known = indexed_signatures(spark, target, wh.facts(), lines)
        marks = ingest.signature_marks(lines, known).transform(materialize)
        lines = lines.join(marks.where("keep"), ["file_id", "line_no"], "left_semi").transform(materialize)
        write_signatures(ingest.line_signatures(lines).select(*ingest.SIGNATURE), f"{target}/signatures/batch_id={batch_id}")
        present = ingest.already_present(marks)
    lines = scorer(lines).transform(materialize) if scorer is not None else ingest.unscored(lines)
    stored_accounts = wh.accounts()
    if earlier_accounts is not None:
        stored_accounts = stored_accounts.unionByName(earlier_accounts.drop("batch_id"))
    added = _written(spark, ingest.new_accounts(stored_accounts, lines),
                     f"{target}/accounts/batch_id={batch_id}")
    accounts = stored_accounts.unionByName(added)
    facts = (ingest.fact_rows(lines, accounts, known_facts).drop("received_at")
             .withColumn("ingested_at", F.localtimestamp())
             .withColumn("month_number", tm.month_number(F.col("step_number"))))
    # The time dimension is a function of the largest step, so it is rewritten whole.
    loaded_steps = known_facts.select("step_number").unionByName(lines.select(F.col("step").alias("step_number")))
    star.time_dimension(spark, loaded_steps).write.mode("overwrite").parquet(f"{target}/dim_time")
    facts = _written(spark, facts, f"{target}/facts/batch_id={batch_id}",
                     partition_by="month_number" if partition_by_month else None)
    flagged = facts.groupBy("file_id").agg(F.count_if(F.col("is_fraud_pred") == 1).alias("fraud_flagged"))
    drifts = detections_per_file(facts) if scorer is not None else None
    summary = file_summary(files, raw, flagged, drifts, checked)
    if present is not None:
        summary = summary.join(present, "file_id", "left")
    else:
        summary = summary.withColumn("already_present", F.lit(0).cast("long"))
    summary = _written(spark, summary.withColumn("already_present", F.coalesce("already_present", F.lit(0))),
                       f"{target}/file_reports/batch_id={batch_id}")
    audit = (summary.where(F.col("status") == "LOADED")
             .join(files.select("file_id", "source", "received_at"), "file_id", "inner"))
    audit = audit.withColumn("batch_id", F.lit(batch_id)).transform(materialize)
    if not audit.isEmpty():
        audit.write.mode("append").parquet(f"{target}/audit")
    return summary if done is None else summary.unionByName(done.select(*summary.columns))


def upload_ingest_job(spark: SparkSession, data_dir: str, target: str | None = None,
                      runs_dir: str | None = None) -> DataFrame:
    """Load uploaded files into the warehouse under ``target`` and report per file.

    Lines are scored with the active model of ``runs_dir`` when one is saved.
    A second run over the same files loads nothing and gives the same report.
    """
    target = target or scratch_path(spark, "uploads")
    return load_uploads(spark, data_dir, target, registry.active_scorer(spark, runs_dir)).select(*REPORT_COLUMNS)


def import_new_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load only lines that the warehouse does not hold yet; report per file how many it held (``already_present``)."""
    return load_uploads(spark, data_dir, target or scratch_path(spark, "imports"), only_new=True)


def incremental_import_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load only transactions that are new, and report per file what this run loaded, skipped and rejected.

    Files that an earlier run loaded are not read again: their valid lines are all present.
    """
    target = target or scratch_path(spark, "imports")
    before = _audit(spark, target)
    if before is not None:
        # The run adds files to the audit, so what it had before is kept apart.
        before = materialize(before.select("file_id"), "earlier-files")
    report = load_uploads(spark, data_dir, target, only_new=True)
    earlier = F.lit(False)
    if before is not None:
        report = report.join(before.withColumn("_earlier", F.lit(True)), "file_id", "left")
        earlier = F.coalesce("_earlier", F.lit(False))
    loaded = F.when(earlier, 0).otherwise(F.col("valid") - F.col("already_present")).cast("long")
    return report.select("file_id", "status", "total", "rejected", (F.col("valid") - loaded).alias("already_present"), loaded.alias("loaded"))


def source_quality_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Which sources deliver bad files and lines, from what loading stored.

    Files that are not loaded yet are loaded first.
    """
    target = target or scratch_path(spark, "uploads")
    load_uploads(spark, data_dir, target)
    files = Warehouse(spark, data_dir).upload_files().select("file_id", "source")
    audit, quarantined = _audit(spark, target), stored(spark, target, "quarantine")
    if audit is None:
        audit = spark.createDataFrame([], "file_id string, total long, valid long, rejected long")
        quarantined = spark.createDataFrame([], "file_id string, reasons array<string>")
    return uploads.source_quality(files, audit, quarantined)


def bulk_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the whole backlog at once into a month-partitioned store; report what it holds per month."""
    target = target or scratch_path(spark, "bulk")
    load_uploads(spark, data_dir, target, partition_by_month=True)
    facts = stored(spark, target, "facts")
    if facts is None:
        return spark.createDataFrame([], "month_number int, loaded long, fraud_labelled long")
    return (facts.groupBy("month_number").agg(F.count(F.lit(1)).alias("loaded"),
                                              F.count_if(F.col("is_fraud_actual") == 1).alias("fraud_labelled"))
            .transform(ordered("month_number")))


def ingestion_audit(spark: SparkSession, data_dir: str, newest: int = 8) -> DataFrame:
    """The newest audit rows of loaded files, with position 1..newest."""
    wh = Warehouse(spark, data_dir)
    files = wh.upload_files()
    summary = file_summary(files, wh.raw_lines()).where(F.col("status") == "LOADED")
    rows = summary.join(files.select("file_id", "source", "received_at"), "file_id", "inner")
    top = rows.orderBy(F.desc("received_at"), F.desc("file_id")).limit(newest)
    ranked = top.withColumn("position", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.desc("received_at"), F.desc("file_id"))).cast("int"))
    return (ranked.select("position", "file_id", "source", "received_at", "total", "valid", "rejected")
            .transform(ordered("position")))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded valid lines against stored facts: rows, confirmed, pending, step range."""
    wh = Warehouse(spark, data_dir)
    lines = valid_lines(spark, data_dir)

    def side(df: DataFrame, name: str, label: str, step: str) -> DataFrame:
        return df.agg(F.lit(name).alias("side"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col(label) == 1).alias("confirmed"),
                      F.count_if(F.col(label).isNull()).alias("pending"),
                      F.min(step).cast("int").alias("first_step"), F.max(step).cast("int").alias("last_step"))

    return side(lines, "source", "isFraud", "step").unionByName(
        side(wh.facts(), "warehouse", "is_fraud_actual", "step_number"))


def dataset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts of the mining frame, shown beside the dataset profile."""
    return mining.mining_quality(spark, Warehouse(spark, data_dir).facts())


def dataset_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The dataset page in one row: both profile sides, the cleaning counts and the type mix.

    The row is also written as JSON below ``target``.
    """
    sides = dataset_profile(spark, data_dir).agg(F.collect_list(F.struct("*")).alias("profile"))
    quality = dataset_quality(spark, data_dir).select(F.struct("*").alias("quality"))
    mix = (dashboards.risk_by_type(spark, Warehouse(spark, data_dir).facts())
           .agg(F.collect_list(F.struct("type_name", "transactions", "confirmed", "fraud_share")).alias("type_mix")))
    report = sides.crossJoin(quality).crossJoin(mix)
    target = target or scratch_path(spark, "dataset_report")
    report.coalesce(1).write.mode("overwrite").json(target)
    return spark.read.json(target)
