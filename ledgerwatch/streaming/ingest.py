"""Streamed ingestion of uploaded lines.

Uploaded lines arrive as an unbounded stream.  Each micro-batch reads the upload
headers as they are then; lines whose header has not come yet are kept as
pending and join the next micro-batches until it has.  The others are validated
with the same Column rules as batch loading, scored, and written by
``foreachBatch`` into their own epoch folder, which is overwritten if the batch
is retried.  Byte-identical redeliveries are
removed by streaming de-duplication on (file_id, line_no), whose state lives in
the checkpoint, so a restart neither loses nor repeats a line.  No watermark
is used: a late line is still loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import ingest
from ledgerwatch.sources import uploads

ACCOUNT_COLUMNS = ["acc_key", "account_id", "account_type", "name_prefix", "first_seen_step", "risk_tier"]
EMITTED_COLUMNS = ["file_id", "line_no", "step", "type", "amount", "label", "verdict", "fraud_probability",
                   "model_version"]


def distinct_stream(lines: DataFrame, headers: DataFrame | None) -> DataFrame:
    """Distinct streamed lines; ``headers``, a stream too, adds a row without a line for each new file.

    Such a row starts a micro-batch, so that pending lines do not wait for further ones.
    """
    lines = lines.withColumn("is_line", F.lit(True))
    if headers is not None:
        lines = lines.unionByName(headers.select("file_id", F.lit(False).alias("is_line")), allowMissingColumns=True)
    return lines.dropDuplicates(["file_id", "line_no", "is_line"])


def _pending(spark: SparkSession, target: str, epoch: int) -> DataFrame | None:
    """Lines that still waited for their header after the micro-batch before ``epoch``."""
    earlier = _earlier(spark, f"{target}/pending", epoch, keep_epoch=True)
    newest = earlier.agg(F.max("epoch")).first()[0] if earlier is not None else None
    return earlier.where(F.col("epoch") == newest).drop("epoch") if newest is not None else None


def emitted_rows(scored: DataFrame) -> DataFrame:
    return scored.select("file_id", "line_no", "step", "type", "amount", F.col("isFraud").alias("label"),
                         "verdict", "fraud_probability", "model_version")


def _earlier(spark: SparkSession, path: str, epoch: int, keep_epoch: bool = False) -> DataFrame | None:
    """Rows written by micro-batches before ``epoch`` (their folders are ``epoch=<n>``)."""
    try:
        rows = spark.read.parquet(path).where(F.col("epoch") < epoch)
        return rows if keep_epoch else rows.drop("epoch")
    except AnalysisException:  # nothing written yet
        return None


def start_ingest(lines: DataFrame, files: Callable[[], DataFrame], target: str, checkpoint: str, scorer=None,
                 accounts: DataFrame | None = None, facts: DataFrame | None = None, available_now: bool = True,
                 headers: DataFrame | None = None):
    """Start the streaming load below ``target``: emitted rows, rejected counts, new accounts and facts.

    ``files`` reads the upload headers known at the time; ``headers`` may follow
    the same table as a stream, so that a late header loads its lines at once.

    Each micro-batch writes only its own ``epoch=<n>`` folders, so a retried
    batch overwrites them with the same rows.  New keys continue after the
    warehouse's largest key (computed once at start) and the keys written by
    earlier micro-batches.
    """
    spark = lines.sparkSession
    base_tx = facts.agg(F.coalesce(F.max("tx_id"), F.lit(0)).alias("m")).first()["m"] if facts is not None else 0

    def load(batch: DataFrame, epoch: int) -> None:
        arrived = batch.where("is_line AND file_id IS NOT NULL").drop("is_line")
        pending = _pending(spark, target, epoch)
        arrived = (arrived.unionByName(pending) if pending is not None else arrived).persist()
        known = uploads.header_check(files()).select("file_id", "source", "received_at", "ok").persist()
        (arrived.join(known, "file_id", "left_anti").select(*arrived.columns)
         .write.mode("overwrite").parquet(f"{target}/pending/epoch={epoch}"))
        passing = known.where("ok").drop("ok")
        batch = uploads.validate(arrived.join(passing, "file_id", "inner")).persist()
        try:
            valid = batch.where("valid").select("file_id", "line_no", "received_at", *uploads.VALID_SCHEMA_COLUMNS)
            scored = (scorer(valid) if scorer is not None else ingest.unscored(valid)).persist()
            emitted_rows(scored).write.mode("overwrite").parquet(f"{target}/emitted/epoch={epoch}")
            (batch.where(~F.col("valid")).groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected"))
             .write.mode("overwrite").parquet(f"{target}/rejected/epoch={epoch}"))
            if accounts is not None:
                known = accounts.select(*ACCOUNT_COLUMNS)
                earlier_accounts = _earlier(spark, f"{target}/accounts", epoch)
                if earlier_accounts is not None:
                    known = known.unionByName(earlier_accounts.select(*ACCOUNT_COLUMNS))
                added = ingest.new_accounts(known, scored)
                added.write.mode("overwrite").parquet(f"{target}/accounts/epoch={epoch}")
                added = spark.read.parquet(f"{target}/accounts/epoch={epoch}")
                stored_ids = spark.createDataFrame([(int(base_tx),)], "tx_id long")
                earlier_facts = _earlier(spark, f"{target}/facts", epoch)
                if earlier_facts is not None:
                    stored_ids = stored_ids.unionByName(earlier_facts.select("tx_id"))
                rows = ingest.fact_rows(scored, known.unionByName(added), stored_ids)
                (rows.drop("received_at").withColumn("ingested_at", F.localtimestamp())
                 .write.mode("overwrite").parquet(f"{target}/facts/epoch={epoch}"))
            scored.unpersist()
        finally:
            for rows in (batch, known, arrived):
                rows.unpersist()

    writer = distinct_stream(lines, headers).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_emitted(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/emitted").select(*EMITTED_COLUMNS)
