"""Newest rows, search, the alert change feed and run history.

Top-k reads use ``orderBy(...).limit(k)``, which Spark runs as a distributed
top-k (each task keeps k rows), so no full sort reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.order import ordered
from ledgerwatch.operators.star import enrich_transactions, type_name_of
from ledgerwatch.session import materialize

RECENT_LIMIT_RANGE = (1, 100)
FEED_TX_PAGE = 200
FEED_DRIFT_PAGE = 50
HISTORY_RUNS = 15


def recent_transactions(spark: SparkSession, facts: DataFrame, accounts: DataFrame, limit: int = 20,
                        flagged_only: bool = False) -> DataFrame:
    """The newest facts (optionally only flagged ones) with readable names.

    The top-k runs on the facts first and is written down, so that the joins
    meet only its few rows and the accounts that these name.
    """
    limit = max(RECENT_LIMIT_RANGE[0], min(RECENT_LIMIT_RANGE[1], int(limit)))
    rows = facts.where(F.col("is_fraud_pred") == 1) if flagged_only else facts
    newest = rows.orderBy(F.desc("tx_id")).limit(limit).transform(materialize)
    keys = newest.select(F.explode(F.array("orig_acc_key", "dest_acc_key")).alias("acc_key"))
    named = accounts.join(F.broadcast(keys), "acc_key", "left_semi")
    return (enrich_transactions(spark, newest, named)
            .drop("ingested_at").transform(ordered(F.desc("tx_id"))))


def readable_type(name):
    """CASH_OUT -> Cash Out."""
    return F.initcap(F.regexp_replace(F.lower(name), "_", " "))


def search_transactions(facts: DataFrame, q: str = "") -> DataFrame:
    """Facts whose id, type name or readable type contains ``q``, ignoring case."""
    name = F.coalesce(type_name_of(F.col("type_key")), F.lit(""))
    text = F.concat_ws(" ", F.col("tx_id").cast("string"), name, readable_type(name))
    return (facts.where(F.lower(text).contains(F.lit(q.lower())))
            .select("tx_id", name.alias("type"), "step_number", "amount"))


def change_feed(facts: DataFrame, drift_events: DataFrame, after_tx_id: int | None = 0,
                after_drift_id: int | None = 0) -> DataFrame:
    """Next page of flagged or confirmed facts and of drift events after the cursors."""
    max_tx = facts.agg(F.coalesce(F.max("tx_id"), F.lit(0)).alias("m")).scalar()
    max_drift = drift_events.agg(F.coalesce(F.max("drift_id"), F.lit(0)).alias("m")).scalar()
    spark = facts.sparkSession
    if after_tx_id is None or after_drift_id is None:
        return spark.range(1).select(F.lit("cursor").alias("kind"), F.lit(None).cast("long").alias("id"),
                                     F.lit(None).cast("int").alias("step"), max_tx.cast("long").alias("next_tx_id"),
                                     max_drift.cast("long").alias("next_drift_id"))
    after_tx, after_drift = max(0, int(after_tx_id)), max(0, int(after_drift_id))
    alerts = (facts.where(F.col("type_key").between(1, 5) & (F.col("tx_id") > after_tx)
                          & ((F.col("is_fraud_pred") == 1) | (F.col("is_fraud_actual") == 1)))
              .orderBy("tx_id").limit(FEED_TX_PAGE)
              .select(F.lit("tx").alias("kind"), F.col("tx_id").alias("id"), F.col("step_number").alias("step")))
    events = (drift_events.where(F.col("drift_id") > after_drift).orderBy("drift_id").limit(FEED_DRIFT_PAGE)
              .select(F.lit("drift").alias("kind"), F.col("drift_id").alias("id"),
                      F.col("detected_at_step").alias("step")))
    pages = alerts.unionByName(events)
    page_ends = pages.groupBy().agg(
        F.count_if(F.col("kind") == "tx").alias("_ntx"),
        F.max(F.when(F.col("kind") == "tx", F.col("id"))).alias("_ltx"),
        F.count_if(F.col("kind") == "drift").alias("_nd"),
        F.max(F.when(F.col("kind") == "drift", F.col("id"))).alias("_ld"))
    cursors = page_ends.select(
        F.when(F.col("_ntx") == FEED_TX_PAGE, F.col("_ltx")).otherwise(max_tx).cast("long").alias("next_tx_id"),
        F.when(F.col("_nd") == FEED_DRIFT_PAGE, F.col("_ld")).otherwise(max_drift).cast("long").alias("next_drift_id"))
    return pages.crossJoin(F.broadcast(cursors)).transform(ordered("kind", "id"))


SUMMARY_SECTIONS = ("emerged", "extinct", "shifted")


def drift_event_list(drift_events: DataFrame) -> DataFrame:
    """Detections with their stored rule summary parsed; broken summaries count 0."""
    # Text behind the value can close one of the two wrappers early, but not both.
    wrapped = [F.try_parse_json(F.concat(F.lit(before), "rules_json", F.lit(after))) for before, after in (("[", "]"), ('{"v":', "}"))]
    is_object = wrapped[0].isNotNull() & wrapped[1].isNotNull() & F.json_object_keys("rules_json").isNotNull()
    counts = {
        f"total_{s}": F.when(is_object, F.coalesce(F.json_array_length(F.get_json_object("rules_json", f"$.{s}")),
                                                   F.lit(0))).otherwise(0).cast("int")
        for s in SUMMARY_SECTIONS}
    return (drift_events.select("drift_id", "detected_at_step", "error_rate_before", "error_rate_after", "is_injected",
                                "model_version", F.coalesce(is_object, F.lit(False)).alias("rules_ok"),
                                *[c.alias(n) for n, c in counts.items()]))


def run_registry(mining_runs: DataFrame, model_evaluations: DataFrame, facts: DataFrame) -> DataFrame:
    """The 15 newest runs, the newest of each kind, and whether its report is stale."""
    order = [F.desc("created_at"), F.desc("run_id")]
    evaluated = model_evaluations.groupBy("run_id").agg(F.count(F.lit(1)).alias("evaluated_rows"))
    fact_rows = facts.agg(F.count(F.lit(1)).alias("n")).scalar()
    stored_rows = F.get_json_object("report_json", "$.quality.warehouse_rows").try_cast("long")
    # A kind's newest run is the first of that kind among the newest ones too.
    runs = (mining_runs.orderBy(*order).limit(HISTORY_RUNS)
            .withColumn("position", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
            .withColumn("newest_of_kind", F.row_number().over(Window.partitionBy("kind").orderBy(*order)) == 1))
    return (runs.join(evaluated, "run_id", "left")
            .select(F.col("position").cast("int"), "run_id", "kind", "created_at", "newest_of_kind",
                    F.coalesce("evaluated_rows", F.lit(0)).alias("evaluated_rows"),
                    F.when(F.col("newest_of_kind"),
                           F.coalesce(stored_rows != fact_rows, F.lit(True))).alias("stale"))
            .transform(ordered("position")))


# Expected-result SQL (DuckDB): stored detections with their parsed rule summary.
DRIFT_EVENT_LIST_SQL = """
SELECT drift_id, detected_at_step, error_rate_before, error_rate_after, is_injected, model_version,
       coalesce(json_valid(rules_json) AND json_type(rules_json) = 'OBJECT', false) AS rules_ok,
       CAST(CASE WHEN coalesce(json_valid(rules_json) AND json_type(rules_json) = 'OBJECT', false)
                 THEN coalesce(json_array_length(rules_json, '$.emerged'), 0) ELSE 0 END AS INTEGER) AS total_emerged,
       CAST(CASE WHEN coalesce(json_valid(rules_json) AND json_type(rules_json) = 'OBJECT', false)
                 THEN coalesce(json_array_length(rules_json, '$.extinct'), 0) ELSE 0 END AS INTEGER) AS total_extinct,
       CAST(CASE WHEN coalesce(json_valid(rules_json) AND json_type(rules_json) = 'OBJECT', false)
                 THEN coalesce(json_array_length(rules_json, '$.shifted'), 0) ELSE 0 END AS INTEGER) AS total_shifted
FROM drift_events
"""

# Expected-result SQL: the feed after cursors 0 and 0.
CHANGE_FEED_SQL = """
WITH tx AS (
  SELECT 'tx' AS kind, tx_id AS id, step_number AS step FROM fact_transactions
  WHERE type_key BETWEEN 1 AND 5 AND tx_id > 0 AND (is_fraud_pred = 1 OR is_fraud_actual = 1)
  ORDER BY tx_id LIMIT 200
), ev AS (
  SELECT 'drift' AS kind, drift_id AS id, detected_at_step AS step FROM drift_events
  WHERE drift_id > 0 ORDER BY drift_id LIMIT 50
), cursors AS (
  SELECT CASE WHEN (SELECT count(*) FROM tx) = 200 THEN (SELECT max(id) FROM tx)
              ELSE (SELECT coalesce(max(tx_id), 0) FROM fact_transactions) END AS next_tx_id,
         CASE WHEN (SELECT count(*) FROM ev) = 50 THEN (SELECT max(id) FROM ev)
              ELSE (SELECT coalesce(max(drift_id), 0) FROM drift_events) END AS next_drift_id
)
SELECT kind, id, step, next_tx_id, next_drift_id FROM (SELECT * FROM tx UNION ALL SELECT * FROM ev), cursors
"""

# Expected-result SQL: the saved runs history.
RUN_REGISTRY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS position,
         row_number() OVER (PARTITION BY kind ORDER BY created_at DESC, run_id DESC) = 1 AS newest_of_kind
  FROM mining_runs
), evaluated AS (SELECT run_id, count(*) AS n FROM model_evaluations GROUP BY run_id)
SELECT CAST(r.position AS INTEGER) AS position, r.run_id, r.kind, r.created_at, r.newest_of_kind,
       coalesce(e.n, 0) AS evaluated_rows,
       CASE WHEN r.newest_of_kind THEN coalesce(
         TRY_CAST(json_extract_string(r.report_json, '$.quality.warehouse_rows') AS BIGINT)
           <> (SELECT count(*) FROM fact_transactions), true) END AS stale
FROM ranked r LEFT JOIN evaluated e USING (run_id)
WHERE r.position <= 15
"""

# Expected-result SQL: the search with the empty text, which every fact row matches.
SEARCH_ALL_SQL = """
SELECT tx_id, coalesce(CASE WHEN type_key BETWEEN 1 AND 5
                             THEN ['PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'][type_key] END, '') AS type,
       step_number, amount
FROM fact_transactions
"""
