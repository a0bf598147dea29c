"""Prequential monitoring of scored, labelled facts in arrival order.

Each model version's labelled, scored facts form a sequence ordered by
(tx_id, ingested_at).  Rolling metrics over the last 500 rows and the error
rates around a detection are fixed row frames.  They are evaluated per block
of ordinals with a halo copied from the previous block, so one version never
lands in a single task however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.sequence import dense_ordinals, forward_fill, keep_home, with_halo_blocks

ROLLING_ROWS = 500
AFTER_ROWS = 50
BEFORE_ROWS = 150
# tx_id span of one ordering bucket.
TX_BUCKET = 1_000_000
MIN_LABELLED_FOR_ACCURACY = 10


def labelled_scored(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("model_version").isNotNull() & F.col("is_fraud_actual").isNotNull()
                       & F.col("is_fraud_pred").isNotNull())


def version_sequence(facts: DataFrame) -> DataFrame:
    """Labelled scored facts numbered 1, 2, 3 ... per version in (tx_id, ingested_at) order."""
    return dense_ordinals(labelled_scored(facts), order=["tx_id", "ingested_at"],
                          buckets=[F.floor(F.col("tx_id") / TX_BUCKET)], by=["model_version"])


def _running_counts(seq: DataFrame, counts: dict[str, Column], halo: int, block_rows: int) -> DataFrame:
    """Integer running sums of ``counts`` per version and block, over ordinals with a ``halo``-row overlap.

    A sum over the last L rows is the running sum minus the running sum L
    rows earlier (a ``lag``), which costs O(1) per row; a sliding frame would
    re-aggregate its whole buffer for every row.
    """
    blocked = with_halo_blocks(seq, "ordinal", halo, block_rows)
    running = Window.partitionBy("model_version", "_block").orderBy("ordinal").rowsBetween(
        Window.unboundedPreceding, 0)
    return blocked.withColumns({f"_c_{name}": F.sum(expr.cast("long")).over(running) for name, expr in counts.items()})


def _trailing(name: str, rows: int) -> Column:
    """Sum of ``name`` over the last ``rows`` rows up to and including the current one."""
    by_ordinal = Window.partitionBy("model_version", "_block").orderBy("ordinal")
    return F.col(f"_c_{name}") - F.coalesce(F.lag(f"_c_{name}", rows).over(by_ordinal), F.lit(0))


def _rolling(seq: DataFrame, block_rows: int) -> DataFrame:
    label, pred = F.col("is_fraud_actual"), F.col("is_fraud_pred")
    counts = {"ok": label == pred, "tp": (label == 1) & (pred == 1), "y": label == 1, "p": pred == 1}
    blocked = _running_counts(seq, counts, ROLLING_ROWS, block_rows)
    size = F.least(F.col("ordinal"), F.lit(ROLLING_ROWS))
    positives = _trailing("y", ROLLING_ROWS) + _trailing("p", ROLLING_ROWS)
    out = blocked.withColumns({
        "accuracy": _trailing("ok", ROLLING_ROWS) / size,
        "f1": F.coalesce(F.try_divide((2 * _trailing("tp", ROLLING_ROWS)).cast("double"),
                                      F.nullif(positives, F.lit(0)).cast("double")), F.lit(0.0)),
    })
    return keep_home(out).drop(*[f"_c_{n}" for n in counts])


def rolling_metrics(facts: DataFrame, block_rows: int = 250_000) -> DataFrame:
    """Accuracy and F1 over each version's last 500 labelled scored rows, at every row."""
    return sequence_metrics(version_sequence(facts), block_rows)


def sequence_metrics(seq: DataFrame, block_rows: int = 250_000) -> DataFrame:
    """``rolling_metrics`` of facts that ``version_sequence`` has numbered."""
    return _rolling(seq, block_rows).select("model_version", "ordinal", "tx_id", "accuracy", "f1")


def error_rates(seq: DataFrame, block_rows: int = 250_000) -> DataFrame:
    """Mean 0/1 error of the last 50 rows and of up to 150 rows before them, at every row."""
    span = AFTER_ROWS + BEFORE_ROWS
    error = F.col("is_fraud_pred") != F.col("is_fraud_actual")
    blocked = _running_counts(seq, {"err": error}, span, block_rows)
    by_ordinal = Window.partitionBy("model_version", "_block").orderBy("ordinal")
    lagged = {n: F.coalesce(F.lag("_c_err", n).over(by_ordinal), F.lit(0)) for n in (AFTER_ROWS, span)}
    older_rows = F.greatest(F.lit(0), F.least(F.col("ordinal") - AFTER_ROWS, F.lit(BEFORE_ROWS)))
    older = F.try_divide((lagged[AFTER_ROWS] - lagged[span]).cast("double"), F.nullif(older_rows, F.lit(0)))
    out = blocked.withColumns({
        "error_rate_after": F.bround(_trailing("err", AFTER_ROWS) / F.least(F.col("ordinal"), F.lit(AFTER_ROWS)), 4),
        "error_rate_before": F.bround(F.coalesce(older, F.lit(0.0)), 4),
    })
    return keep_home(out).drop("_c_err")


def drift_error_rates(facts: DataFrame, block_rows: int = 250_000) -> DataFrame:
    return (error_rates(version_sequence(facts), block_rows)
            .select("model_version", "ordinal", "tx_id", "error_rate_before", "error_rate_after")
            )


def global_sequence(facts: DataFrame) -> DataFrame:
    """All facts numbered 1, 2, 3 ... in (tx_id, ingested_at) order."""
    return dense_ordinals(facts, order=["tx_id", "ingested_at"], buckets=[F.floor(F.col("tx_id") / TX_BUCKET)],
                          name="rows_processed")


def labelled_sequence(seq: DataFrame) -> DataFrame:
    """The labelled scored rows of ``global_sequence``, numbered 1, 2, 3 ... per version as well."""
    return dense_ordinals(labelled_scored(seq), order=["rows_processed"],
                          buckets=[F.floor(F.col("rows_processed") / TX_BUCKET)], by=["model_version"])


def stream_progress(facts: DataFrame, detections: DataFrame | None = None, every: int = 5,
                    block_rows: int = 250_000) -> DataFrame:
    """Progress every ``every`` rows: rolling accuracy of the row's version, step, drift state.

    ``detections`` (optional) holds ``rows_processed`` of rows that raised a
    detection.  The accuracy is the latest labelled value of the version at
    or before the row, carried forward per version in blocks.
    """
    seq = global_sequence(facts)
    rolled = _rolling(labelled_sequence(seq), block_rows).select(
        "rows_processed", F.struct(F.col("accuracy").alias("acc"), F.col("ordinal").alias("n")).alias("_m"))
    tagged = seq.join(rolled, "rows_processed", "left")
    filled = forward_fill(tagged, "rows_processed", ["model_version"], "_m", "_latest", block_rows)
    accuracy = F.when(F.col("model_version").isNotNull() & (F.col("_latest.n") > MIN_LABELLED_FOR_ACCURACY),
                      F.round(F.col("_latest.acc"), 4))
    out = filled.where(F.pmod(F.col("rows_processed"), every) == 0).select(
        "rows_processed", F.col("step_number").alias("step"), accuracy.alias("accuracy"))
    if detections is not None:
        fired = detections.select("rows_processed").distinct().withColumn("_fired", F.lit(True))
        out = out.join(fired, "rows_processed", "left")
    else:
        out = out.withColumn("_fired", F.lit(None).cast("boolean"))
    state = F.when(F.col("_fired"), "drift_detected").otherwise("monitoring")
    return out.select("rows_processed", "step", "accuracy", state.alias("drift_state"))


def error_stream(facts: DataFrame) -> DataFrame:
    """Per version, the 0/1 error of each labelled scored row with its ordinal and step."""
    return prediction_errors(version_sequence(facts))


def prediction_errors(seq: DataFrame) -> DataFrame:
    return seq.select("model_version", "ordinal", "tx_id", "step_number",
                      (F.col("is_fraud_pred") != F.col("is_fraud_actual")).cast("int").alias("error"))


def rate_at(col: Column) -> Column:
    return F.bround(col, 4)


# Expected-result SQL (DuckDB): rolling accuracy and F1 over each version's last 500 labelled scored rows.
ROLLING_METRICS_SQL = """
WITH seq AS (
  SELECT model_version, tx_id, is_fraud_actual AS y, is_fraud_pred AS p,
         row_number() OVER (PARTITION BY model_version ORDER BY tx_id, ingested_at) AS ordinal
  FROM fact_transactions
  WHERE model_version IS NOT NULL AND is_fraud_actual IS NOT NULL AND is_fraud_pred IS NOT NULL
), w AS (
  SELECT model_version, ordinal, tx_id,
         avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) OVER f AS accuracy,
         sum(CASE WHEN y = 1 AND p = 1 THEN 1 ELSE 0 END) OVER f AS tp,
         sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) OVER f + sum(CASE WHEN p = 1 THEN 1 ELSE 0 END) OVER f AS pos
  FROM seq
  WINDOW f AS (PARTITION BY model_version ORDER BY ordinal ROWS BETWEEN 499 PRECEDING AND CURRENT ROW)
)
SELECT model_version, ordinal, tx_id, accuracy, coalesce(2.0 * tp / nullif(pos, 0), 0.0) AS f1 FROM w
"""

# Expected-result SQL: error rates of the last 50 rows and of up to 150 before them.
DRIFT_ERROR_RATES_SQL = """
WITH seq AS (
  SELECT model_version, tx_id, CASE WHEN is_fraud_actual <> is_fraud_pred THEN 1.0 ELSE 0.0 END AS err,
         row_number() OVER (PARTITION BY model_version ORDER BY tx_id, ingested_at) AS ordinal
  FROM fact_transactions
  WHERE model_version IS NOT NULL AND is_fraud_actual IS NOT NULL AND is_fraud_pred IS NOT NULL
)
SELECT model_version, ordinal, tx_id,
       round_even(coalesce(avg(err) OVER (PARTITION BY model_version ORDER BY ordinal
                                          ROWS BETWEEN 199 PRECEDING AND 50 PRECEDING), 0), 4) AS error_rate_before,
       round_even(avg(err) OVER (PARTITION BY model_version ORDER BY ordinal
                                 ROWS BETWEEN 49 PRECEDING AND CURRENT ROW), 4) AS error_rate_after
FROM seq
"""
