"""Uploaded transaction files: header checks and line validation.

Uploaded lines arrive as text cells (``raw_transfers``) with one row per file
in ``upload_files``.  A cell is NULL exactly when the file's header lacks that
column.  Validation is a set of Column predicates; the rejection reasons are
collected with ``array_compact`` so valid and rejected lines come out of one
projection, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import is_finite_non_negative, parse_number
from ledgerwatch.operators.star import TYPE_NAMES

# Columns a file must carry, in the order missing ones are reported.
REQUIRED_COLUMNS = ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                    "newbalanceDest"]
BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
# Names used when a file has no origin or destination name column.
DEFAULT_ORIGIN = "C_MANUAL"
DEFAULT_DESTINATION = "M_MANUAL"
STEP_RANGE = (1, 100000)
# Rejection reasons, in reporting order.
REASONS = ["bad_step", "bad_type", "bad_amount", "bad_balance", "bad_name", "bad_label"]

VALID_SCHEMA_COLUMNS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
                        "oldbalanceDest", "newbalanceDest", "isFraud"]


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); byte-identical redeliveries collapse.

    Lines that share (file_id, line_no) are byte-identical copies, so a plain
    ``distinct`` over all columns keeps one per key.  It runs as a hash
    aggregate with the columns as keys; ``dropDuplicates`` on the two keys
    would carry the other cells in an aggregate buffer and fall back to a
    sort-based aggregate.
    """
    return raw.distinct()


def header_check(files: DataFrame) -> DataFrame:
    """Per file: ``ok`` and the missing required columns, in required order."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False)))
    return files.withColumn("missing", missing).withColumn("ok", F.size("missing") == 0)


def csv_scan(files: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per uploaded file: header verdict and distinct line count."""
    lines = distinct_lines(raw.select("file_id", "line_no")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"))
    return (header_check(files).join(lines, "file_id", "left")
            .select("file_id", "ok", "missing", F.coalesce("lines", F.lit(0)).alias("lines")))


def accepted_lines(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct lines of files whose header passes, with the file's source and arrival time."""
    passing = header_check(files).where("ok").select("file_id", "source", "received_at")
    return distinct_lines(raw).join(passing, "file_id", "inner")


def _integral_step(text: Column) -> Column:
    value = parse_number(text)
    ok = (value.isNotNull() & (value == F.floor(value)) & (value >= STEP_RANGE[0]) & (value <= STEP_RANGE[1]))
    return F.when(ok, value.cast("int"))


def _label(text: Column) -> tuple[Column, Column]:
    """(label value, label is bad) for an isFraud cell."""
    value = parse_number(text)
    pending = text.isNull() | (text == "")
    good = pending | (value == 0) | (value == 1)
    return F.when(~pending & good, value.cast("int")), ~F.coalesce(good, F.lit(False))


def validate(lines: DataFrame) -> DataFrame:
    """Add ``valid``, ``reasons`` and the typed fields (NULL unless valid).

    Every cell is parsed once into a helper column; the reasons and the typed
    fields then read those columns, so filtering on ``valid`` never parses a
    cell twice.
    """
    label, bad_label = _label(F.col("isFraud"))
    parsed = lines.withColumns({
        "_step": _integral_step(F.col("step")),
        "_amount": parse_number(F.col("amount")),
        **{f"_{c}": parse_number(F.col(c)) for c in BALANCE_COLUMNS},
        "_label": label,
        "_bad_label": bad_label,
    })
    balances_ok = F.lit(True)
    for c in BALANCE_COLUMNS:
        balances_ok = balances_ok & is_finite_non_negative(F.col(f"_{c}"))
    bad_name = (F.col("nameOrig") == "") | (F.col("nameDest") == "")
    checks = {
        "bad_step": F.col("_step").isNull(),
        "bad_type": ~F.coalesce(F.col("type").isin(TYPE_NAMES), F.lit(False)),
        "bad_amount": ~is_finite_non_negative(F.col("_amount")),
        "bad_balance": ~F.coalesce(balances_ok, F.lit(False)),
        "bad_name": F.coalesce(bad_name, F.lit(False)),
        "bad_label": F.col("_bad_label"),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]))
    typed = {
        "step": F.col("_step"),
        "type": F.col("type"),
        "amount": F.col("_amount"),
        "nameOrig": F.coalesce(F.col("nameOrig"), F.lit(DEFAULT_ORIGIN)),
        **{c: F.col(f"_{c}") for c in BALANCE_COLUMNS},
        "nameDest": F.coalesce(F.col("nameDest"), F.lit(DEFAULT_DESTINATION)),
        "isFraud": F.col("_label"),
    }
    checked = parsed.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    helpers = ["_step", "_amount", *[f"_{c}" for c in BALANCE_COLUMNS], "_label", "_bad_label"]
    return checked.withColumns({name: F.when(F.col("valid"), expr) for name, expr in typed.items()}).drop(*helpers)


VALIDATION_COLUMNS = ["file_id", "line_no", "valid", "reasons", *VALID_SCHEMA_COLUMNS]


def validate_transactions(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Every distinct line of a passing file with its verdict, reasons and typed record."""
    return validate(accepted_lines(files, raw)).select(*VALIDATION_COLUMNS)


def keep_valid(checked: DataFrame) -> DataFrame:
    """Keep the valid rows of ``validate`` without parsing any cell again.

    A plain filter on ``valid`` would be pushed below the parsing projection,
    repeating every parse inside the filter; exploding a one-element (or
    empty) array keeps the same rows behind a generator, which predicates are
    not pushed through.
    """
    keep = F.explode(F.when(F.col("valid"), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return checked.select("*", keep.alias("_keep")).drop("_keep")


def valid_lines(files: DataFrame, raw: DataFrame) -> DataFrame:
    """The typed valid lines with their file's arrival time and source."""
    checked = keep_valid(validate(accepted_lines(files, raw)))
    return checked.select("file_id", "line_no", "received_at", "source", *VALID_SCHEMA_COLUMNS)


def write_quarantine(files: DataFrame, raw: DataFrame, path: str) -> DataFrame:
    """Write rejected lines, their raw cells and reasons to ``path``; return what was written."""
    cells = [c for c in raw.columns if c not in ("file_id", "line_no")]
    lines = accepted_lines(files, raw).withColumns({f"_raw_{c}": F.col(c) for c in cells})
    rejected = (validate(lines).where(~F.col("valid"))
                .select("file_id", "line_no", "reasons", *[F.col(f"_raw_{c}").alias(c) for c in cells]))
    rejected.write.mode("overwrite").parquet(path)
    return rejected.sparkSession.read.parquet(path)


def source_quality(files: DataFrame, audit: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Files, lines and rejection reasons per source; a file without an audit row failed."""
    loaded = audit.select("file_id", "total", "valid", "rejected", F.lit(True).alias("_loaded"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "valid", "rejected")]
    counts = (files.join(loaded, "file_id", "left").groupBy("source")
              .agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("_loaded").isNull()).alias("failed_files"), *sums))
    # Counted per file first: a source may have most lines, and the reasons are few.
    per_file = quarantined.select("file_id", F.explode("reasons").alias("reason")).groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("n"))
    reasons = (per_file.join(files, "file_id").groupBy("source", "reason").agg(F.sum("n").alias("n"))
               .groupBy("source").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("reason", "n")))).alias("reasons")))
    share = F.try_divide(F.col("rejected").cast("double"), F.nullif("total", F.lit(0)).cast("double"))
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<bigint>"))
    return (counts.join(reasons, "source", "left")
            .select("source", "files", "failed_files", "total", "valid", "rejected", share.alias("rejected_share"),
                    F.coalesce("reasons", none).alias("reasons")))


# Expected-result SQL (DuckDB): header verdict and distinct line count per uploaded file.
CSV_SCAN_SQL = """
WITH lines AS (
  SELECT file_id, count(*) AS lines FROM (SELECT DISTINCT file_id, line_no FROM raw_transfers) GROUP BY file_id
), checked AS (
  SELECT file_id,
         list_filter(['step', 'type', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest',
                      'newbalanceDest'], lambda c: NOT coalesce(list_contains(header, c), false)) AS missing
  FROM upload_files
)
SELECT c.file_id, len(c.missing) = 0 AS ok, c.missing, coalesce(l.lines, 0) AS lines
FROM checked c LEFT JOIN lines l USING (file_id)
"""

# Expected-result SQL (DuckDB): distinct lines of passing files with parsed cells and rejection reasons.
_NUMBER_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') " \
              "THEN TRY_CAST({c} AS DOUBLE) END"
CHECKED_LINES_CTE_SQL = """
WITH passing AS (
  SELECT file_id, source, received_at FROM upload_files
  WHERE len(list_filter(['step', 'type', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest',
                         'newbalanceDest'], lambda c: NOT coalesce(list_contains(header, c), false))) = 0
), parsed AS (
  SELECT l.file_id, l.line_no, p.received_at, l.type, l.nameOrig, l.nameDest, l.isFraud,
         """ + _NUMBER_SQL.format(c="l.step") + """ AS step_d,
         """ + _NUMBER_SQL.format(c="l.amount") + """ AS amount_d,
         """ + _NUMBER_SQL.format(c="l.oldbalanceOrg") + """ AS ob_o,
         """ + _NUMBER_SQL.format(c="l.newbalanceOrig") + """ AS nb_o,
         """ + _NUMBER_SQL.format(c="l.oldbalanceDest") + """ AS ob_d,
         """ + _NUMBER_SQL.format(c="l.newbalanceDest") + """ AS nb_d,
         """ + _NUMBER_SQL.format(c="l.isFraud") + """ AS label_d
  FROM (SELECT DISTINCT * FROM raw_transfers) l JOIN passing p ON l.file_id = p.file_id
), checked AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(step_d = floor(step_d) AND step_d BETWEEN 1 AND 100000, false) THEN 'bad_step' END,
      CASE WHEN NOT coalesce(type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'), false)
           THEN 'bad_type' END,
      CASE WHEN NOT coalesce(isfinite(amount_d) AND amount_d >= 0, false) THEN 'bad_amount' END,
      CASE WHEN NOT coalesce(isfinite(ob_o) AND ob_o >= 0 AND isfinite(nb_o) AND nb_o >= 0 AND isfinite(ob_d)
                             AND ob_d >= 0 AND isfinite(nb_d) AND nb_d >= 0, false) THEN 'bad_balance' END,
      CASE WHEN coalesce(nameOrig = '' OR nameDest = '', false) THEN 'bad_name' END,
      CASE WHEN NOT (isFraud IS NULL OR isFraud = '' OR coalesce(label_d IN (0, 1), false)) THEN 'bad_label' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM parsed
), valid_lines AS (
  SELECT file_id, line_no, received_at, CAST(step_d AS INTEGER) AS step, type, amount_d AS amount,
         coalesce(nameOrig, 'C_MANUAL') AS nameOrig, ob_o AS oldbalanceOrg, nb_o AS newbalanceOrig,
         coalesce(nameDest, 'M_MANUAL') AS nameDest, ob_d AS oldbalanceDest, nb_d AS newbalanceDest,
         CASE WHEN isFraud IS NULL OR isFraud = '' THEN NULL ELSE CAST(label_d AS INTEGER) END AS isFraud
  FROM checked WHERE len(reasons) = 0
)
"""

# Expected-result SQL: every distinct line of a passing file with its verdict and typed record.
VALIDATED_LINES_SQL = CHECKED_LINES_CTE_SQL + """
SELECT c.file_id, c.line_no, len(c.reasons) = 0 AS valid, c.reasons, v.step, v.type, v.amount, v.nameOrig,
       v.oldbalanceOrg, v.newbalanceOrig, v.nameDest, v.oldbalanceDest, v.newbalanceDest, v.isFraud
FROM checked c LEFT JOIN valid_lines v ON c.file_id = v.file_id AND c.line_no = v.line_no
"""

# Expected-result SQL: per-file status and line counts of an unscored load.
_FILE_SUMMARY_CTE_SQL = CHECKED_LINES_CTE_SQL + """, files AS (
  SELECT f.file_id, f.source, f.received_at,
         len(list_filter(['step', 'type', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest',
                          'newbalanceDest'], lambda c: NOT coalesce(list_contains(f.header, c), false))) = 0 AS ok,
         (SELECT count(*) FROM (SELECT DISTINCT file_id, line_no FROM raw_transfers) r
          WHERE r.file_id = f.file_id) AS total
  FROM upload_files f
), summary AS (
  SELECT f.file_id, f.source, f.received_at, CASE WHEN f.ok THEN 'LOADED' ELSE 'FAILED' END AS status, f.total,
         CASE WHEN f.ok THEN (SELECT count(*) FROM checked c WHERE c.file_id = f.file_id AND len(c.reasons) = 0)
              ELSE 0 END AS valid,
         CASE WHEN f.ok THEN (SELECT count(*) FROM checked c WHERE c.file_id = f.file_id AND len(c.reasons) > 0)
              ELSE 0 END AS rejected
  FROM files f
)
"""

UPLOAD_SUMMARY_SQL = _FILE_SUMMARY_CTE_SQL + """
SELECT file_id, status, total, valid, rejected, CAST(0 AS BIGINT) AS fraud_flagged, CAST(0 AS BIGINT) AS drift_triggered
FROM summary
"""

NEWEST_AUDIT_SQL = _FILE_SUMMARY_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, file_id DESC) AS INTEGER) AS position,
       file_id, source,
       received_at, total, valid, rejected
FROM summary WHERE status = 'LOADED'
QUALIFY position <= 8
"""

# Expected-result SQL: appended facts per 30-day month of a bulk load.
BULK_MONTHS_SQL = CHECKED_LINES_CTE_SQL + """
SELECT CAST((step - 1) // 720 + 1 AS INTEGER) AS month_number, count(*) AS loaded,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_labelled
FROM valid_lines GROUP BY 1
"""

# Expected-result SQL: uploaded valid lines against stored facts.
DATASET_PROFILE_SQL = CHECKED_LINES_CTE_SQL + """
SELECT 'source' AS side, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS confirmed,
       count(*) FILTER (WHERE isFraud IS NULL) AS pending, min(step) AS first_step, max(step) AS last_step
FROM valid_lines
UNION ALL
SELECT 'warehouse', count(*), count(*) FILTER (WHERE is_fraud_actual = 1),
       count(*) FILTER (WHERE is_fraud_actual IS NULL),
       min(step_number), max(step_number)
FROM fact_transactions
"""

# Expected-result SQL: the rows a drained ingestion stream emits when no model is active.
UNSCORED_STREAM_SQL = CHECKED_LINES_CTE_SQL + """
SELECT file_id, line_no, step, type, amount, isFraud AS label, CAST(NULL AS INTEGER) AS verdict,
       CAST(NULL AS DOUBLE) AS fraud_probability, CAST(NULL AS VARCHAR) AS model_version
FROM valid_lines
"""

# Expected-result SQL: files, lines and rejection reasons per source.
SOURCE_QUALITY_SQL = _FILE_SUMMARY_CTE_SQL + """, reasons AS (
  SELECT source, map_from_entries(list((reason, n))) AS reasons
  FROM (SELECT f.source, reason, count(*) AS n
        FROM (SELECT file_id, unnest(reasons) AS reason FROM checked) JOIN upload_files f USING (file_id) GROUP BY ALL)
  GROUP BY source
), counts AS (
  SELECT source, count(*) AS files, count(*) FILTER (WHERE status = 'FAILED') AS failed_files,
         CAST(coalesce(sum(total) FILTER (WHERE status = 'LOADED'), 0) AS BIGINT) AS total, CAST(sum(valid) AS BIGINT) AS valid,
         CAST(sum(rejected) AS BIGINT) AS rejected
  FROM summary GROUP BY source
)
SELECT c.*, rejected / nullif(total, 0) AS rejected_share, coalesce(reasons, MAP {}) AS reasons
FROM counts c LEFT JOIN reasons USING (source)
"""
