"""Loading validated lines into the star: accounts, keys, facts, re-import checks.

Keys are dense and follow the arrival order of lines: (file received_at,
file_id, line_no).  ``dense_ordinals`` numbers them with bounded tasks: lines
are bucketed by file and line block, bucket counts are prefix-summed, and
``row_number`` runs only inside a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.sequence import dense_ordinals
from ledgerwatch.operators.star import type_key_of
from ledgerwatch.session import materialize
from ledgerwatch.sources.uploads import CHECKED_LINES_CTE_SQL

# Lines per ordering bucket inside one file.
LINE_BUCKET = 100_000
ARRIVAL_ORDER = ["received_at", "file_id", "line_no"]


def arrival_buckets() -> list[Column]:
    return [F.col("received_at"), F.col("file_id"), F.floor(F.col("line_no") / LINE_BUCKET)]


def account_type_of(prefix: Column) -> Column:
    return F.when(prefix == "C", "CUSTOMER").when(prefix == "M", "MERCHANT").otherwise("UNKNOWN")


def _not_stored(groups: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The aggregated ``groups`` whose keys ``stored`` lacks.

    Catalyst would move an anti-join below the aggregate, where it shuffles
    every line by its key; an outer join stays above.
    """
    marked = groups.join(stored.select(*keys, F.lit(True).alias("_stored")), keys, "left")
    return marked.where(F.col("_stored").isNull()).drop("_stored")


def first_mentions(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Where ``lines`` first name each account that is not stored yet.

    Lines are reduced to one row per name before they meet the stored accounts,
    so a busy account costs one row per task.
    """
    named = lines.select(
        "received_at", "file_id", "line_no", "step",
        F.explode(F.array(F.struct(F.col("nameOrig").alias("account_id"), F.lit(0).alias("role")),
                          F.struct(F.col("nameDest").alias("account_id"), F.lit(1).alias("role")))).alias("n"))
    named = named.select("received_at", "file_id", "line_no", "step", "n.account_id", "n.role")
    position = F.struct("received_at", "file_id", "line_no", "role")
    first = (named.groupBy("account_id")
             .agg(F.min(position).alias("_first"), F.min_by("step", position).alias("first_seen_step")))
    return (_not_stored(first, accounts, ["account_id"])
            .select("account_id", "first_seen_step", "_first.*"))


def new_accounts(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts first named by ``lines`` (typed valid lines with arrival columns).

    Keys continue after the largest stored key in order of first appearance,
    the origin name before the destination name within a line.
    """
    # Numbering reads the names twice.
    first = materialize(first_mentions(accounts, lines), "new-names")
    ordered = dense_ordinals(first, order=[*ARRIVAL_ORDER, "role"], buckets=arrival_buckets(), name="_ordinal")
    largest = accounts.agg(F.coalesce(F.max("acc_key"), F.lit(0)).alias("m")).scalar()
    prefix = F.substring("account_id", 1, 1)
    return ordered.select(
        (largest + F.col("_ordinal")).cast("long").alias("acc_key"), "account_id",
        account_type_of(prefix).alias("account_type"), prefix.alias("name_prefix"),
        F.col("first_seen_step").cast("int").alias("first_seen_step"), F.lit("LOW").alias("risk_tier"))


def upsert_accounts(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """The whole account dimension after merging: stored rows unchanged, unseen names appended."""
    cols = ["acc_key", "account_id", "account_type", "name_prefix", "first_seen_step", "risk_tier"]
    return accounts.select(*cols).unionByName(new_accounts(accounts, lines).select(*cols))


FACT_COLUMNS = ["file_id", "line_no", "tx_id", "time_key", "type_key", "orig_acc_key", "dest_acc_key", "amount",
                "orig_balance_delta", "dest_balance_delta", "is_fraud_actual", "is_fraud_pred", "fraud_probability",
                "prediction_error", "step_number", "model_version"]


def unscored(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"verdict": F.lit(None).cast("int"), "fraud_probability": F.lit(None).cast("double"),
                              "model_version": F.lit(None).cast("string")})


def fact_rows(lines: DataFrame, accounts: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact rows for scored valid lines (``verdict``, ``fraud_probability``, ``model_version``).

    ``accounts`` must already hold every name of the lines.  ``tx_id`` values
    continue after the largest stored one in arrival order.
    """
    orig = accounts.select(F.col("account_id").alias("nameOrig"), F.col("acc_key").alias("orig_acc_key"))
    dest = accounts.select(F.col("account_id").alias("nameDest"), F.col("acc_key").alias("dest_acc_key"))
    # Numbering reads its input twice, so the accounts are joined afterwards.
    numbered = dense_ordinals(lines, order=ARRIVAL_ORDER, buckets=arrival_buckets(), name="_ordinal")
    keyed = numbered.join(orig, "nameOrig", "left").join(dest, "nameDest", "left")
    largest = facts.agg(F.coalesce(F.max("tx_id"), F.lit(0)).alias("m")).scalar()
    return keyed.select(
        "file_id", "line_no", (largest + F.col("_ordinal")).cast("long").alias("tx_id"),
        F.col("step").alias("time_key"), type_key_of(F.col("type")).alias("type_key"),
        "orig_acc_key", "dest_acc_key", "amount",
        (F.col("newbalanceOrig") - F.col("oldbalanceOrg")).alias("orig_balance_delta"),
        (F.col("newbalanceDest") - F.col("oldbalanceDest")).alias("dest_balance_delta"),
        F.col("isFraud").alias("is_fraud_actual"), F.col("verdict").cast("int").alias("is_fraud_pred"),
        "fraud_probability",
        F.abs(F.col("isFraud") - F.col("fraud_probability")).alias("prediction_error"),
        F.col("step").alias("step_number"), "model_version",
        "received_at")


def signature_of(step: Column, type_name: Column, amount: Column, orig_delta: Column, dest_delta: Column,
                 label: Column) -> list[Column]:
    """The transaction signature as join keys; a pending label is its own value (-1)."""
    return [step.cast("int").alias("_s_step"), type_name.alias("_s_type"), amount.cast("double").alias("_s_amount"),
            orig_delta.cast("double").alias("_s_orig"), dest_delta.cast("double").alias("_s_dest"),
            F.coalesce(label.cast("int"), F.lit(-1)).alias("_s_label")]


SIGNATURE = ["_s_step", "_s_type", "_s_amount", "_s_orig", "_s_dest", "_s_label"]


def line_signatures(lines: DataFrame) -> DataFrame:
    """The place of each typed line in the order of arrival, and its signature."""
    return lines.select(
        "file_id", "line_no", "received_at",
        *signature_of(F.col("step"), F.col("type"), F.col("amount"),
                      F.col("newbalanceOrig") - F.col("oldbalanceOrg"),
                      F.col("newbalanceDest") - F.col("oldbalanceDest"), F.col("isFraud")))


def stored_signatures(mining_rows: DataFrame) -> DataFrame:
    """The signature of each row of a mining frame."""
    return mining_rows.select(*signature_of(F.col("step"), F.col("type"), F.col("amount"), F.col("orig_balance_delta"),
                                            F.col("dest_balance_delta"), F.col("label")))


def import_marks(lines: DataFrame, mining_rows: DataFrame) -> DataFrame:
    """Per valid line: ``keep`` when its signature is neither in the mining frame nor in an earlier line."""
    return signature_marks(lines, stored_signatures(mining_rows))


def signature_marks(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Per valid line: ``keep`` when its signature is neither ``stored`` nor in an earlier line.

    The earliest line of each signature comes from an aggregate (partial per
    task, so a hot signature costs one row per task).  Signatures that the
    warehouse holds leave it; the lines that remain mark the others by their
    own place, never by a signature that many share.
    """
    signed = line_signatures(lines)
    position = F.struct("received_at", "file_id", "line_no")
    first = signed.groupBy(*SIGNATURE).agg(F.min(position).alias("_first"))
    kept = (_not_stored(first, stored, SIGNATURE)
            .select("_first.file_id", "_first.line_no", F.lit(True).alias("keep")))
    return (signed.select("file_id", "line_no").join(kept, ["file_id", "line_no"], "left")
            .select("file_id", "line_no", F.coalesce("keep", F.lit(False)).alias("keep")))


def already_present(marks: DataFrame) -> DataFrame:
    """Per file, the considered lines that an import skips."""
    return marks.groupBy("file_id").agg(F.count_if(~F.col("keep")).alias("already_present"))


def what_if_shift(lines: DataFrame, from_step: int = 350) -> DataFrame:
    """Rewrite fraud lines from ``from_step`` on into smaller transfers (a planted pattern shift)."""
    shifted = (F.col("isFraud") == 1) & (F.col("step") >= from_step)
    shifted = F.coalesce(shifted, F.lit(False))
    new_amount = F.round(F.col("amount") * 0.4, 2)
    return lines.withColumns({
        "type": F.when(shifted, F.lit("TRANSFER")).otherwise(F.col("type")),
        "amount": F.when(shifted, new_amount).otherwise(F.col("amount")),
        "newbalanceOrig": F.when(shifted, F.round(F.greatest(F.lit(0.0), F.col("oldbalanceOrg") - new_amount), 2))
                           .otherwise(F.col("newbalanceOrig")),
    })


# Expected-result SQL (DuckDB), built on the validated lines of ``sources.uploads``.
_NEW_ACCOUNTS_CTE_SQL = """, named AS (
  SELECT nameOrig AS account_id, received_at, file_id, line_no, 0 AS role, step FROM valid_lines
  UNION ALL
  SELECT nameDest, received_at, file_id, line_no, 1, step FROM valid_lines
), firsts AS (
  SELECT account_id, arg_min(step, (received_at, file_id, line_no, role)) AS first_seen_step,
         min((received_at, file_id, line_no, role)) AS first_pos
  FROM named WHERE account_id NOT IN (SELECT account_id FROM accounts) GROUP BY account_id
), new_accounts AS (
  SELECT (SELECT coalesce(max(acc_key), 0) FROM accounts) + row_number() OVER (ORDER BY first_pos) AS acc_key,
         account_id,
         CASE substr(account_id, 1, 1) WHEN 'C' THEN 'CUSTOMER' WHEN 'M' THEN 'MERCHANT' ELSE 'UNKNOWN' END
           AS account_type,
         substr(account_id, 1, 1) AS name_prefix, CAST(first_seen_step AS INTEGER) AS first_seen_step,
         'LOW' AS risk_tier
  FROM firsts
), all_accounts AS (
  SELECT acc_key, account_id, account_type, name_prefix, first_seen_step, risk_tier FROM accounts
  UNION ALL SELECT * FROM new_accounts
)
"""

ACCOUNT_UPSERT_SQL = CHECKED_LINES_CTE_SQL + _NEW_ACCOUNTS_CTE_SQL + "SELECT * FROM all_accounts"

UNSCORED_FACT_ROWS_SQL = CHECKED_LINES_CTE_SQL + _NEW_ACCOUNTS_CTE_SQL + """
SELECT v.file_id, v.line_no,
       (SELECT coalesce(max(tx_id), 0) FROM fact_transactions)
         + row_number() OVER (ORDER BY v.received_at, v.file_id, v.line_no) AS tx_id,
       v.step AS time_key,
       CAST(list_position(['PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'], v.type) AS INTEGER) AS type_key,
       o.acc_key AS orig_acc_key, d.acc_key AS dest_acc_key, v.amount,
       v.newbalanceOrig - v.oldbalanceOrg AS orig_balance_delta,
       v.newbalanceDest - v.oldbalanceDest AS dest_balance_delta,
       v.isFraud AS is_fraud_actual, CAST(NULL AS INTEGER) AS is_fraud_pred, CAST(NULL AS DOUBLE) AS fraud_probability,
       CAST(NULL AS DOUBLE) AS prediction_error, v.step AS step_number, CAST(NULL AS VARCHAR) AS model_version
FROM valid_lines v LEFT JOIN all_accounts o ON v.nameOrig = o.account_id
LEFT JOIN all_accounts d ON v.nameDest = d.account_id
"""

# Expected-result SQL: which valid lines carry a signature new to the warehouse and to earlier lines.
IMPORT_MARKS_SQL = CHECKED_LINES_CTE_SQL + """, types(type_key, type_name) AS (
  VALUES (1, 'PAYMENT'), (2, 'TRANSFER'), (3, 'CASH_OUT'), (4, 'DEBIT'), (5, 'CASH_IN')
), stored AS (
  SELECT DISTINCT step_number AS s_step, type_name AS s_type, amount AS s_amount, orig_balance_delta AS s_o,
         dest_balance_delta AS s_d, coalesce(is_fraud_actual, -1) AS s_label
  FROM fact_transactions JOIN types USING (type_key)
  WHERE isfinite(amount) AND isfinite(orig_balance_delta) AND isfinite(dest_balance_delta)
    AND step_number IS NOT NULL AND amount >= 0 AND step_number >= 1
), signed AS (
  SELECT file_id, line_no, received_at, step AS s_step, type AS s_type, amount AS s_amount,
         newbalanceOrig - oldbalanceOrg AS s_o, newbalanceDest - oldbalanceDest AS s_d,
         coalesce(isFraud, -1) AS s_label,
         row_number() OVER (PARTITION BY step, type, amount, newbalanceOrig - oldbalanceOrg,
                                         newbalanceDest - oldbalanceDest, coalesce(isFraud, -1)
                            ORDER BY received_at, file_id, line_no) AS k
  FROM valid_lines
)
SELECT g.file_id, g.line_no,
       g.k = 1 AND NOT EXISTS (SELECT 1 FROM stored t WHERE t.s_step = g.s_step AND t.s_type = g.s_type
                               AND t.s_amount = g.s_amount AND t.s_o = g.s_o AND t.s_d = g.s_d
                               AND t.s_label = g.s_label) AS keep
FROM signed g
"""

# Expected-result SQL: fraud lines from step 350 on rewritten into smaller transfers.
WHAT_IF_SHIFT_SQL = CHECKED_LINES_CTE_SQL + """
SELECT file_id, line_no, step,
       CASE WHEN isFraud = 1 AND step >= 350 THEN 'TRANSFER' ELSE type END AS type,
       CASE WHEN isFraud = 1 AND step >= 350 THEN round(amount * 0.4, 2) ELSE amount END AS amount,
       oldbalanceOrg,
       CASE WHEN isFraud = 1 AND step >= 350 THEN round(greatest(0, oldbalanceOrg - round(amount * 0.4, 2)), 2)
            ELSE newbalanceOrig END AS newbalanceOrig,
       isFraud
FROM valid_lines
"""

# Expected-result SQL: per file, the considered lines an import skips.
ALREADY_PRESENT_SQL = "WITH marks AS (" + IMPORT_MARKS_SQL + """)
SELECT file_id, count(*) FILTER (WHERE NOT keep) AS already_present FROM marks GROUP BY file_id
"""

# Expected-result SQL: what an import of new transactions loads, skips and rejects per file.
FIRST_IMPORT_SQL = IMPORT_MARKS_SQL.replace("SELECT g.file_id, g.line_no,", ", marks AS (SELECT g.file_id, g.line_no,") + """), files AS (
  SELECT file_id, len(list_filter(['step', 'type', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest'],
                                  lambda c: NOT coalesce(list_contains(header, c), false))) = 0 AS ok
  FROM upload_files
), lines AS (
  SELECT file_id, count(*) AS total FROM (SELECT DISTINCT file_id, line_no FROM raw_transfers) GROUP BY file_id
), counts AS (
  SELECT file_id, count(*) FILTER (WHERE NOT keep) AS present, count(*) FILTER (WHERE keep) AS loaded FROM marks GROUP BY file_id
), bad AS (
  SELECT file_id, count(*) AS rejected FROM checked WHERE len(reasons) > 0 GROUP BY file_id
)
SELECT file_id, CASE WHEN ok THEN 'LOADED' ELSE 'FAILED' END AS status, coalesce(total, 0) AS total,
       coalesce(rejected, 0) AS rejected, coalesce(present, 0) AS already_present, coalesce(loaded, 0) AS loaded
FROM files LEFT JOIN lines USING (file_id) LEFT JOIN counts USING (file_id) LEFT JOIN bad USING (file_id)
"""
