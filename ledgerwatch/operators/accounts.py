"""What each account has sent and received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("sent", "received")


def account_exposure(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions, amounts, flagged and confirmed fraud of every account that occurs in ``facts``, per side.

    A fact counts for both of its accounts.  Amounts that are missing or not finite add nothing.
    Each task adds up its facts per account first, so a busy account is a few rows in the shuffle.
    """
    keys = F.array(F.struct(F.col("orig_acc_key").alias("acc_key"), F.lit("sent").alias("side")),
                   F.struct(F.col("dest_acc_key").alias("acc_key"), F.lit("received").alias("side")))
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount")).otherwise(0.0)
    both = facts.select(F.inline(keys), amount.alias("amount"), "is_fraud_pred", "is_fraud_actual")

    def measures(side: str) -> list[Column]:
        here = F.col("side") == side
        return [F.count_if(here).alias(side), F.sum(F.when(here, F.col("amount")).otherwise(0.0)).alias(f"{side}_amount"),
                F.count_if(here & (F.col("is_fraud_pred") == 1)).alias(f"{side}_flagged"),
                F.count_if(here & (F.col("is_fraud_actual") == 1)).alias(f"{side}_confirmed")]

    totals = both.groupBy("acc_key").agg(*measures("sent"), *measures("received"))
    named = totals.join(accounts.select("acc_key", "account_id", "account_type"), "acc_key", "left")
    return named.select("acc_key", "account_id", "account_type",
                        *(f"{side}{name}" for side in SIDES for name in ("", "_amount", "_flagged", "_confirmed")))


# Expected-result SQL (DuckDB): both sides of every account.
ACCOUNT_EXPOSURE_SQL = """
WITH both_sides AS (
  SELECT orig_acc_key AS acc_key, true AS sent, * FROM fact_transactions
  UNION ALL SELECT dest_acc_key, false, * FROM fact_transactions
)
SELECT b.acc_key, any_value(a.account_id) AS account_id, any_value(a.account_type) AS account_type,
       count(*) FILTER (WHERE sent) AS sent, coalesce(sum(amount) FILTER (WHERE sent AND isfinite(amount)), 0) AS sent_amount,
       count(*) FILTER (WHERE sent AND is_fraud_pred = 1) AS sent_flagged, count(*) FILTER (WHERE sent AND is_fraud_actual = 1) AS sent_confirmed,
       count(*) FILTER (WHERE NOT sent) AS received,
       coalesce(sum(amount) FILTER (WHERE NOT sent AND isfinite(amount)), 0) AS received_amount,
       count(*) FILTER (WHERE NOT sent AND is_fraud_pred = 1) AS received_flagged,
       count(*) FILTER (WHERE NOT sent AND is_fraud_actual = 1) AS received_confirmed
FROM both_sides b LEFT JOIN accounts a ON a.acc_key = b.acc_key GROUP BY b.acc_key
"""
