"""Scoring of validated lines with a decision tree.

Two model forms are supported: a fitted MLlib tree (``classify.fit_tree``)
and a small rule tree given as leaves (type, minimum amount, score), which is
turned into one ``CASE`` expression and so stays inside generated code.
Scoring never changes the model, and batch and stream use the same function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.classify import score_with

PROBABILITY_PLACES = 4


def rule_tree_score(leaves: Sequence[tuple[str, float, float]], default: float) -> Column:
    """Score of a rule tree: the first leaf whose type matches and amount reaches its minimum."""
    expr = None
    for type_name, min_amount, score in leaves:
        cond = (F.col("type") == type_name) & (F.col("amount") >= min_amount)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def score_lines(lines: DataFrame, score: Column, version: str) -> DataFrame:
    """Add ``verdict``, ``fraud_probability`` (4 places, half to even), ``error`` and ``model_version``."""
    verdict = (score > 0.5).cast("int")
    return lines.withColumns({
        "verdict": verdict,
        "fraud_probability": F.bround(score, PROBABILITY_PLACES),
        "error": F.when(F.col("isFraud").isNotNull(), (verdict != F.col("isFraud")).cast("int")),
        "model_version": F.lit(version),
    })


def score_lines_with_model(lines: DataFrame, model, version: str) -> DataFrame:
    """Score typed lines with a fitted MLlib tree."""
    frame = lines.withColumns({
        "orig_balance_delta": F.col("newbalanceOrig") - F.col("oldbalanceOrg"),
        "dest_balance_delta": F.col("newbalanceDest") - F.col("oldbalanceDest")})
    scored = score_with(model, frame)
    return score_lines(scored.drop("predicted"), F.col("score"), version).drop(
        "score", "orig_balance_delta", "dest_balance_delta")
