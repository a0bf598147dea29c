"""Categorical bins used to turn transactions into baskets of items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower edges of the amount bands; anything else (negative, NaN, NULL) is VERY_HIGH.
AMOUNT_BANDS = [(0.0, "MICRO"), (1_000.0, "LOW"), (50_000.0, "MEDIUM"), (200_000.0, "HIGH")]
AMOUNT_TOP_BAND = "VERY_HIGH"
AMOUNT_TOP_EDGE = 1_000_000.0
# Time-of-day bins for hours starting at 0, 6, 12 and 18.
TIME_BINS = ["LATE_NIGHT", "MORNING", "AFTERNOON", "EVENING"]


def amount_bin(amount: Column) -> Column:
    expr = None
    edges = [edge for edge, _ in AMOUNT_BANDS] + [AMOUNT_TOP_EDGE]
    for (low, name), high in zip(AMOUNT_BANDS, edges[1:]):
        cond = (amount >= low) & (amount < high) & ~F.isnan(amount)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(AMOUNT_TOP_BAND)


def time_bin(step: Column) -> Column:
    hour = F.pmod(step - 1, 24)
    return F.element_at(F.array(*[F.lit(b) for b in TIME_BINS]), F.floor(hour / 6).cast("int") + 1)


def balance_direction(delta: Column) -> Column:
    """DECREASE, INCREASE or UNCHANGED by the sign of a balance change."""
    return (F.when(F.isnan(delta) | delta.isNull(), "UNCHANGED")
            .when(delta < 0, "DECREASE")
            .when(delta > 0, "INCREASE")
            .otherwise("UNCHANGED"))
