"""Presentation order for small results.

``orderBy`` on a DataFrame plans a range partitioning, which costs a sampling
job and a shuffle.  Results that are small by construction (one row per
period, type, run or rule) are instead moved to a single partition and sorted
there.  Only the finished rows move: the joins and windows before them keep
their own tasks.
Results that grow with the data are returned unsorted; callers that need an
order sort them where they consume them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def ordered(*cols) -> Callable[[DataFrame], DataFrame]:
    """``df.transform(ordered(...))`` sorts a small result without a range shuffle."""
    def apply(df: DataFrame) -> DataFrame:
        return df.repartition(1).sortWithinPartitions(*cols)
    return apply
