"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of ``links``.

    ``links`` has the long columns ``a`` and ``b``.  In each round every node takes
    the smallest label among its neighbours and then the label of that label, so
    the rounds grow with the logarithm of the longest path.  Each round is written
    out; a lost executor repeats at most one.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both = materialize(both, "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = materialize(lower.join(further, "component", "left").select(
            "node", "before", F.least("component", "further").alias("component")), "labels")
        labels = jumped.select("node", "component")
        if jumped.where("component <> before").isEmpty():
            return labels
