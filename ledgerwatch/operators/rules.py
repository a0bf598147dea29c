"""Baskets, frequent itemsets, association rules and the rule diff.

A basket has at most five items (type, amount band, time of day, balance
direction, label), one per attribute, so the item vocabulary is tiny and
bounded.  Mining therefore runs in three distributed steps:

1. count identical baskets (a partial aggregate: each task ships at most one
   row per distinct basket, however many rows it reads);
2. explode each distinct basket into its at most 25 subsets of up to three
   items and sum the counts;
3. derive rules from the (bounded) itemset table by joining it with itself.

Grouping columns (``by``) let one pass mine many windows at once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.bins import amount_bin, balance_direction, time_bin
from ledgerwatch.functions.order import ordered

MAX_ITEMS = 5
FRAUD_ITEM = "isFraud=FRAUD"
LABEL_PREFIX = "isFraud="


def basket_items(type_name: Column, amount: Column, step: Column, orig_delta: Column, label: Column) -> Column:
    items = F.array(
        F.concat(F.lit("type="), F.coalesce(F.upper(type_name), F.lit("NONE"))),
        F.concat(F.lit("amount_bin="), amount_bin(amount)),
        F.concat(F.lit("time_period="), time_bin(step)),
        F.concat(F.lit("drain_type="), balance_direction(orig_delta)),
        F.when(label == 1, F.lit("isFraud=FRAUD")).when(label == 0, F.lit("isFraud=LEGIT")))
    return F.array_sort(F.array_compact(items))


def discretize(frame: DataFrame) -> DataFrame:
    """Mining-frame rows as sorted baskets of items."""
    return frame.select("tx_id", basket_items(F.col("type"), F.col("amount"), F.col("step"),
                                              F.col("orig_balance_delta"), F.col("label")).alias("items"))


def _subset_indexes(max_len: int) -> Column:
    combos = [list(c) for k in range(1, max_len + 1) for c in combinations(range(MAX_ITEMS), k)]
    return F.array(*[F.array(*[F.lit(i) for i in c]) for c in combos])


def itemset_counts(baskets: DataFrame, by: list[str] | None = None, max_len: int = 3,
                   weight: str | None = None) -> DataFrame:
    """Count of baskets containing each itemset of up to ``max_len`` items, plus the basket total.

    ``weight`` names a column of pre-aggregated basket counts.
    """
    by = list(by or [])
    w = F.col(weight) if weight else F.lit(1)
    distinct = baskets.groupBy(*by, "items").agg(F.sum(w).cast("long").alias("_n"))
    totals = distinct.groupBy(*by).agg(F.sum("_n").alias("_total"))
    fitting = F.filter(_subset_indexes(max_len), lambda idx: F.array_max(idx) < F.size("items"))
    subsets = F.transform(fitting, lambda idx: F.transform(idx, lambda i: F.element_at(F.col("items"), i + 1)))
    counted = (distinct.select(*by, "_n", F.explode(subsets).alias("items"))
               .groupBy(*by, "items").agg(F.sum("_n").alias("_count")))
    return counted.join(totals, by, "inner") if by else counted.crossJoin(totals)


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.05, max_len: int = 3,
                      by: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Itemsets of 1..max_len items with support >= ``min_support``; pending rows count in the total."""
    counts = itemset_counts(baskets, by, max_len, weight)
    return (counts.withColumn("support", F.col("_count") / F.col("_total"))
            .where(F.col("support") >= min_support)
            .select(*(by or []), "items", F.size("items").alias("size"), "support"))


# Splits of an itemset into antecedent and consequent index lists, for 2 and 3 items.
def _splits() -> Column:
    out = []
    for n in (2, 3):
        for k in range(1, n):
            for ante in combinations(range(n), k):
                cons = [i for i in range(n) if i not in ante]
                out.append(F.struct(F.lit(n).alias("n"), F.array(*[F.lit(i) for i in ante]).alias("a"),
                                    F.array(*[F.lit(i) for i in cons]).alias("c")))
    return F.array(*out)


def _pick(indexes: Column) -> Column:
    return F.transform(indexes, lambda i: F.element_at(F.col("items"), i + 1))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """Every split of every frequent itemset of 2+ items, two-item consequents included."""
    by = list(by or [])
    splits = F.filter(_splits(), lambda s: s["n"] == F.size("items"))
    rules = (itemsets.where(F.col("size") >= 2)
             .select(*by, "items", "support", F.explode(splits).alias("_split"))
             .select(*by, "support", _pick(F.col("_split.a")).alias("antecedents"),
                     _pick(F.col("_split.c")).alias("consequents")))
    ante = itemsets.select(*by, F.col("items").alias("antecedents"), F.col("support").alias("_sa"))
    cons = itemsets.select(*by, F.col("items").alias("consequents"), F.col("support").alias("_sc"))
    joined = rules.join(ante, [*by, "antecedents"], "inner").join(cons, [*by, "consequents"], "inner")
    return (joined.withColumn("confidence", F.col("support") / F.col("_sa"))
            .withColumn("lift", F.col("confidence") / F.col("_sc"))
            .where(F.col("confidence") >= min_confidence)
            .select(*by, rule_id().alias("rule_id"), "antecedents", "consequents", "support", "confidence", "lift"))


def rule_id() -> Column:
    return F.concat(F.array_join("antecedents", ","), F.lit(" -> "), F.array_join("consequents", ","))


def top_rules(rules: DataFrame, min_lift: float = 1.2, top: int = 30) -> DataFrame:
    """The strongest rules with no label item on the left, ranked by lift, support, rule id."""
    kept = rules.where((F.col("lift") >= min_lift)
                       & ~F.exists("antecedents", lambda item: item.startswith(LABEL_PREFIX)))
    order = [F.desc("lift"), F.desc("support"), F.asc("rule_id")]
    counted = kept.withColumn("matching_rules", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    return (counted.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int"))
            .where(F.col("rank") <= top)
            .select("rank", "rule_id", "antecedents", "consequents", "support", "confidence", "lift",
                    "matching_rules")
            .transform(ordered("rank")))


RULE_DIFF_COLUMNS = ["status", "rank", "rule_id", "pre_support", "pre_confidence", "pre_lift", "post_support",
                     "post_confidence", "post_lift", "total_in_status"]


def rule_diff(pre: DataFrame, post: DataFrame, min_lift: float = 1.0, by: list[str] | None = None,
              top: int = 10) -> DataFrame:
    """Fraud rules that EMERGED, went EXTINCT or SHIFTED between two rule sets.

    One full outer join on the rule id yields both differences and the
    intersection; ranks are per status (and per ``by`` group).
    """
    by = list(by or [])

    def fraud_rules(rules: DataFrame, side: str) -> DataFrame:
        kept = rules.where((F.col("lift") >= min_lift) & F.array_contains("consequents", FRAUD_ITEM))
        return kept.select(*by, "rule_id", *[F.col(m).alias(f"{side}_{m}") for m in ("support", "confidence",
                                                                                      "lift")])

    both = fraud_rules(pre, "pre").join(fraud_rules(post, "post"), [*by, "rule_id"], "full_outer")
    in_pre, in_post = F.col("pre_lift").isNotNull(), F.col("post_lift").isNotNull()
    lift_change = F.abs(F.col("post_lift") - F.col("pre_lift"))
    moved = (F.abs(F.col("post_confidence") - F.col("pre_confidence")) > 0.1) | (lift_change > 0.5)
    status = (F.when(in_post & ~in_pre, "EMERGED").when(in_pre & ~in_post, "EXTINCT")
              .when(in_pre & in_post & moved, "SHIFTED"))
    key = (F.when(F.col("status") == "EMERGED", F.col("post_lift"))
           .when(F.col("status") == "EXTINCT", F.col("pre_lift")).otherwise(lift_change))
    classified = both.withColumn("status", status).where(F.col("status").isNotNull())
    per_status = Window.partitionBy(*by, "status")
    ranked = (classified
              .withColumn("rank", F.row_number().over(per_status.orderBy(key.desc(), F.asc("rule_id"))).cast("int"))
              .withColumn("total_in_status", F.count(F.lit(1)).over(per_status)))
    return ranked.where(F.col("rank") <= top).select(*by, *RULE_DIFF_COLUMNS)


# Expected-result SQL (DuckDB), built on the mining frame's expected-result SQL.
def _baskets_sql(frame_sql: str) -> str:
    return """
WITH frame AS (""" + frame_sql + """), baskets AS (
  SELECT tx_id, list_sort(list_filter([
      'type=' || upper(type),
      'amount_bin=' || CASE WHEN amount >= 0 AND amount < 1000 THEN 'MICRO'
                            WHEN amount >= 1000 AND amount < 50000 THEN 'LOW'
                            WHEN amount >= 50000 AND amount < 200000 THEN 'MEDIUM'
                            WHEN amount >= 200000 AND amount < 1000000 THEN 'HIGH' ELSE 'VERY_HIGH' END,
      'time_period=' || ['LATE_NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][((step - 1) % 24) // 6 + 1],
      'drain_type=' || CASE WHEN orig_balance_delta < 0 THEN 'DECREASE' WHEN orig_balance_delta > 0 THEN 'INCREASE'
                            ELSE 'UNCHANGED' END,
      CASE label WHEN 1 THEN 'isFraud=FRAUD' WHEN 0 THEN 'isFraud=LEGIT' END
    ], lambda x: x IS NOT NULL)) AS items
  FROM frame
)
"""


def _itemsets_sql(frame_sql: str, min_support: float) -> str:
    return _baskets_sql(frame_sql) + f""", numbered AS (
  SELECT row_number() OVER () AS id, items FROM baskets
), elems AS (
  SELECT id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM numbered
), subsets AS (
  SELECT a.id, [a.item] AS items FROM elems a
  UNION ALL
  SELECT a.id, [a.item, b.item] FROM elems a JOIN elems b ON a.id = b.id AND a.pos < b.pos
  UNION ALL
  SELECT a.id, [a.item, b.item, c.item] FROM elems a JOIN elems b ON a.id = b.id AND a.pos < b.pos
    JOIN elems c ON b.id = c.id AND b.pos < c.pos
), itemsets AS (
  SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) / (SELECT count(*) FROM baskets) AS support
  FROM subsets GROUP BY items HAVING count(*) / (SELECT count(*) FROM baskets) >= {min_support}
)
"""


def _rules_sql(frame_sql: str, min_support: float, min_confidence: float) -> str:
    return _itemsets_sql(frame_sql, min_support) + f""", splits AS (
  SELECT [items[1]] AS a, [items[2]] AS c, support FROM itemsets WHERE size = 2
  UNION ALL SELECT [items[2]], [items[1]], support FROM itemsets WHERE size = 2
  UNION ALL SELECT [items[1]], [items[2], items[3]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT [items[2]], [items[1], items[3]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT [items[3]], [items[1], items[2]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT [items[1], items[2]], [items[3]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT [items[1], items[3]], [items[2]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT [items[2], items[3]], [items[1]], support FROM itemsets WHERE size = 3
), rules AS (
  SELECT array_to_string(s.a, ',') || ' -> ' || array_to_string(s.c, ',') AS rule_id, s.a AS antecedents,
         s.c AS consequents, s.support, s.support / ia.support AS confidence,
         s.support / ia.support / ic.support AS lift
  FROM splits s JOIN itemsets ia ON ia.items = s.a JOIN itemsets ic ON ic.items = s.c
  WHERE s.support / ia.support >= {min_confidence}
)
"""


def baskets_sql(frame_sql: str) -> str:
    return _baskets_sql(frame_sql) + "SELECT tx_id, items FROM baskets"


def frequent_itemsets_sql(frame_sql: str, min_support: float = 0.05) -> str:
    return _itemsets_sql(frame_sql, min_support) + "SELECT items, size, support FROM itemsets"


def association_rules_sql(frame_sql: str, min_support: float = 0.05, min_confidence: float = 0.5) -> str:
    return _rules_sql(frame_sql, min_support, min_confidence) + "SELECT * FROM rules"


def top_rules_sql(frame_sql: str, min_support: float = 0.01, min_confidence: float = 0.5,
                  min_lift: float = 1.2) -> str:
    return _rules_sql(frame_sql, min_support, min_confidence) + f""", kept AS (
  SELECT * FROM rules WHERE lift >= {min_lift} AND NOT list_bool_or([starts_with(x, 'isFraud=') FOR x IN antecedents])
)
SELECT CAST(row_number() OVER (ORDER BY lift DESC, support DESC, rule_id) AS INTEGER) AS rank, rule_id,
       antecedents, consequents, support, confidence, lift, count(*) OVER () AS matching_rules
FROM kept QUALIFY rank <= 30
"""
