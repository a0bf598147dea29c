"""Before/after analysis around drift detections.

Each detection at step s compares the half-open windows [max(0, s - w), s)
and [s, s + w).  Facts are first aggregated per step (and type or basket),
which leaves a table bounded by the step span times a small vocabulary.  Each
window is then exploded into its steps (at most 2 w rows per distinct
detection step) and equi-joined to that table, so the work never grows with
detections times facts.  Detections that share a step are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.order import ordered
from ledgerwatch.functions.sequence import dense_ordinals
from ledgerwatch.operators import rules as rl
from ledgerwatch.operators.star import transaction_types
from ledgerwatch.session import checkpoint_root, materialize

WINDOW_RANGE = (10, 500)
LOG_WINDOW = 200
DEFAULT_VERSION = "legacy-online"


def window_steps(events: DataFrame, window: int) -> DataFrame:
    """(detection step, period, step) for both windows of every distinct detection step."""
    steps = events.select(F.col("detected_at_step").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    before = F.sequence(F.greatest(F.lit(0), F.col("_s") - window), F.col("_s") - 1)
    after = F.sequence(F.col("_s"), F.col("_s") + window - 1)
    sides = F.array(F.struct(F.lit("before").alias("period"), before.alias("steps")),
                    F.struct(F.lit("after").alias("period"), after.alias("steps")))
    return (steps.select("_s", F.explode(sides).alias("_w"))
            .select("_s", F.col("_w.period").alias("period"), F.explode("_w.steps").alias("step_number")))


def facts_near(facts: DataFrame, events: DataFrame, window: int) -> DataFrame:
    """The facts inside any detection's windows.

    The broadcast side has one row per hour step at most, however many facts there are.
    """
    steps = window_steps(events, window).select("step_number").distinct()
    return facts.join(F.broadcast(steps), "step_number", "left_semi")


def _check_window(window: int) -> None:
    if not WINDOW_RANGE[0] <= window <= WINDOW_RANGE[1]:
        raise ValueError(f"window must lie in {WINDOW_RANGE}")


def drift_comparison(spark: SparkSession, events: DataFrame, facts: DataFrame, window: int = 100) -> DataFrame:
    """Transactions, confirmed and flagged fraud per detection, period and type."""
    _check_window(window)
    types = F.broadcast(transaction_types(spark).select("type_key", "type_name"))
    per_step = (facts_near(facts, events, window).join(types, "type_key", "inner")
                .groupBy("step_number", "type_name")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.count_if(F.col("is_fraud_actual") == 1).alias("confirmed"),
                     F.count_if(F.col("is_fraud_pred") == 1).alias("flagged")))
    per_window = (window_steps(events, window).join(per_step, "step_number", "inner")
                  .groupBy("_s", "period", "type_name")
                  .agg(*[F.sum(c).cast("long").alias(c) for c in ("transactions", "confirmed", "flagged")]))
    ids = events.select("drift_id", F.col("detected_at_step").alias("_s"))
    return (ids.join(per_window, "_s", "inner")
            .select("drift_id", "period", "type_name", "transactions", "confirmed", "flagged"))


def _rate(confirmed: Column, transactions: Column) -> Column:
    return F.try_divide(confirmed.cast("double"), F.nullif(transactions, F.lit(0)).cast("double"))


SIDE_MEASURES = ("transactions", "confirmed", "flagged")


def drift_type_delta(comparison: DataFrame, events: DataFrame) -> DataFrame:
    """Both sides per type side by side, plus a totals row (type NULL) per detection."""
    sums = []
    for side in ("before", "after"):
        for m in SIDE_MEASURES:
            sums.append(F.sum(F.when(F.col("period") == side, F.col(m)).otherwise(0)).cast("long").alias(f"{side}_{m}"))
    per_type = comparison.groupBy("drift_id", "type_name").agg(*sums)
    totals = (events.select("drift_id").join(
        per_type.groupBy("drift_id").agg(*[F.sum(f"{s}_{m}").alias(f"{s}_{m}") for s in ("before", "after")
                                           for m in SIDE_MEASURES]), "drift_id", "left")
        .fillna(0).withColumn("type_name", F.lit(None).cast("string")))
    rows = per_type.unionByName(totals)
    return (rows.withColumns({
        "confirmed_change": F.col("after_confirmed") - F.col("before_confirmed"),
        "before_rate": _rate(F.col("before_confirmed"), F.col("before_transactions")),
        "after_rate": _rate(F.col("after_confirmed"), F.col("after_transactions"))})
        .select("drift_id", "type_name", "before_transactions", "before_confirmed", "before_flagged",
                "after_transactions", "after_confirmed", "after_flagged", "confirmed_change", "before_rate",
                "after_rate"))


MIN_SIDE_ROWS = 10


def strongest_type_shift(delta: DataFrame) -> DataFrame:
    """Per detection, the type whose confirmed-fraud rate moved most, or why none is named."""
    totals = delta.where(F.col("type_name").isNull()).select(
        "drift_id", F.col("before_transactions").alias("_bt"), F.col("after_transactions").alias("_at"),
        F.col("before_rate").alias("overall_before_rate"), F.col("after_rate").alias("overall_after_rate"))
    candidates = delta.where(F.col("type_name").isNotNull()
                             & (F.col("before_transactions") >= MIN_SIDE_ROWS)
                             & (F.col("after_transactions") >= MIN_SIDE_ROWS)
                             & ((F.col("before_confirmed") > 0) | (F.col("after_confirmed") > 0)))
    best = (candidates.withColumn("_change", F.abs(F.col("after_rate") - F.col("before_rate")))
            .groupBy("drift_id")
            .agg(F.min_by(F.struct("type_name", "before_rate", "after_rate"),
                          F.struct(-F.col("_change"), F.col("type_name"))).alias("_best")))
    joined = totals.join(best, "drift_id", "left")
    no_data = (F.col("_bt") == 0) | (F.col("_at") == 0)
    status = F.when(no_data, "no_data").when(F.col("_best").isNull(), "too_little").otherwise("shift")
    shift = status == "shift"
    return (joined.withColumn("status", status)
            .select("drift_id", "status",
                    F.when(shift, F.col("_best.type_name")).alias("type_name"),
                    F.when(shift, F.col("_best.before_rate")).alias("before_rate"),
                    F.when(shift, F.col("_best.after_rate")).alias("after_rate"),
                    F.when(~no_data, F.col("overall_before_rate")).alias("overall_before_rate"),
                    F.when(~no_data, F.col("overall_after_rate")).alias("overall_after_rate"))
            .transform(ordered("drift_id")))


def raw_baskets_per_step(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Basket counts per step over the raw facts: no cleaning, unknown types as NONE."""
    types = F.broadcast(transaction_types(spark).select("type_key", "type_name"))
    raw = facts.join(types, "type_key", "left")
    items = rl.basket_items(F.col("type_name"), F.col("amount"), F.col("step_number"), F.col("orig_balance_delta"),
                            F.col("is_fraud_actual"))
    return raw.groupBy("step_number", items.alias("items")).agg(F.count(F.lit(1)).alias("_weight"))


def drift_rules(spark: SparkSession, events: DataFrame, facts: DataFrame, window: int = 200,
                min_support: float = 0.01, min_confidence: float = 0.5, min_lift: float = 1.5) -> DataFrame:
    """Rules mined on each side of every detection, diffed into EMERGED / EXTINCT / SHIFTED."""
    checkpoint_root(spark)
    per_step = raw_baskets_per_step(spark, facts_near(facts, events, window))
    return rules_around(events, per_step, window, min_support, min_confidence, min_lift)


def rules_around(events: DataFrame, per_step: DataFrame, window: int = 200, min_support: float = 0.01,
                 min_confidence: float = 0.5, min_lift: float = 1.5) -> DataFrame:
    """``drift_rules`` from counts of baskets per step."""
    by = ["_s", "period"]
    # Both small tables (bounded by detection steps times the item vocabulary) are
    # read several times below, so they are materialised once.
    baskets = (window_steps(events, window).join(per_step, "step_number", "inner")
               .groupBy(*by, "items").agg(F.sum("_weight").alias("_weight"))).transform(materialize)
    itemsets = rl.frequent_itemsets(baskets, min_support, 3, by=by, weight="_weight").transform(materialize)
    found = rl.association_rules(itemsets, min_confidence, by=by)
    pre = found.where(F.col("period") == "before").drop("period")
    post = found.where(F.col("period") == "after").drop("period")
    diff = rl.rule_diff(pre, post, min_lift, by=["_s"])
    ids = events.select("drift_id", F.col("detected_at_step").alias("_s"))
    return (ids.join(diff, "_s", "inner").select("drift_id", *rl.RULE_DIFF_COLUMNS)
            .transform(ordered("drift_id", "status", "rank")))


def drift_triggered_mining(rule_changes: DataFrame, events: DataFrame, facts: DataFrame,
                           window: int = 200) -> DataFrame:
    """Reported rules per detection with the measures of the side they belong to."""
    return reported_rules(rule_changes, events, facts.agg(F.max("step_number").alias("m")).scalar(), window)


def reported_rules(rule_changes: DataFrame, events: DataFrame, last_step: Column, window: int = 200) -> DataFrame:
    """``drift_triggered_mining`` when the largest step of all facts is known."""
    side = F.when(F.col("status") == "EXTINCT", F.lit("pre")).otherwise(F.lit("post"))
    complete = events.select("drift_id", (last_step >= F.col("detected_at_step") + (window - 1))
                             .alias("window_complete"))
    return (rule_changes.join(complete, "drift_id", "inner")
            .select("drift_id", "status", "rank", "rule_id",
                    *[F.when(side == "pre", F.col(f"pre_{m}")).otherwise(F.col(f"post_{m}")).alias(m)
                      for m in ("support", "confidence", "lift")],
                    F.coalesce("window_complete", F.lit(False)).alias("window_complete"))
            .transform(ordered("drift_id", "status", "rank")))


def rule_summary_json(rule_changes: DataFrame) -> DataFrame:
    """The stored rule summary of each detection: lists of emerged, extinct and shifted rules."""
    entry = F.struct("rule_id", "rank", "pre_support", "pre_confidence", "pre_lift", "post_support",
                     "post_confidence", "post_lift")
    grouped = rule_changes.groupBy("drift_id").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("status") == s, entry))).alias(s.lower())
          for s in ("EMERGED", "EXTINCT", "SHIFTED")])
    return grouped.select("drift_id", F.to_json(F.struct("emerged", "extinct", "shifted")).alias("rules_json"))


def drift_event_log(detections: DataFrame, stored: DataFrame, window: int = LOG_WINDOW,
                    order: list[str] | None = None) -> DataFrame:
    """Detection records as new detection rows with windows, rates and new ids.

    ``detections`` holds ``detected_at_step``, ``error_rate_before``,
    ``error_rate_after``, ``model_version`` and ``is_injected``; ``order``
    names the columns giving record order.  Ids continue after the largest
    stored id.
    """
    order = order or ["detected_at_step"]
    numbered = dense_ordinals(detections, order=order, buckets=[F.floor(F.col(order[0]) / 100_000)], name="_n")
    largest = stored.agg(F.coalesce(F.max("drift_id"), F.lit(0)).alias("m")).scalar()
    s = F.col("detected_at_step")
    return numbered.select(
        (largest + F.col("_n")).cast("long").alias("drift_id"), s.cast("int").alias("detected_at_step"),
        F.greatest(F.lit(0), s - window).cast("int").alias("pre_window_start"), s.cast("int").alias("pre_window_end"),
        s.cast("int").alias("post_window_start"), (s + window).cast("int").alias("post_window_end"),
        "error_rate_before", "error_rate_after", F.coalesce("is_injected", F.lit(False)).alias("is_injected"),
        F.coalesce("model_version", F.lit(DEFAULT_VERSION)).alias("model_version"),
        F.lit("{}").alias("rules_json"))


# Expected-result SQL (DuckDB): per-type counts in the 100-step windows around each detection.
DRIFT_COMPARISON_SQL = """
WITH types(type_key, type_name) AS (
  VALUES (1, 'PAYMENT'), (2, 'TRANSFER'), (3, 'CASH_OUT'), (4, 'DEBIT'), (5, 'CASH_IN')
), sides AS (
  SELECT drift_id, 'before' AS period, greatest(0, detected_at_step - 100) AS lo, detected_at_step AS hi
  FROM drift_events
  UNION ALL
  SELECT drift_id, 'after', detected_at_step, detected_at_step + 100 FROM drift_events
)
SELECT s.drift_id, s.period, t.type_name, count(*) AS transactions,
       count(*) FILTER (WHERE f.is_fraud_actual = 1) AS confirmed,
       count(*) FILTER (WHERE f.is_fraud_pred = 1) AS flagged
FROM sides s JOIN fact_transactions f ON f.step_number >= s.lo AND f.step_number < s.hi
JOIN types t ON f.type_key = t.type_key
GROUP BY s.drift_id, s.period, t.type_name
"""

# Expected-result SQL: both sides per type and the totals row, per detection.
DRIFT_TYPE_DELTA_SQL = """
WITH comparison AS (""" + DRIFT_COMPARISON_SQL + """), per_type AS (
  SELECT drift_id, type_name,
         sum(CASE WHEN period = 'before' THEN transactions ELSE 0 END) AS before_transactions,
         sum(CASE WHEN period = 'before' THEN confirmed ELSE 0 END) AS before_confirmed,
         sum(CASE WHEN period = 'before' THEN flagged ELSE 0 END) AS before_flagged,
         sum(CASE WHEN period = 'after' THEN transactions ELSE 0 END) AS after_transactions,
         sum(CASE WHEN period = 'after' THEN confirmed ELSE 0 END) AS after_confirmed,
         sum(CASE WHEN period = 'after' THEN flagged ELSE 0 END) AS after_flagged
  FROM comparison GROUP BY drift_id, type_name
), totals AS (
  SELECT e.drift_id, NULL AS type_name,
         coalesce(sum(p.before_transactions), 0) AS before_transactions,
         coalesce(sum(p.before_confirmed), 0) AS before_confirmed,
         coalesce(sum(p.before_flagged), 0) AS before_flagged,
         coalesce(sum(p.after_transactions), 0) AS after_transactions,
         coalesce(sum(p.after_confirmed), 0) AS after_confirmed,
         coalesce(sum(p.after_flagged), 0) AS after_flagged
  FROM drift_events e LEFT JOIN per_type p ON e.drift_id = p.drift_id GROUP BY e.drift_id
), rows AS (SELECT * FROM per_type UNION ALL SELECT * FROM totals)
SELECT drift_id, type_name,
       CAST(before_transactions AS BIGINT) AS before_transactions, CAST(before_confirmed AS BIGINT) AS before_confirmed,
       CAST(before_flagged AS BIGINT) AS before_flagged, CAST(after_transactions AS BIGINT) AS after_transactions,
       CAST(after_confirmed AS BIGINT) AS after_confirmed, CAST(after_flagged AS BIGINT) AS after_flagged,
       CAST(after_confirmed - before_confirmed AS BIGINT) AS confirmed_change,
       before_confirmed / nullif(before_transactions, 0) AS before_rate,
       after_confirmed / nullif(after_transactions, 0) AS after_rate
FROM rows
"""

# Expected-result SQL: the type whose confirmed-fraud rate moved most, per detection.
STRONGEST_TYPE_SHIFT_SQL = """
WITH delta AS (""" + DRIFT_TYPE_DELTA_SQL + """), totals AS (
  SELECT * FROM delta WHERE type_name IS NULL
), best AS (
  SELECT drift_id, arg_min(type_name, (-abs(after_rate - before_rate), type_name)) AS type_name
  FROM delta
  WHERE type_name IS NOT NULL AND before_transactions >= 10 AND after_transactions >= 10
    AND (before_confirmed > 0 OR after_confirmed > 0)
  GROUP BY drift_id
)
SELECT t.drift_id,
       CASE WHEN t.before_transactions = 0 OR t.after_transactions = 0 THEN 'no_data'
            WHEN b.type_name IS NULL THEN 'too_little' ELSE 'shift' END AS status,
       CASE WHEN t.before_transactions = 0 OR t.after_transactions = 0 THEN NULL ELSE b.type_name END AS type_name,
       CASE WHEN t.before_transactions = 0 OR t.after_transactions = 0 THEN NULL ELSE d.before_rate END AS before_rate,
       CASE WHEN t.before_transactions = 0 OR t.after_transactions = 0 THEN NULL ELSE d.after_rate END AS after_rate,
       CASE WHEN t.before_transactions = 0 OR t.after_transactions = 0 THEN NULL ELSE t.before_rate END
         AS overall_before_rate,
       CASE WHEN t.before_transactions = 0 OR t.after_transactions = 0 THEN NULL ELSE t.after_rate END
         AS overall_after_rate
FROM totals t LEFT JOIN best b ON t.drift_id = b.drift_id
LEFT JOIN delta d ON d.drift_id = b.drift_id AND d.type_name = b.type_name
"""

# Expected-result SQL: stored detections logged again under new ids.
DETECTION_LOG_SQL = """
SELECT (SELECT max(drift_id) FROM drift_events) + row_number() OVER (ORDER BY drift_id) AS drift_id,
       detected_at_step, CAST(greatest(0, detected_at_step - 200) AS INTEGER) AS pre_window_start,
       detected_at_step AS pre_window_end, detected_at_step AS post_window_start,
       CAST(detected_at_step + 200 AS INTEGER) AS post_window_end, error_rate_before, error_rate_after,
       coalesce(is_injected, false) AS is_injected, coalesce(model_version, 'legacy-online') AS model_version,
       '{}' AS rules_json
FROM drift_events
"""


def drift_rules_sql(window: int = 200, min_support: float = 0.01, min_confidence: float = 0.5,
                    min_lift: float = 1.5) -> str:
    """Expected-result SQL (DuckDB) of ``drift_rules``: window baskets, itemsets, rules and their diff."""
    return f"""
WITH types(type_key, type_name) AS (
  VALUES (1, 'PAYMENT'), (2, 'TRANSFER'), (3, 'CASH_OUT'), (4, 'DEBIT'), (5, 'CASH_IN')
), sides AS (
  SELECT drift_id, 'before' AS period, greatest(0, detected_at_step - {window}) AS lo, detected_at_step AS hi
  FROM drift_events
  UNION ALL
  SELECT drift_id, 'after', detected_at_step, detected_at_step + {window} FROM drift_events
), baskets AS (
  SELECT s.drift_id, s.period, list_sort(list_filter([
      'type=' || coalesce(upper(t.type_name), 'NONE'),
      'amount_bin=' || CASE WHEN f.amount >= 0 AND f.amount < 1000 THEN 'MICRO'
                            WHEN f.amount >= 1000 AND f.amount < 50000 THEN 'LOW'
                            WHEN f.amount >= 50000 AND f.amount < 200000 THEN 'MEDIUM'
                            WHEN f.amount >= 200000 AND f.amount < 1000000 THEN 'HIGH' ELSE 'VERY_HIGH' END,
      'time_period=' || ['LATE_NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][
                           (((f.step_number - 1) % 24 + 24) % 24) // 6 + 1],
      'drain_type=' || CASE WHEN f.orig_balance_delta IS NULL OR isnan(f.orig_balance_delta) THEN 'UNCHANGED'
                            WHEN f.orig_balance_delta < 0 THEN 'DECREASE'
                            WHEN f.orig_balance_delta > 0 THEN 'INCREASE' ELSE 'UNCHANGED' END,
      CASE f.is_fraud_actual WHEN 1 THEN 'isFraud=FRAUD' WHEN 0 THEN 'isFraud=LEGIT' END
    ], lambda x: x IS NOT NULL)) AS items
  FROM sides s JOIN fact_transactions f ON f.step_number >= s.lo AND f.step_number < s.hi
  LEFT JOIN types t ON f.type_key = t.type_key
), numbered AS (
  SELECT row_number() OVER () AS id, drift_id, period, items FROM baskets
), totals AS (
  SELECT drift_id, period, count(*) AS n FROM baskets GROUP BY drift_id, period
), elems AS (
  SELECT id, drift_id, period, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM numbered
), subsets AS (
  SELECT drift_id, period, [a.item] AS items FROM elems a
  UNION ALL
  SELECT a.drift_id, a.period, [a.item, b.item] FROM elems a JOIN elems b ON a.id = b.id AND a.pos < b.pos
  UNION ALL
  SELECT a.drift_id, a.period, [a.item, b.item, c.item] FROM elems a JOIN elems b ON a.id = b.id AND a.pos < b.pos
    JOIN elems c ON b.id = c.id AND b.pos < c.pos
), itemsets AS (
  SELECT s.drift_id, s.period, s.items, len(s.items) AS size, count(*) / max(t.n) AS support
  FROM subsets s JOIN totals t ON s.drift_id = t.drift_id AND s.period = t.period
  GROUP BY s.drift_id, s.period, s.items HAVING count(*) / max(t.n) >= {min_support}
), splits AS (
  SELECT drift_id, period, [items[1]] AS a, [items[2]] AS c, support FROM itemsets WHERE size = 2
  UNION ALL SELECT drift_id, period, [items[2]], [items[1]], support FROM itemsets WHERE size = 2
  UNION ALL SELECT drift_id, period, [items[1]], [items[2], items[3]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT drift_id, period, [items[2]], [items[1], items[3]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT drift_id, period, [items[3]], [items[1], items[2]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT drift_id, period, [items[1], items[2]], [items[3]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT drift_id, period, [items[1], items[3]], [items[2]], support FROM itemsets WHERE size = 3
  UNION ALL SELECT drift_id, period, [items[2], items[3]], [items[1]], support FROM itemsets WHERE size = 3
), rules AS (
  SELECT s.drift_id, s.period, array_to_string(s.a, ',') || ' -> ' || array_to_string(s.c, ',') AS rule_id,
         s.c AS consequents, s.support, s.support / ia.support AS confidence,
         s.support / ia.support / ic.support AS lift
  FROM splits s
  JOIN itemsets ia ON ia.drift_id = s.drift_id AND ia.period = s.period AND ia.items = s.a
  JOIN itemsets ic ON ic.drift_id = s.drift_id AND ic.period = s.period AND ic.items = s.c
  WHERE s.support / ia.support >= {min_confidence}
), fraud AS (
  SELECT * FROM rules WHERE lift >= {min_lift} AND list_contains(consequents, 'isFraud=FRAUD')
), pre AS (SELECT * FROM fraud WHERE period = 'before'), post AS (SELECT * FROM fraud WHERE period = 'after'
), joined AS (
  SELECT coalesce(pre.drift_id, post.drift_id) AS drift_id, coalesce(pre.rule_id, post.rule_id) AS rule_id,
         pre.support AS pre_support, pre.confidence AS pre_confidence, pre.lift AS pre_lift,
         post.support AS post_support, post.confidence AS post_confidence, post.lift AS post_lift
  FROM pre FULL OUTER JOIN post ON pre.drift_id = post.drift_id AND pre.rule_id = post.rule_id
), classified AS (
  SELECT *, CASE WHEN pre_lift IS NULL THEN 'EMERGED' WHEN post_lift IS NULL THEN 'EXTINCT'
                 WHEN abs(post_confidence - pre_confidence) > 0.1 OR abs(post_lift - pre_lift) > 0.5 THEN 'SHIFTED'
            END AS status
  FROM joined
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY drift_id, status ORDER BY
                 CASE status WHEN 'EMERGED' THEN post_lift WHEN 'EXTINCT' THEN pre_lift
                      ELSE abs(post_lift - pre_lift) END DESC, rule_id) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY drift_id, status) AS total_in_status
  FROM classified WHERE status IS NOT NULL
), diff AS (
  SELECT drift_id, status, rank, rule_id, pre_support, pre_confidence, pre_lift, post_support, post_confidence,
         post_lift, total_in_status
  FROM ranked WHERE rank <= 10
)
"""


# Expected-result SQL of the rule changes around every detection.
DRIFT_RULES_SQL = drift_rules_sql() + "SELECT * FROM diff"

# Expected-result SQL of the rule diff around every detection, weak rules included.
RULE_DIFF_SQL = drift_rules_sql(min_lift=1.0) + "SELECT * FROM diff"

# Expected-result SQL of the reported rules per detection with the side they belong to.
TRIGGERED_MINING_SQL = drift_rules_sql() + """
SELECT d.drift_id, d.status, d.rank, d.rule_id,
       CASE WHEN d.status = 'EXTINCT' THEN d.pre_support ELSE d.post_support END AS support,
       CASE WHEN d.status = 'EXTINCT' THEN d.pre_confidence ELSE d.post_confidence END AS confidence,
       CASE WHEN d.status = 'EXTINCT' THEN d.pre_lift ELSE d.post_lift END AS lift,
       coalesce((SELECT max(step_number) FROM fact_transactions) >= e.detected_at_step + 199, false) AS window_complete
FROM diff d JOIN drift_events e ON d.drift_id = e.drift_id
"""
