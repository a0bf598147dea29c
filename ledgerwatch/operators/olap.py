"""OLAP questions over the star: roll-up, drill-down, slice, dice, pivot, reports.

All operators take star rows (``star.star_join``) and return small aggregates.
Each is one hash aggregate with a map-side partial step, so a shuffle moves at
most one row per period (and type) per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions import time as tm
from ledgerwatch.functions.order import ordered
from ledgerwatch.operators.star import STAR_CTE_SQL, TYPE_NAMES, scope_condition

GRANULARITIES = ("HOUR", "DAY", "WEEK", "MONTH")
PERIOD_COLUMNS = {"HOUR": "hour_of_day", "DAY": "day_number", "WEEK": "week_number", "MONTH": "month_number"}


def period_of(granularity: str) -> Column:
    granularity = str(granularity).upper()
    if granularity not in PERIOD_COLUMNS:
        raise ValueError(f"unknown granularity {granularity!r}")
    return F.col(PERIOD_COLUMNS[granularity])


def base_measures(with_avg: bool = False) -> list[Column]:
    measures = [F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount")]
    if with_avg:
        measures.append(F.avg("amount").alias("avg_amount"))
    measures += [F.count_if(F.col("is_fraud_actual") == 1).alias("fraud_count"),
                 F.count("is_fraud_actual").alias("labelled_count")]
    return measures


def rollup(star: DataFrame, granularity: str = "WEEK", types=None, fraud_only: bool = False,
           is_night: bool | None = None, step_start: int | None = None, step_end: int | None = None) -> DataFrame:
    """One row per period with rows: counts, amount sum and mean, confirmed fraud."""
    scoped = star.where(scope_condition(types, fraud_only, is_night, step_start, step_end))
    return (scoped.groupBy(period_of(granularity).alias("period"))
            .agg(*base_measures(with_avg=True))
            .transform(ordered("period")))


def drilldown(star: DataFrame, parent_granularity: str = "WEEK", parent_value: int = 1, types=None,
              fraud_only: bool = False, is_night: bool | None = None, step_start: int | None = None,
              step_end: int | None = None) -> DataFrame:
    """Break one parent period into days (month, week) or hours of day (day)."""
    parent = str(parent_granularity).upper()
    if parent == "HOUR":
        raise ValueError("an hour has no child periods")
    child = F.col("hour_of_day") if parent == "DAY" else F.col("day_number")
    scoped = star.where(scope_condition(types, fraud_only, is_night, step_start, step_end)
                        & (period_of(parent) == F.lit(parent_value)))
    return scoped.groupBy(child.alias("child_period")).agg(*base_measures()).transform(ordered("child_period"))


def slice_type(star: DataFrame, type_name: str = "CASH_OUT", granularity: str = "WEEK", **scope) -> DataFrame:
    """Roll-up of one transaction type."""
    return rollup(star, granularity, types=type_name, **scope)


SLICE_DIMENSIONS = {"type": "type_name", "account_type": "account_type", "risk_tier": "risk_tier"}


def slice_dimension(star_with_account: DataFrame, dimension: str = "account_type", value: str = "CUSTOMER",
                    granularity: str = "WEEK") -> DataFrame:
    """Roll-up of the star rows whose type, origin account type or risk tier equals ``value``."""
    if dimension not in SLICE_DIMENSIONS:
        raise ValueError(f"unknown slice dimension {dimension!r}")
    rows = star_with_account.where(F.col(SLICE_DIMENSIONS[dimension]) == F.lit(value))
    return rows.groupBy(period_of(granularity).alias("period")).agg(*base_measures()).transform(ordered("period"))


def dice(star: DataFrame, types=("TRANSFER", "CASH_OUT"), fraud_only: bool = False, is_night: bool | None = None,
         step_start: int | None = None, step_end: int | None = None, granularity: str = "WEEK") -> DataFrame:
    """Several types side by side per period."""
    types = [types] if isinstance(types, str) else list(types)
    if not types:
        raise ValueError("dice needs at least one type")
    scoped = star.where(scope_condition(types, fraud_only, is_night, step_start, step_end))
    return (scoped.groupBy(period_of(granularity).alias("period"), "type_name")
            .agg(*base_measures()).transform(ordered("period", "type_name")))


PIVOT_ROWS = ("day_of_week", "day_number", "week_number", "month_number", "hour_of_day", "type_name",
              "period_of_day")
PIVOT_COLUMNS = {"type_name": TYPE_NAMES, "period_of_day": tm.PERIODS_OF_DAY, "day_of_week": tm.DAY_NAMES}
PIVOT_MEASURES = ("amount", "tx_count", "fraud_count")


def pivot(star: DataFrame, row_dim: str = "day_of_week", col_dim: str = "type_name", measure: str = "amount",
          types=None, fraud_only: bool = False, is_night: bool | None = None, step_start: int | None = None,
          step_end: int | None = None) -> DataFrame:
    """Cross-tabulate ``measure`` by ``row_dim`` against the fixed values of ``col_dim``.

    The column values are passed to ``pivot`` so Spark skips the job that
    would otherwise discover them.
    """
    if row_dim not in PIVOT_ROWS:
        raise ValueError(f"unknown pivot row dimension {row_dim!r}")
    if col_dim not in PIVOT_COLUMNS:
        raise ValueError(f"unknown pivot column dimension {col_dim!r}")
    if measure not in PIVOT_MEASURES:
        raise ValueError(f"unknown pivot measure {measure!r}")
    values = PIVOT_COLUMNS[col_dim]
    scoped = star.where(scope_condition(types, fraud_only, is_night, step_start, step_end))
    grouped = scoped.groupBy(F.col(row_dim).cast("string").alias("row_label")).pivot(col_dim, values)
    if measure == "amount":
        table = grouped.agg(F.sum("amount"))
    elif measure == "tx_count":
        table = grouped.agg(F.count(F.lit(1))).fillna(0, subset=values)
    else:
        table = grouped.agg(F.sum(F.coalesce(F.col("is_fraud_actual"), F.lit(0))).cast("long"))
    return table.transform(ordered("row_label"))


def report_totals(rollup_rows: DataFrame) -> DataFrame:
    """Period rows plus one grand-total row, with both fraud rates as fractions."""
    periods = rollup_rows.select(
        F.col("period").cast("int").alias("period"), F.lit(False).alias("is_total"), "tx_count", "fraud_count",
        "labelled_count", "total_amount")
    total = rollup_rows.agg(
        F.lit(None).cast("int").alias("period"), F.lit(True).alias("is_total"),
        F.coalesce(F.sum("tx_count"), F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce(F.sum("fraud_count"), F.lit(0)).cast("long").alias("fraud_count"),
        F.coalesce(F.sum("labelled_count"), F.lit(0)).cast("long").alias("labelled_count"),
        F.coalesce(F.sum(F.coalesce(F.col("total_amount"), F.lit(0.0))), F.lit(0.0)).alias("total_amount"))
    rows = periods.unionByName(total)
    return rows.withColumns({
        "fraud_rate": F.try_divide(F.col("fraud_count").cast("double"), F.nullif(F.col("tx_count"), F.lit(0))),
        "labelled_fraud_rate": F.try_divide(F.col("fraud_count").cast("double"),
                                            F.nullif(F.col("labelled_count"), F.lit(0))),
    }).transform(ordered("is_total", "period"))


UNIT_HOURS = {"HOUR": 1, "DAY": 24, "WEEK": 168, "MONTH": 720}


def _map_of(mapping: dict) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def request_checks(requests: DataFrame) -> DataFrame:
    """Each report request with ``reason`` (NULL when the request is valid)."""
    units = F.array(*[F.lit(u) for u in GRANULARITIES])
    reason = (F.when(~F.col("anchor").isin("first", "last"), "bad_anchor")
              .when((F.col("span_count") < 1) | (F.col("span_count") > 30), "bad_span_count")
              .when(~F.array_contains(units, F.col("unit")), "bad_unit")
              .when(F.col("grain").isNotNull() & ~F.array_contains(units, F.col("grain")), "bad_grain")
              .when(F.col("type_filter").isNotNull() & ~F.col("type_filter").isin(TYPE_NAMES), "bad_type"))
    return requests.withColumn("reason", reason)


def rejected_requests(requests: DataFrame) -> DataFrame:
    return request_checks(requests).where(F.col("reason").isNotNull()).select("request_id", "reason")


PERIOD_KEYS = ("step_number", "type_name", "is_night", *PERIOD_COLUMNS.values())


def hourly_measures(star: DataFrame) -> DataFrame:
    """Counts and sums per hour step and type; at most five rows for each hour that the facts cover."""
    return star.groupBy(*PERIOD_KEYS).agg(*base_measures())


def summed_measures() -> list[Column]:
    """``base_measures`` of coarser groups, from those of finer ones."""
    return [F.sum(c).alias(c) for c in ("tx_count", "total_amount", "fraud_count", "labelled_count")]


def period_reports(star: DataFrame, requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Answer structured report requests (first or last N units) as roll-ups.

    Facts are counted per hour and type once.  Requests that ask for the same
    are answered once: valid requests can ask for 17,280 different things only
    (2 anchors, 30 counts, 4 units, 4 grains, 6 types, 3 night settings).  A
    question meets the counts through the days it covers, and requests get
    the answer of their question by its key.
    """
    coverage = facts.agg(F.min("step_number").alias("_first"), F.max("step_number").alias("_last"))
    question = ["anchor", "_span", "_grain", "_type", "_night"]
    valid = request_checks(requests).where(F.col("reason").isNull()).select(
        "request_id", "anchor",
        (F.col("span_count") * F.element_at(_map_of(UNIT_HOURS), F.col("unit"))).alias("_span"),
        F.coalesce("grain", "unit").alias("_grain"), F.coalesce("type_filter", F.lit("any")).alias("_type"),
        F.coalesce(F.col("is_night").cast("string"), F.lit("any")).alias("_night"))
    from_first = F.col("anchor") == "first"
    unclamped = F.when(from_first, F.lit(1)).otherwise(F.col("_last") - F.col("_span") + 1)
    ranges = (valid.select(*question).distinct().crossJoin(F.broadcast(coverage))
              .withColumns({"_start": F.greatest(F.lit(1), unclamped),
                            "_end": F.when(from_first, F.col("_span")).otherwise(F.col("_last"))})
              .withColumn("partial", (F.col("_last") < F.col("_end")) | (F.col("_first") > unclamped)))
    day = F.floor((F.col("step_number") - 1) / 24)
    covered = F.sequence(F.floor((F.col("_start") - 1) / 24), F.floor((F.col("_end") - 1) / 24))
    days = ranges.where(F.col("_start") <= F.col("_end")).withColumn("_day", F.explode(covered))
    period = F.lit(None)
    for grain, column in PERIOD_COLUMNS.items():
        period = F.when(F.col("_grain") == grain, F.col(column)).otherwise(period)
    answers = (hourly_measures(star).withColumn("_day", day).join(days, "_day")
               .where(F.col("step_number").between(F.col("_start"), F.col("_end"))
                      & F.col("_type").isin("any", F.col("type_name"))
                      & F.col("_night").isin("any", F.col("is_night").cast("string")))
               .groupBy(*question, period.alias("period"), "partial").agg(*summed_measures()))
    return valid.join(answers, question).select(
        "request_id", "period", "tx_count", "total_amount", "fraud_count", "labelled_count", "partial")


# The saved report scopes: name, granularity, type (None = all), night flag (None = any).
PRESETS = [
    ("weekly", "WEEK", None, None),
    ("cashout", "DAY", "CASH_OUT", None),
    ("transfer", "WEEK", "TRANSFER", None),
    ("night", "DAY", None, True),
]
PRESET_SCHEMA = T.StructType([
    T.StructField("preset", T.StringType(), False),
    T.StructField("_grain", T.StringType(), False),
    T.StructField("_type", T.StringType(), True),
    T.StructField("_night", T.BooleanType(), True),
])


def preset_reports(spark: SparkSession, star: DataFrame) -> DataFrame:
    """The four saved report scopes, from facts counted per hour and type in one scan."""
    presets = F.broadcast(spark.createDataFrame(PRESETS, PRESET_SCHEMA))
    cond = ((F.col("_type").isNull() | (F.col("type_name") == F.col("_type")))
            & (F.col("_night").isNull() | (F.col("is_night") == F.col("_night"))))
    period = (F.when(F.col("_grain") == "DAY", F.col("day_number")).otherwise(F.col("week_number")))
    return (hourly_measures(star).join(presets, cond, "inner")
            .groupBy("preset", period.alias("period"))
            .agg(*summed_measures())
            .transform(ordered("preset", "period")))


# Expected-result SQL (DuckDB) of the default roll-up: every star row by week.
WEEKLY_ROLLUP_SQL = STAR_CTE_SQL + """
SELECT week_number AS period, count(*) AS tx_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star GROUP BY week_number
"""

# Expected-result SQL: the days of week 1.
WEEK_ONE_DRILLDOWN_SQL = STAR_CTE_SQL + """
SELECT day_number AS child_period, count(*) AS tx_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star WHERE week_number = 1 GROUP BY day_number
"""

# Expected-result SQL: cash-outs by week.
WEEKLY_CASHOUT_SQL = STAR_CTE_SQL + """
SELECT week_number AS period, count(*) AS tx_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star WHERE type_name = 'CASH_OUT' GROUP BY week_number
"""

# Expected-result SQL: transfers and cash-outs side by side per week.
WEEKLY_DICE_SQL = STAR_CTE_SQL + """
SELECT week_number AS period, type_name, count(*) AS tx_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star WHERE type_name IN ('TRANSFER', 'CASH_OUT') GROUP BY week_number, type_name
"""

# Expected-result SQL: summed amount by weekday against the five types.
WEEKDAY_TYPE_PIVOT_SQL = STAR_CTE_SQL + """
SELECT day_of_week AS row_label,
       sum(amount) FILTER (WHERE type_name = 'PAYMENT') AS PAYMENT,
       sum(amount) FILTER (WHERE type_name = 'TRANSFER') AS TRANSFER,
       sum(amount) FILTER (WHERE type_name = 'CASH_OUT') AS CASH_OUT,
       sum(amount) FILTER (WHERE type_name = 'DEBIT') AS DEBIT,
       sum(amount) FILTER (WHERE type_name = 'CASH_IN') AS CASH_IN
FROM star GROUP BY day_of_week
"""

# Expected-result SQL: the weekly roll-up with its total row and both rates.
WEEKLY_TOTALS_SQL = STAR_CTE_SQL + """, periods AS (
  SELECT week_number AS period, count(*) AS tx_count, count(*) FILTER (WHERE is_fraud_actual = 1) AS fraud_count,
         count(is_fraud_actual) AS labelled_count, sum(amount) AS total_amount
  FROM star GROUP BY week_number
), rows AS (
  SELECT period, false AS is_total, tx_count, fraud_count, labelled_count, total_amount FROM periods
  UNION ALL
  SELECT NULL, true, coalesce(sum(tx_count), 0), coalesce(sum(fraud_count), 0), coalesce(sum(labelled_count), 0),
         coalesce(sum(coalesce(total_amount, 0)), 0) FROM periods
)
SELECT period, is_total, CAST(tx_count AS BIGINT) AS tx_count, CAST(fraud_count AS BIGINT) AS fraud_count,
       CAST(labelled_count AS BIGINT) AS labelled_count, total_amount,
       fraud_count / nullif(tx_count, 0) AS fraud_rate, fraud_count / nullif(labelled_count, 0) AS labelled_fraud_rate
FROM rows
"""

# Expected-result SQL: the four saved report scopes.
PRESET_REPORTS_SQL = STAR_CTE_SQL + """
SELECT 'weekly' AS preset, week_number AS period, count(*) AS tx_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star GROUP BY week_number
UNION ALL
SELECT 'cashout', day_number, count(*), sum(amount), count(*) FILTER (WHERE is_fraud_actual = 1),
       count(is_fraud_actual) FROM star WHERE type_name = 'CASH_OUT' GROUP BY day_number
UNION ALL
SELECT 'transfer', week_number, count(*), sum(amount), count(*) FILTER (WHERE is_fraud_actual = 1),
       count(is_fraud_actual) FROM star WHERE type_name = 'TRANSFER' GROUP BY week_number
UNION ALL
SELECT 'night', day_number, count(*), sum(amount), count(*) FILTER (WHERE is_fraud_actual = 1),
       count(is_fraud_actual) FROM star WHERE is_night GROUP BY day_number
"""

# Expected-result SQL: the stored report requests answered as roll-ups with the partial flag.
PERIOD_REPORTS_SQL = STAR_CTE_SQL + """, coverage AS (
  SELECT min(step_number) AS first_step, max(step_number) AS last_step FROM fact_transactions
), valid AS (
  SELECT r.*, r.span_count * CASE r.unit WHEN 'HOUR' THEN 1 WHEN 'DAY' THEN 24 WHEN 'WEEK' THEN 168 ELSE 720 END
           AS span, coalesce(r.grain, r.unit) AS g
  FROM report_requests r
  WHERE r.anchor IN ('first', 'last') AND r.span_count BETWEEN 1 AND 30
    AND r.unit IN ('HOUR', 'DAY', 'WEEK', 'MONTH')
    AND (r.grain IS NULL OR r.grain IN ('HOUR', 'DAY', 'WEEK', 'MONTH'))
    AND (r.type_filter IS NULL OR r.type_filter IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'))
), ranges AS (
  SELECT v.*,
         CASE WHEN anchor = 'first' THEN 1 ELSE greatest(1, c.last_step - span + 1) END AS lo,
         CASE WHEN anchor = 'first' THEN span ELSE c.last_step END AS hi,
         (c.last_step < CASE WHEN anchor = 'first' THEN span ELSE c.last_step END)
           OR (c.first_step > CASE WHEN anchor = 'first' THEN 1 ELSE c.last_step - span + 1 END) AS partial
  FROM valid v, coverage c
)
SELECT r.request_id,
       CASE r.g WHEN 'HOUR' THEN s.hour_of_day WHEN 'DAY' THEN s.day_number WHEN 'WEEK' THEN s.week_number
                ELSE s.month_number END AS period,
       count(*) AS tx_count, sum(s.amount) AS total_amount,
       count(*) FILTER (WHERE s.is_fraud_actual = 1) AS fraud_count, count(s.is_fraud_actual) AS labelled_count,
       r.partial
FROM ranges r JOIN star s ON s.step_number BETWEEN r.lo AND r.hi
  AND (r.type_filter IS NULL OR s.type_name = r.type_filter) AND (r.is_night IS NULL OR s.is_night = r.is_night)
GROUP BY r.request_id, 2, r.partial
"""

# Expected-result SQL: customer-origin facts by week.
CUSTOMER_SLICE_SQL = STAR_CTE_SQL + """
SELECT s.week_number AS period, count(*) AS tx_count, sum(s.amount) AS total_amount,
       count(*) FILTER (WHERE s.is_fraud_actual = 1) AS fraud_count, count(s.is_fraud_actual) AS labelled_count
FROM star s JOIN accounts a ON s.orig_acc_key = a.acc_key
WHERE a.account_type = 'CUSTOMER' GROUP BY s.week_number
"""

# Expected-result SQL: cash-out fraud by week over steps 1-720.
FIRST_MONTH_CASHOUT_SQL = STAR_CTE_SQL + """
SELECT week_number AS period, count(*) AS tx_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (WHERE is_fraud_actual = 1) AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star WHERE type_name = 'CASH_OUT' AND step_number BETWEEN 1 AND 720 GROUP BY week_number
"""

# Expected-result SQL: report requests that cannot be answered, with the first failing rule.
REJECTED_REQUESTS_SQL = """
SELECT * FROM (
SELECT request_id,
       CASE WHEN anchor NOT IN ('first', 'last') THEN 'bad_anchor'
            WHEN span_count < 1 OR span_count > 30 THEN 'bad_span_count'
            WHEN unit IS NULL OR unit NOT IN ('HOUR', 'DAY', 'WEEK', 'MONTH') THEN 'bad_unit'
            WHEN grain IS NOT NULL AND grain NOT IN ('HOUR', 'DAY', 'WEEK', 'MONTH') THEN 'bad_grain'
            WHEN type_filter IS NOT NULL AND type_filter NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
              THEN 'bad_type' END AS reason
FROM report_requests
) WHERE reason IS NOT NULL
"""
