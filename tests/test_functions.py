"""Column functions against plain Python definitions on boundary values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerwatch.functions import time as tm
from ledgerwatch.functions.bins import amount_bin, balance_direction, time_bin
from ledgerwatch.functions.numbers import parse_number
from ledgerwatch.functions.order import ordered

BOUNDARY_STEPS = [1, 6, 7, 22, 23, 24, 25, 120, 121, 144, 145, 168, 169, 720, 721, 744]


def python_time(s):
    hour, day = (s - 1) % 24, (s - 1) // 24 + 1
    return {"hour_of_day": hour, "day_number": day, "week_number": (s - 1) // 168 + 1,
            "day_of_week": tm.DAY_NAMES[(day - 1) % 7], "period_of_day": tm.PERIODS_OF_DAY[hour // 6],
            "is_night": hour < 6 or hour >= 22, "is_weekend": (day - 1) % 7 >= 5}


def test_time_attributes_at_boundaries(spark):
    df = spark.createDataFrame([(s,) for s in BOUNDARY_STEPS], "s int")
    rows = df.select("s", *[c.alias(n) for n, c in tm.time_attributes(F.col("s")).items()]).collect()
    for row in rows:
        assert row.asDict() == {"s": row.s, **python_time(row.s)}
    by_step = {r.s: r for r in rows}
    assert by_step[744].day_number == 31 and by_step[744].hour_of_day == 23
    assert by_step[121].day_of_week == "Sat" and by_step[121].is_weekend


def test_amount_bins_at_edges(spark):
    values = [0.0, 999.99, 1000.0, 49999.99, 50000.0, 199999.99, 200000.0, 999999.99, 1e6, -1.0, float("nan"), None]
    expected = ["MICRO", "MICRO", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "VERY_HIGH", "VERY_HIGH",
                "VERY_HIGH", "VERY_HIGH"]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    assert [r.b for r in df.select(amount_bin(F.col("a")).alias("b")).collect()] == expected


def test_time_bins_and_directions(spark):
    df = spark.createDataFrame([(1, -5.0), (7, 3.0), (13, 0.0), (19, float("nan")), (24, None)], "s int, d double")
    rows = df.select(time_bin(F.col("s")).alias("t"), balance_direction(F.col("d")).alias("b")).collect()
    assert [r.t for r in rows] == ["LATE_NIGHT", "MORNING", "AFTERNOON", "EVENING", "EVENING"]
    assert [r.b for r in rows] == ["DECREASE", "INCREASE", "UNCHANGED", "UNCHANGED", "UNCHANGED"]


def test_number_parsing(spark):
    texts = ["12", "-3", "744.0", "12.5", "1e3", "2.5E-1", "", "nan", "inf", "1,250.00", " 5", "abc", None, "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    expected = [12.0, -3.0, 744.0, 12.5, 1000.0, 0.25, None, None, None, None, None, None, None, 7.0]
    for g, e in zip(got, expected):
        assert (g is None and e is None) or math.isclose(g, e)


def test_number_with_line_break_is_not_a_number(spark):
    from ledgerwatch.functions.numbers import parse_number
    rows = spark.createDataFrame([("5",), ("5\n",), ("0\r",), ("-1.5e2",)], "text string")
    assert [r[0] for r in rows.select(parse_number(rows["text"])).collect()] == [5.0, None, None, -150.0]


def test_ordering_leaves_earlier_steps_their_tasks(spark):
    rows = spark.range(0, 8, 1, 4).withColumn("task", F.spark_partition_id()).transform(ordered(F.desc("id"))).collect()
    assert [row.id for row in rows] == list(range(7, -1, -1))
    assert len({row.task for row in rows}) == 4
