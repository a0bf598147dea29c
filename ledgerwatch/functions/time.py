"""Time attributes of a simulation step.

A step is one simulated hour; step 1 is Monday at hour 0.  All attributes are
pure functions of the step, so they are plain Column expressions that stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, day 1 being a Monday.
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Periods of the day, starting at hours 0, 6, 12 and 18.
PERIODS_OF_DAY = ["Night", "Morning", "Afternoon", "Evening"]
# Hours in a day, week and 30-day month.
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
HOURS_PER_MONTH = 720
# Largest step a transaction may carry.
MAX_STEP = 100000
# The time dimension always covers at least one 31-day month.
MIN_TIME_ROWS = 744


def _col(step) -> Column:
    return F.col(step) if isinstance(step, str) else step


def _div(step, size: int) -> Column:
    return F.floor((_col(step) - 1) / size).cast("int")


def hour_of_day(step) -> Column:
    return F.pmod(_col(step) - 1, HOURS_PER_DAY).cast("int")


def day_number(step) -> Column:
    return _div(step, HOURS_PER_DAY) + 1


def week_number(step) -> Column:
    return _div(step, HOURS_PER_WEEK) + 1


def month_number(step) -> Column:
    return _div(step, HOURS_PER_MONTH) + 1


def day_of_week(step) -> Column:
    weekday = F.pmod(day_number(step) - 1, 7)
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), weekday + 1)


def period_of_day(step) -> Column:
    return F.element_at(F.array(*[F.lit(p) for p in PERIODS_OF_DAY]),
                        F.floor(hour_of_day(step) / 6).cast("int") + 1)


def is_night(step) -> Column:
    hour = hour_of_day(step)
    return (hour < 6) | (hour >= 22)


def is_weekend(step) -> Column:
    return F.pmod(day_number(step) - 1, 7) >= 5


def time_attributes(step) -> dict[str, Column]:
    """All attributes of the time dimension, keyed by column name."""
    return {
        "hour_of_day": hour_of_day(step),
        "period_of_day": period_of_day(step),
        "day_number": day_number(step),
        "day_of_week": day_of_week(step),
        "week_number": week_number(step),
        "is_night": is_night(step),
        "is_weekend": is_weekend(step),
    }
