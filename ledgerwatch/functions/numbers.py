"""Parsing of numbers written as text in uploaded files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional decimal point, optional exponent; no line break after it.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
POSITIVE_INFINITY = float("inf")


def parse_number(text: Column) -> Column:
    """The double value of ``text``, or NULL when it is not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(POSITIVE_INFINITY))


def is_finite_non_negative(value: Column) -> Column:
    return is_finite(value) & (value >= 0)


def round_half_even(value: Column, places: int) -> Column:
    return F.bround(value, places)
