"""Guarded arithmetic for ratios and growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; NULL for a NULL operand or a zero denominator."""
    return F.try_divide(numerator, denominator)


def growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous; NULL when either is NULL or previous is 0."""
    return F.try_divide(current - previous, previous)
