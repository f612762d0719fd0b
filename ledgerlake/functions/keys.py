"""Surrogate keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import FACT_IDENTITY


def _text(col: Column) -> Column:
    """Value as key text: dates in ISO form, numbers in decimal, NULL as ''."""
    return F.coalesce(col.cast("string"), F.lit(""))


def fact_id(prefix: str = "") -> Column:
    """Lower-case hex SHA-1 of the nine identity fields joined with '|'.

    NULL fields and a zero cik become empty slots, so two facts that differ
    only in which of ``start`` and ``end`` is NULL get different ids.
    """
    parts = []
    for name in FACT_IDENTITY:
        col = F.col(prefix + name)
        if name == "cik":
            col = F.when(col != 0, col)
        parts.append(_text(col))
    return F.sha1(F.concat_ws("|", *parts))


def hyphen_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined with '-'."""
    return F.md5(F.concat_ws("-", *[c.cast("string") for c in cols]))


def company_key(cik: Column, valid_from: Column) -> Column:
    return hyphen_key(cik, valid_from)


def financial_key(cik: Column, fiscal_year: Column, fiscal_period: Column,
                  standard_concept: Column) -> Column:
    return hyphen_key(cik, fiscal_year, fiscal_period, standard_concept)
