"""The company dimension and the join that attaches it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import company_key

# Start of validity of the single open-ended version each issuer has.
VALID_FROM = dt.date(1900, 1, 1)


def dim_company(staged_submissions: DataFrame, *also: str) -> DataFrame:
    """One open-ended current version per issuer, keyed by MD5 of cik and valid_from.

    ``also`` names columns of the staged rows to keep at the end.
    """
    valid_from = F.lit(VALID_FROM)
    return staged_submissions.select(
        company_key(F.col("cik"), valid_from).alias("company_key"),
        "cik",
        F.col("primary_ticker").alias("ticker"),
        F.col("company_name").alias("name"),
        "sic",
        F.col("sic_description").alias("industry"),
        "fiscal_year_end",
        F.col("state_of_incorporation").alias("state"),
        valid_from.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), *also)


def current_companies(dim: DataFrame) -> DataFrame:
    """The current version of each issuer: filter first, so closed versions never fan out."""
    return dim.where(F.col("is_current"))


def attach_company(rows: DataFrame, dim: DataFrame,
                   columns: tuple[str, ...] = ("company_key", "ticker", "name", "industry")
                   ) -> DataFrame:
    """Left join ``rows`` on ``cik`` to the current dimension; orphans keep NULLs.

    The dimension has one row per issuer; the planner broadcasts it when its
    measured size is small and otherwise shuffles both sides on ``cik``.
    """
    current = current_companies(dim).select("cik", *columns)
    return rows.join(current, "cik", "left")
