"""The long fact table and the wide annual fundamentals mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.keys import financial_key
from ledgerlake.functions.ratios import growth, ratio
from ledgerlake.operators.company import attach_company
from ledgerlake.schemas import CONCEPTS

FCT_COLUMNS = ["financial_key", "cik", "company_key", "fiscal_year", "fiscal_period",
               "standard_concept", "unit", "value", "form", "period_start", "period_end",
               "filed_date"]

MART_COLUMNS = ["cik", "company_key", "ticker", "name", "industry", "fiscal_year",
                *CONCEPTS, "net_margin", "roa", "roe", "debt_to_equity", "revenue_growth_yoy"]


def fct_financials(authoritative: DataFrame, dim: DataFrame) -> DataFrame:
    """Authoritative values with their company key and ``financial_key``."""
    keyed = authoritative.withColumn(
        "financial_key", financial_key(F.col("cik"), F.col("fiscal_year"),
                                       F.col("fiscal_period"), F.col("standard_concept")))
    return attach_company(keyed, dim, ("company_key",)).select(*FCT_COLUMNS)


def pivot_annual(facts: DataFrame) -> DataFrame:
    """One row per issuer and fiscal year of ``FY`` values, one column per concept.

    Written as conditional aggregates (a single partial plus final aggregate)
    rather than ``pivot()``. Units are not converted.
    """
    annual = facts.where(F.col("fiscal_period") == "FY")
    aggs = [F.max(F.when(F.col("standard_concept") == c, F.col("value"))).alias(c)
            for c in CONCEPTS]
    return annual.groupBy("cik", "fiscal_year").agg(*aggs)


def with_revenue_growth(pivoted: DataFrame) -> DataFrame:
    """Add ``prev_revenue`` (the issuer's preceding row, years may skip) and growth."""
    w = Window.partitionBy("cik").orderBy("fiscal_year")
    return (pivoted.withColumn("prev_revenue", F.lag("revenue").over(w))
            .withColumn("revenue_growth_yoy", growth(F.col("revenue"), F.col("prev_revenue"))))


def revenue_growth(pivoted: DataFrame) -> DataFrame:
    return with_revenue_growth(pivoted).select("cik", "fiscal_year", "revenue", "prev_revenue",
                                               "revenue_growth_yoy")


def ratio_columns() -> list:
    return [ratio(F.col("net_income"), F.col("revenue")).alias("net_margin"),
            ratio(F.col("net_income"), F.col("total_assets")).alias("roa"),
            ratio(F.col("net_income"), F.col("total_equity")).alias("roe"),
            ratio(F.col("total_liabilities"), F.col("total_equity")).alias("debt_to_equity")]


def fundamental_ratios(pivoted: DataFrame) -> DataFrame:
    """Same-year net margin, return on assets and equity, and debt to equity."""
    return pivoted.select("cik", "fiscal_year", *ratio_columns())


def fundamentals_annual(authoritative: DataFrame, dim: DataFrame) -> DataFrame:
    """The wide company-year mart from authoritative values and the dimension.

    After resolution the data is at most issuers x years x periods x five
    concepts, so one hash exchange on ``cik`` serves the pivot, the growth
    window and the dimension join.
    """
    by_issuer = authoritative.where(F.col("fiscal_period") == "FY").repartition("cik")
    pivoted = pivot_annual(by_issuer)
    grown = with_revenue_growth(pivoted)
    mart = grown.select("*", *ratio_columns())
    return attach_company(mart, dim).select(*MART_COLUMNS)


def latest_fundamentals(mart: DataFrame) -> DataFrame:
    """Each issuer's most recent company-year of the mart."""
    w = Window.partitionBy("cik").orderBy(F.col("fiscal_year").desc())
    dated = mart.where(F.col("fiscal_year").isNotNull())
    return dated.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def mixed_unit_ratios(fct: DataFrame) -> DataFrame:
    """Company-years whose annual concepts come in more than one unit."""
    annual = fct.where((F.col("fiscal_period") == "FY") & F.col("unit").isNotNull())
    units = annual.groupBy("cik", "fiscal_year").agg(
        F.array_sort(F.collect_set("unit")).alias("units"))
    return units.where(F.size("units") > 1)
