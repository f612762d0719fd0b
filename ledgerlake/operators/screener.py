"""Screener queries over the annual mart: top-k, time series, peers and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ordering import with_position, with_range_position
from ledgerlake.operators.company import current_companies
from ledgerlake.schemas import METRICS


def validate_metric(metric: str) -> str:
    """Return ``metric`` if it is one of the ten mart metrics, else raise ValueError."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric: {metric!r}; expected one of {', '.join(METRICS)}")
    return metric


def screen(mart: DataFrame, metric: str = "revenue", industry: str | None = None,
           fiscal_year: int | None = None, limit: int = 50,
           ascending: bool = False) -> DataFrame:
    """Top company-years by ``metric``, optionally within an industry and a year.

    Ties go to the smaller cik, then the earlier year. Planned as a per-task
    top-k merged in one task (``TakeOrderedAndProject``).
    """
    validate_metric(metric)
    rows = mart.where(F.col(metric).isNotNull())
    if industry is not None:
        rows = rows.where(F.col("industry") == industry)
    if fiscal_year is not None:
        rows = rows.where(F.col("fiscal_year") == fiscal_year)
    key = F.col(metric).asc() if ascending else F.col(metric).desc()
    order = [key, F.col("cik").asc(), F.col("fiscal_year").asc()]
    top = rows.orderBy(*order).limit(limit)
    ranked = with_position(top, order)
    return ranked.select(
        "position", "ticker", "name", "industry", "fiscal_year", "revenue", "net_income",
        "net_margin", "roe", "debt_to_equity", "revenue_growth_yoy",
        F.col(metric).alias("rank_metric"))


def top_net_margin(mart: DataFrame, fiscal_year: int | None, n: int = 10) -> DataFrame:
    """The ``n`` highest net margins of one fiscal year, ties by smaller cik.

    ``fiscal_year`` None takes ``mart`` as already cut to one year.
    """
    rows = mart.where(F.col("net_margin").isNotNull())
    if fiscal_year is not None:
        rows = rows.where(F.col("fiscal_year") == fiscal_year)
    order = [F.col("net_margin").desc(), F.col("cik").asc()]
    top = with_position(rows.orderBy(*order).limit(n), order)
    return top.select("position", "cik", "ticker", "name", "industry", "net_margin", "revenue",
                      "net_income")


def metric_timeseries(mart: DataFrame, cik: int, metric: str = "revenue") -> DataFrame:
    """One issuer's metric by fiscal year, NULL values kept."""
    validate_metric(metric)
    return (mart.where(F.col("cik") == cik)
            .select("fiscal_year", F.col(metric).alias("value"))
            .orderBy("fiscal_year"))


def peer_comparison(mart: DataFrame, cik: int | None = None, fiscal_year: int | None = None,
                    target: DataFrame | None = None) -> DataFrame:
    """Issuers in the target's industry for one year, revenue descending, NULLs last.

    The year is ``fiscal_year`` or the target's own latest year. The target
    is issuer ``cik`` (or the mart rows in ``target``); it reduces to one
    row, which is broadcast back to the mart.
    """
    rows = target if target is not None else mart.where(F.col("cik") == cik)
    target = rows.groupBy().agg(
        F.max("industry").alias("_industry"), F.max("fiscal_year").alias("_latest"))
    year = F.lit(fiscal_year) if fiscal_year is not None else F.col("_latest")
    target = target.select("_industry", year.cast("int").alias("_year"))
    peers = mart.join(F.broadcast(target),
                      (mart["industry"] == target["_industry"])
                      & (mart["fiscal_year"] == target["_year"]), "inner")
    key = F.struct(F.col("revenue").isNull().alias("missing"), (-F.col("revenue")).alias("revenue"), "cik")
    return with_range_position(peers, key).select(
        "position", "cik", "ticker", "name", "fiscal_year", "revenue", "net_margin", "roe",
        "debt_to_equity")


def list_companies(dim: DataFrame) -> DataFrame:
    """Current companies by ticker (byte order, NULL last), then cik.

    Positions are computed in ranges of the order, so no task holds every issuer.
    """
    rows = current_companies(dim).select("cik", "ticker", "name")
    key = F.struct(F.col("ticker").isNull().alias("missing"), "ticker", "cik")
    return with_range_position(rows, key).select("position", "cik", "ticker", "name")


def list_industries(mart: DataFrame) -> DataFrame:
    """Distinct non-NULL industries of the mart, ascending."""
    rows = mart.where(F.col("industry").isNotNull()).select("industry").distinct()
    return with_position(rows, [F.col("industry").asc()]).select("position", "industry")


def list_fiscal_years(mart: DataFrame) -> DataFrame:
    """Distinct non-NULL fiscal years of the mart, newest first."""
    rows = mart.where(F.col("fiscal_year").isNotNull()).select("fiscal_year").distinct()
    return with_position(rows, [F.col("fiscal_year").desc()]).select("position", "fiscal_year")
