"""Closing prices attached to annual facts, by exact ticker and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.company import current_companies


class DuplicatePricesError(ValueError):
    """Raised when a ticker and date have more than one price row."""


def assert_unique_prices(prices: DataFrame) -> None:
    """Fail when any (ticker, price_date) occurs twice; runs one aggregate job."""
    dup = (prices.groupBy("ticker", "price_date").count().where("count > 1")
           .select("ticker", "price_date").limit(5).collect())
    if dup:
        raise DuplicatePricesError(
            "several prices for " + ", ".join(f"{r.ticker} {r.price_date}" for r in dup))


def attach_prices(fct: DataFrame, dim: DataFrame, prices: DataFrame | None,
                  concept: str = "net_income", check_unique: bool = True) -> DataFrame:
    """Each issuer's annual ``concept`` fact with the close on its period end, or NULL.

    The ticker is the issuer's current one; the match is exact on ticker
    (case-sensitive) and date, with no carry-forward from earlier days.
    Without a price table every close is NULL.
    """
    facts = fct.where((F.col("fiscal_period") == "FY") & (F.col("standard_concept") == concept))
    tickers = current_companies(dim).select("cik", "ticker")
    with_ticker = facts.select("cik", "fiscal_year", "period_end").join(tickers, "cik", "left")
    if prices is None:
        return with_ticker.select("cik", "fiscal_year", "ticker", "period_end",
                                  F.lit(None).cast("double").alias("close"))
    if check_unique:
        assert_unique_prices(prices)
    # Cut the price table to the looked-up (ticker, date) pairs first: the
    # pairs are few (issuers x years), so this is a broadcast semi join that
    # streams the prices without shuffling them, and the left join then
    # meets only matching quotes.
    wanted = with_ticker.select("ticker", "period_end").where(
        F.col("ticker").isNotNull() & F.col("period_end").isNotNull()).distinct()
    quotes = prices.select("ticker", F.col("price_date").alias("period_end"), "close").join(
        wanted, ["ticker", "period_end"], "left_semi")
    priced = with_ticker.join(quotes, ["ticker", "period_end"], "left")
    return priced.select("cik", "fiscal_year", "ticker", "period_end", "close")
