"""Small hand-built inputs. Issuers, tickers and values are made up for the tests,
except the four sample facts, which follow the worked example of the mart."""

from __future__ import annotations

import datetime as dt

from ledgerlake.schemas import CONCEPT_MAP

D = dt.date
T0 = dt.datetime(2025, 1, 6, 6, 0, 0)

FACTS_DDL = ("cik bigint, taxonomy string, raw_tag string, unit string, value double, fy int, "
             "fp string, form string, frame string, accn string, start date, end date, "
             "filed date, loaded_at timestamp")
SUBS_DDL = ("cik string, name string, tickers string, exchanges string, sic string, "
            "sic_description string, state_of_incorporation string, fiscal_year_end string, "
            "loaded_at timestamp")

DEFAULT_MAP = [
    ("RevenueFromContractWithCustomerExcludingAssessedTax", "us-gaap", "revenue", 1, "", 1),
    ("RevenueFromContractWithCustomerIncludingAssessedTax", "us-gaap", "revenue", 1, "", 2),
    ("Revenues", "us-gaap", "revenue", 1, "", 3),
    ("SalesRevenueNet", "us-gaap", "revenue", 1, "", 4),
    ("NetIncomeLoss", "us-gaap", "net_income", 1, "", 1),
    ("ProfitLoss", "us-gaap", "net_income", 1, "", 2),
    ("Assets", "us-gaap", "total_assets", 1, "", 1),
    ("StockholdersEquity", "us-gaap", "total_equity", 1, "", 1),
    ("StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest", "us-gaap",
     "total_equity", 1, "", 2),
    ("Liabilities", "us-gaap", "total_liabilities", 1, "", 1),
]


def fact(cik=320193, tag="Revenues", value=1.0, fy=2023, fp="FY", unit="USD", form="10-K",
         frame=None, accn="0000320193-23-000106", start=D(2022, 9, 25), end=D(2023, 9, 30),
         filed=D(2023, 11, 3), taxonomy="us-gaap", loaded_at=T0):
    return (cik, taxonomy, tag, unit, float(value) if value is not None else None, fy, fp, form,
            frame, accn, start, end, filed, loaded_at)


def facts_df(spark, rows):
    return spark.createDataFrame(rows, FACTS_DDL)


def sub(cik="320193", name="Apple Inc.", tickers="AAPL", exchanges="Nasdaq", sic="3571",
        industry="Electronic Computers", state="CA", fye="0928", loaded_at=T0):
    return (cik, name, tickers, exchanges, sic, industry, state, fye, loaded_at)


def subs_df(spark, rows):
    return spark.createDataFrame(rows, SUBS_DDL)


def map_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else DEFAULT_MAP, CONCEPT_MAP)


SAMPLE = [
    fact(tag="Revenues", value=394328000000, fy=2022, accn="0000320193-22-000108",
         start=D(2021, 9, 26), end=D(2022, 9, 24), filed=D(2022, 10, 28), frame="CY2022"),
    fact(tag="Revenues", value=383285000000, frame="CY2023"),
    fact(tag="NetIncomeLoss", value=96995000000, frame="CY2023"),
    fact(tag="Assets", value=352583000000, start=None, frame="CY2023Q3I"),
]
