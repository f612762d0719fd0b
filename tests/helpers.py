"""Comparison helpers: Spark results against DuckDB statements or literal rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["company_facts", "submissions", "ticker_map", "concept_map", "universe_requests",
          "daily_prices", "raw_responses", "exchange_rates"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def norm_rows(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return norm_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns, df.columns
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)


def annual_rows(con) -> list[dict]:
    """Every company-year, put together in Python from authoritative values and companies."""
    from ledgerlake.plans import reference_sql as ref

    def table(sql):
        cur = con.execute(sql)
        return [dict(zip([d[0] for d in cur.description], r)) for r in cur.fetchall()]

    def over(a, b):
        return a / b if a is not None and b else None

    companies = {c["cik"]: c for c in table(ref.DIM_COMPANY_SQL)}
    years = {}
    for a in table(ref.AUTHORITATIVE_FACTS_SQL):
        if a["fiscal_period"] == "FY":
            years.setdefault((a["cik"], a["fiscal_year"]), {})[a["standard_concept"]] = a["value"]
    rows, previous = [], None
    for cik, year in sorted(years):
        v, company = years[cik, year], companies.get(cik, {})
        row = {"cik": cik, **{c: company.get(c) for c in ("company_key", "ticker", "name", "industry")},
               "fiscal_year": year, **{c: v.get(c) for c in ("revenue", "net_income", "total_assets",
                                                             "total_equity", "total_liabilities")}}
        base = previous["revenue"] if previous and previous["cik"] == cik else None
        row |= {"net_margin": over(row["net_income"], row["revenue"]),
                "roa": over(row["net_income"], row["total_assets"]),
                "roe": over(row["net_income"], row["total_equity"]),
                "debt_to_equity": over(row["total_liabilities"], row["total_equity"]),
                "revenue_growth_yoy": over(None if row["revenue"] is None or base is None
                                           else row["revenue"] - base, base)}
        rows.append(row)
        previous = row
    return rows
