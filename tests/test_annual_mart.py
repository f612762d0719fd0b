"""The annual mart and what reads it, against company-years put together in Python."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import annual_rows, duck, norm_rows, spark_rows
from ledgerlake.operators import screener as sc
from ledgerlake.plans import jobs

CONCEPTS = ["revenue", "net_income", "total_assets", "total_equity", "total_liabilities"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_mart_and_its_readers(spark, sf):
    base = sf_dir(sf)
    rows = annual_rows(duck(base))
    assert rows

    def same(df, want):
        assert spark_rows(df) == norm_rows([tuple(r) for r in want])

    same(jobs.fundamentals_annual(spark, base), [r.values() for r in rows])
    same(jobs.pivot_annual(spark, base).select("cik", "fiscal_year", *CONCEPTS),
         [[r["cik"], r["fiscal_year"], *(r[c] for c in CONCEPTS)] for r in rows])
    latest = {r["cik"]: r["fiscal_year"] for r in rows}
    same(jobs.latest_fundamentals(spark, base).select("cik", "fiscal_year"), latest.items())
    industries = {r["industry"] for r in rows if r["industry"] is not None}
    same(jobs.list_industries(spark, base).select("industry"), [(i,) for i in industries])
    same(jobs.list_fiscal_years(spark, base).select("fiscal_year"), {(r["fiscal_year"],) for r in rows})
    last = max(r["fiscal_year"] for r in rows)
    margins = sorted((r["net_margin"] for r in rows if r["fiscal_year"] == last and r["net_margin"] is not None),
                     reverse=True)
    got = jobs.top_net_margin(spark, base).orderBy("position").collect()
    assert [r.net_margin for r in got] == pytest.approx(margins[:10])


@pytest.fixture
def bakeries(spark):
    """Invented companies: two tie in revenue, one has no ROE, one lacks the year 2021."""
    rows = [(11, "CRUST", "Bakery", 2020, 5.0, 0.5), (11, "CRUST", "Bakery", 2021, 8.0, None),
            (12, "DOUGH", "Bakery", 2021, 8.0, 0.25), (13, "YEAST", "Bakery", 2021, None, 0.75),
            (14, "GLAZE", "Bakery", 2020, 9.0, 0.1), (15, "KILN", "Pottery", 2021, 2.0, 0.9)]
    mart = spark.createDataFrame(rows, "cik bigint, ticker string, industry string, fiscal_year int, "
                                       "revenue double, roe double")
    mart = mart.withColumn("company_key", F.col("cik").cast("string")).withColumn("name", F.lower("ticker"))
    for column in ["net_income", "total_assets", "total_equity", "total_liabilities", "net_margin", "roa",
                   "debt_to_equity", "revenue_growth_yoy"]:
        mart = mart.withColumn(column, F.lit(None).cast("double"))
    return mart


def test_screen_leaves_out_missing_metrics(bakeries):
    best = sc.screen(bakeries, "roe", industry="Bakery").orderBy("position").collect()
    assert [r.ticker for r in best] == ["YEAST", "CRUST", "DOUGH", "GLAZE"]
    with pytest.raises(ValueError):
        sc.screen(bakeries, "flour")


def test_peers_with_ties_and_without_the_year(bakeries):
    peers = sc.peer_comparison(bakeries, 12, 2021).orderBy("position").collect()
    assert [(r.position, r.cik) for r in peers] == [(1, 11), (2, 12), (3, 13)]
    assert 15 not in {r.cik for r in sc.peer_comparison(bakeries, 11, 2021).collect()}


def test_peers_are_those_of_the_whole_mart(spark):
    base = sf_dir("sf0.01")
    mart = jobs.fundamentals_annual(spark, base).persist()
    counts = mart.groupBy("cik").count().orderBy(F.desc("count"), "cik")
    for cik, asked in [(counts.first().cik, None), (counts.tail(1)[0].cik,) * 2]:
        assert spark_rows(jobs.peer_comparison(spark, base, asked)) == spark_rows(sc.peer_comparison(mart, cik)) != []
    mart.unpersist()
