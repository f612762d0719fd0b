"""Hand-computed cases for the mart chain, keys and checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import D, SAMPLE, T0, fact, facts_df, map_df, sub, subs_df
from ledgerlake.operators import bronze as br
from ledgerlake.operators import concepts as cm
from ledgerlake.operators import quality as qu
from ledgerlake.operators import screener as sc
from ledgerlake.operators.company import dim_company
from ledgerlake.operators.marts import fundamentals_annual
from ledgerlake.operators.prices import DuplicatePricesError, attach_prices
from ledgerlake.operators.staging import stage_submissions
from ledgerlake.plans.fundamentals import annual_mart, authoritative_values, fact_table


def _mart(spark, facts, subs=None, cmap=None):
    subs = subs if subs is not None else subs_df(spark, [sub()])
    return {(r.cik, r.fiscal_year): r for r in annual_mart(
        facts_df(spark, facts), subs, map_df(spark, cmap)).collect()}


def test_sample_mart(spark):
    m = _mart(spark, SAMPLE)
    assert set(m) == {(320193, 2022), (320193, 2023)}
    r22, r23 = m[(320193, 2022)], m[(320193, 2023)]
    assert r22.revenue == 394328000000 and r22.net_income is None and r22.net_margin is None
    assert r23.net_margin == pytest.approx(0.253062, abs=1e-6)
    assert r23.roa == pytest.approx(0.275098, abs=1e-6)
    assert r23.revenue_growth_yoy == pytest.approx(-0.028005, abs=1e-6)
    assert r23.roe is None and r23.debt_to_equity is None
    assert r23.ticker == "AAPL" and r23.industry == "Electronic Computers"
    assert r23.company_key == "7783e8fe10ea63e06988c74ca217d5e3"


def test_sample_keys(spark):
    facts = facts_df(spark, SAMPLE)
    ids = {r.raw_tag: r.fact_id for r in br.fact_identity(facts).collect()}
    assert ids["Assets"] == "e047636aeeff16728e5bac94464ca173ebb20c1d"
    fct = fact_table(facts, subs_df(spark, [sub()]), map_df(spark))
    key = fct.where("fiscal_year = 2023 AND standard_concept = 'revenue'").first().financial_key
    assert key == "1e21dc4bf80dc07043a81d9b7cabe7f9"


def test_start_or_end_null_give_different_ids(spark):
    facts = facts_df(spark, [fact(start=None, end=D(2023, 1, 1)),
                             fact(start=D(2023, 1, 1), end=None)])
    assert br.fact_identity(facts).select("fact_id").distinct().count() == 2


def _auth(spark, rows, cmap=None):
    return {(r.cik, r.fiscal_year, r.fiscal_period, r.standard_concept): r for r in
            authoritative_values(facts_df(spark, rows), map_df(spark, cmap)).collect()}


def test_amendment_beats_original(spark):
    a = _auth(spark, [fact(value=100, form="10-K", filed=D(2023, 11, 3)),
                      fact(value=110, form="10-K/A", accn="0000320193-24-000001",
                           filed=D(2024, 2, 1))])
    assert a[(320193, 2023, "FY", "revenue")].value == 110


def test_old_usd_beats_new_eur(spark):
    a = _auth(spark, [fact(value=100, unit="USD", filed=D(2020, 1, 1)),
                      fact(value=90, unit="EUR", accn="0000320193-24-000001",
                           filed=D(2024, 1, 1))])
    assert a[(320193, 2023, "FY", "revenue")].unit == "USD"


def test_same_filing_two_periods_and_synonyms(spark):
    a = _auth(spark, [fact(value=1, end=D(2022, 9, 30)), fact(value=2, end=D(2023, 9, 30)),
                      fact(tag="SalesRevenueNet", value=3, end=D(2023, 9, 30)),
                      fact(tag="RevenueFromContractWithCustomerExcludingAssessedTax", value=4,
                           end=D(2023, 9, 30))])
    assert a[(320193, 2023, "FY", "revenue")].value == 4


def test_null_year_period_dropped_and_null_filed_last(spark):
    a = _auth(spark, [fact(fy=None), fact(fp=None), fact(fy=2021, value=5, filed=None),
                      fact(fy=2021, value=6, filed=D(2010, 1, 1), accn="0000320193-10-1")])
    assert set(a) == {(320193, 2021, "FY", "revenue")}
    assert a[(320193, 2021, "FY", "revenue")].value == 6


def test_other_taxonomy_and_negative_sign(spark):
    cmap = [("Revenues", "us-gaap", "revenue", 1, "", 1),
            ("NetIncomeLoss", "us-gaap", "net_income", -1, "", 1)]
    rows = [fact(value=10), fact(tag="NetIncomeLoss", value=3),
            fact(tag="Revenues", taxonomy="ifrs-full", value=99, accn="x")]
    a = _auth(spark, rows, cmap)
    assert a[(320193, 2023, "FY", "revenue")].value == 10
    assert a[(320193, 2023, "FY", "net_income")].value == -3
    labels = {r.raw_tag: r.standard_concept for r in cm.concept_for_tag(
        facts_df(spark, rows + [fact(tag="Other")]), map_df(spark, cmap)).collect()}
    assert labels == {"Revenues": "revenue", "NetIncomeLoss": "net_income", "Other": None}


def test_denominators(spark):
    rows = [fact(cik=1, tag="Revenues", value=0), fact(cik=1, tag="NetIncomeLoss", value=5),
            fact(cik=1, tag="Assets", value=-10), fact(cik=1, tag="StockholdersEquity", value=0),
            fact(cik=1, tag="Liabilities", value=7)]
    r = _mart(spark, rows, subs_df(spark, [sub(cik="1")]))[(1, 2023)]
    assert r.net_margin is None and r.roe is None and r.debt_to_equity is None
    assert r.roa == pytest.approx(-0.5)


def test_growth_spans_missing_year_and_mixed_units(spark):
    rows = [fact(fy=2020, value=100, accn="a1", end=D(2020, 12, 31)),
            fact(fy=2022, value=150, accn="a2", end=D(2022, 12, 31), unit="EUR"),
            fact(fy=2022, tag="NetIncomeLoss", value=15, accn="a2", end=D(2022, 12, 31))]
    m = _mart(spark, rows)
    assert m[(320193, 2022)].revenue_growth_yoy == pytest.approx(0.5)
    assert m[(320193, 2022)].net_margin == pytest.approx(0.1)


def test_orphan_facts_kept_and_reported(spark):
    facts = facts_df(spark, SAMPLE + [fact(cik=42, value=7)])
    subs, cmap = subs_df(spark, [sub()]), map_df(spark)
    m = {r.cik: r for r in annual_mart(facts, subs, cmap).where("fiscal_year = 2023").collect()}
    assert m[42].company_key is None and m[42].ticker is None and m[42].revenue == 7
    fct = fact_table(facts, subs, cmap)
    dim = dim_company(stage_submissions(subs))
    orphans = qu.check_relationships(fct, dim).collect()
    assert [r.cik for r in orphans] == [42]


def test_closed_dimension_versions_do_not_fan_out(spark):
    dim = dim_company(stage_submissions(subs_df(spark, [sub()])))
    closed = dim.withColumn("is_current", F.lit(False)).withColumn(
        "company_key", F.lit("old")).withColumn("valid_to", F.lit(D(2020, 1, 1)))
    auth = authoritative_values(facts_df(spark, SAMPLE), map_df(spark))
    mart = fundamentals_annual(auth, dim.unionByName(closed))
    assert mart.count() == 2 and mart.where("company_key = 'old'").count() == 0


def test_padded_cik_is_one_issuer(spark):
    subs = subs_df(spark, [sub(cik="0000320193", loaded_at=T0),
                           sub(cik="320193", name="Apple Inc", loaded_at=T0 + dt.timedelta(1))])
    staged = stage_submissions(subs).collect()
    assert len(staged) == 1 and staged[0].cik == 320193 and staged[0].company_name == "Apple Inc"


def test_empty_ticker_list_listed_last(spark):
    subs = subs_df(spark, [sub(cik="1", tickers=None, exchanges=None),
                           sub(cik="2", tickers="", exchanges=""),
                           sub(cik="3", tickers="ZZ,ZZB", exchanges="NYSE,OTC"),
                           sub(cik="4", tickers="AA")])
    dim = dim_company(stage_submissions(subs))
    rows = sc.list_companies(dim).orderBy("position").collect()
    assert [(r.position, r.cik, r.ticker) for r in rows] == [
        (1, 4, "AA"), (2, 3, "ZZ"), (3, 1, None), (4, 2, None)]


def test_checks_fire_and_pass(spark):
    rows = [fact(cik=1, value=1), fact(cik=1, tag="NetIncomeLoss", value=10),
            fact(cik=2, value=1), fact(cik=2, tag="NetIncomeLoss", value=10.01)]
    mart = annual_mart(facts_df(spark, rows), subs_df(spark, [sub(cik="1"), sub(cik="2")]),
                       map_df(spark))
    assert [r.cik for r in qu.check_range(mart).collect()] == [2]
    fresh = qu.check_freshness(mart, D(2025, 6, 1)).first()
    assert (fresh.latest_fiscal_year, fresh.min_year, fresh.passed) == (2023, 2023, True)
    stale = qu.check_freshness(mart.limit(0), D(2025, 6, 1)).first()
    assert (stale.latest_fiscal_year, stale.passed) == (0, False)


def test_concept_map_rules(spark):
    assert cm.check_concept_map(map_df(spark)).count() == 0
    bad = map_df(spark, [("Revenues", "us-gaap", "revenue", 1, "", 3),
                         ("Revenues", "us-gaap", "revenue", 1, "", 3),
                         ("Assets", "us-gaap", "assets", 2, "", 1)])
    got = {(r.rule, r.raw_tag) for r in cm.check_concept_map(bad).collect()}
    assert ("repeated", "Revenues") in got and ("concept", "Assets") in got
    assert ("sign", "Assets") in got and ("expected", "NetIncomeLoss") in got
    assert ("expected", "Revenues") not in got
    empty = {r.rule for r in cm.check_concept_map(map_df(spark, [])).collect()}
    assert "empty" in empty


def test_quality_report_lines(spark):
    facts = facts_df(spark, SAMPLE + [fact(cik=42, value=7)])
    subs, cmap = subs_df(spark, [sub()]), map_df(spark)
    tickers = spark.createDataFrame([("0", 320193, "AAPL", "Apple"), ("1", 5, "aapl", "Other")],
                                    "entry_key string, cik_str bigint, ticker string, title string")
    from ledgerlake.operators.staging import stage_facts, stage_ticker_map
    dim = dim_company(stage_submissions(subs))
    auth = authoritative_values(facts, cmap)
    from ledgerlake.operators.marts import fct_financials
    q = qu.QualityInputs(stage_facts(br.scan_bronze(facts)), stage_submissions(subs),
                         stage_ticker_map(tickers), dim, fct_financials(auth, dim),
                         fundamentals_annual(auth, dim), cmap, facts)
    report = {(r.check_name, r.table_name): r for r in qu.quality_report(q, D(2024, 1, 1)).collect()}
    assert len(report) == 29
    assert report[("relationships", "fct_financials")].failures == 1
    assert report[("unique", "stage_ticker_map.ticker")].failures == 1
    assert report[("freshness", "fundamentals_annual")].passed
    assert report[("not_null", "dim_company.company_key")].passed
    assert report[("range", "fundamentals_annual")].severity == "warn"


def test_prices_exact_date_and_duplicates(spark):
    facts = facts_df(spark, SAMPLE)
    subs, cmap = subs_df(spark, [sub()]), map_df(spark)
    fct = fact_table(facts, subs, cmap)
    dim = dim_company(stage_submissions(subs))
    prices = spark.createDataFrame([("AAPL", D(2023, 9, 29), 171.2, "USD"),
                                    ("aapl", D(2023, 9, 30), 1.0, "USD")],
                                   "ticker string, price_date date, close double, currency string")
    rows = attach_prices(fct, dim, prices).collect()
    assert [(r.fiscal_year, r.ticker, r.close) for r in rows] == [(2023, "AAPL", None)]
    dup = prices.unionByName(prices)
    with pytest.raises(DuplicatePricesError):
        attach_prices(fct, dim, dup)


def test_current_null_counts_match_full_dedup(spark):
    later = T0 + dt.timedelta(days=7)
    rows = [fact(value=None), fact(value=3, loaded_at=later),          # NULL only in old version
            fact(tag="Assets", value=1), fact(tag="Assets", value=None, loaded_at=later),
            fact(taxonomy=None, tag="X"), fact(taxonomy=None, tag="X", loaded_at=later),
            fact(cik=None, tag="Y", value=None)]
    facts = facts_df(spark, rows)
    cols = ["cik", "raw_tag", "value", "taxonomy"]
    got = {r.column_name: r.failures for r in br.current_null_counts(facts, cols).collect()}
    cur = br.scan_bronze(facts)
    want = {c: cur.where(F.col(c).isNull()).count() for c in cols}
    assert got == want == {"cik": 1, "raw_tag": 0, "value": 2, "taxonomy": 1}


def test_list_companies_positions_across_buckets(spark):
    rows = [sub(cik=str(c), tickers=t) for c, t in
            [(5, None), (250000, None), (3, "AB"), (4, "AB"), (1, "ZZ"), (2, "A"), (99, None),
             (7, ""), (8, "ABC")]]
    dim = dim_company(stage_submissions(subs_df(spark, rows)))
    got = [(r.position, r.cik) for r in sc.list_companies(dim).orderBy("position").collect()]
    assert got == [(1, 2), (2, 3), (3, 4), (4, 8), (5, 1), (6, 5), (7, 7), (8, 99), (9, 250000)]


def test_positions_of_tickers_that_begin_alike(spark):
    from ledgerlake.functions.ordering import with_range_position
    from pyspark.sql import functions as F
    rows = spark.range(500).select((499 - F.col("id")).alias("cik"), F.format_string("AA%03d", F.col("id")).alias("ticker"))
    ranked = with_range_position(rows, F.struct("ticker", "cik"))
    assert [r.cik for r in ranked.orderBy("position").collect()] == list(range(499, -1, -1))
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 501))
    assert with_range_position(rows.where("false"), F.struct("ticker", "cik")).count() == 0


def test_incomplete_rows_are_reported(spark):
    from ledgerlake.sinks.bronze import conform_tickers, report_rejects
    rows = spark.createDataFrame([(1, "A", "a"), (None, "B", "b"), (3, None, "c")], "cik bigint, ticker string, title string")
    kept, rejects = conform_tickers(rows)
    assert kept.count() == 1
    with pytest.warns(UserWarning, match="2 rows"):
        assert report_rejects(rejects, "tickers") == 2


def test_checks_find_offending_rows(spark):
    mart = spark.createDataFrame([(1, 2020), (1, 2020), (2, 2020)], "cik bigint, fiscal_year int")
    assert [(r.cik, r.fiscal_year) for r in qu.check_grain(mart).collect()] == [(1, 2020)]
    facts = facts_df(spark, [fact(cik=5), fact(cik=6)])
    missing = br.issuers_without_metadata(facts, subs_df(spark, [sub(cik="5")])).collect()
    assert [(r.cik, r.fact_rows) for r in missing] == [(6, 1)]
