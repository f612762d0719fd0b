"""Analyses against their reference SQL, and hand-made cases. Issuers, prices and
documents are made up for the tests, the broken ones deliberately."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from fixtures import D, T0, fact, facts_df, map_df, sub, subs_df
from helpers import assert_same, duck
from ledgerlake.operators.changes import fact_changes
from ledgerlake.operators.history import company_history, company_versions, with_version_key
from ledgerlake.operators.mapping_evidence import tag_mapping_evidence
from ledgerlake.operators.peers import peer_percentiles
from ledgerlake.operators.quarters import trailing_twelve_months
from ledgerlake.operators.resolution import restatement_history
from ledgerlake.operators.valuation import valuation_history
from ledgerlake.operators.concepts import normalize_concepts
from ledgerlake.plans import analyses, analysis_sql as sql
from ledgerlake.plans.fundamentals import company_dimension
from ledgerlake.sources.defects import body_defects
from ledgerlake.sources.document_sql import UNFETCHED_FILINGS_SQL

STATED = {
    "valuation_history": sql.VALUATION_HISTORY_SQL,
    "company_history": sql.COMPANY_HISTORY_SQL,
    "trailing_twelve_months": sql.TRAILING_TWELVE_MONTHS_SQL,
    "restatement_history": sql.RESTATEMENT_HISTORY_SQL,
    "peer_percentiles": sql.PEER_PERCENTILES_SQL,
    "tag_mapping_evidence": sql.TAG_MAPPING_EVIDENCE_SQL,
    "unfetched_filings": UNFETCHED_FILINGS_SQL,
    "industry_totals": sql.INDUSTRY_TOTALS_SQL,
    "load_anomalies": sql.LOAD_ANOMALIES_SQL,
    "fact_changes": sql.FACT_CHANGES_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_analysis_equals_sql(spark, name, tables):
    base = sf_dir(tables)
    con = duck(base)
    columns = [c[0] for c in con.execute(STATED[name]).description]
    assert_same(getattr(analyses, name)(spark, base), con, STATED[name], columns)


PRICE_DDL = "ticker string, price_date date, close double, currency string"


def _valued(spark, facts, days, currency="USD"):
    prices = spark.createDataFrame([("AAPL", d, 10.0, currency) for d in days], PRICE_DDL)
    rows = valuation_history(prices, company_dimension(subs_df(spark, [sub()])),
                             facts_df(spark, facts), map_df(spark)).collect()
    return {r.price_date: r for r in rows}


def _shares(value, filed, end):
    return fact(tag="EntityCommonStockSharesOutstanding", taxonomy="dei", unit="shares", value=value,
                filed=filed, end=end, start=None, accn=f"s-{filed}")


def test_valuation_never_looks_ahead(spark):
    past = [fact(tag="NetIncomeLoss", value=50, fy=2022, filed=D(2023, 2, 1), accn="a"),
            _shares(5, D(2023, 2, 1), D(2023, 1, 1))]
    later = [fact(tag="NetIncomeLoss", value=25, fy=2022, filed=D(2023, 6, 1), accn="b"),
             fact(tag="NetIncomeLoss", value=100, fy=2023, filed=D(2024, 2, 1), accn="c"),
             _shares(20, D(2024, 2, 1), D(2024, 1, 1))]
    days = [D(2023, 1, 31), D(2023, 2, 1), D(2023, 5, 31), D(2023, 6, 1), D(2024, 3, 1)]
    got = _valued(spark, past + later, days)
    assert [(got[d].fiscal_year, got[d].market_cap, got[d].price_to_earnings) for d in days] == [
        (None, None, None), (2022, 50.0, 1.0), (2022, 50.0, 1.0), (2022, 50.0, 2.0), (2023, 200.0, 2.0)]
    before = _valued(spark, past, days[:3])
    assert all(before[d] == got[d] for d in days[:3])


def test_valuation_follows_a_fact_to_another_year(spark):
    moved = [fact(tag="NetIncomeLoss", value=50, fy=2023, filed=D(2023, 2, 1), accn="a"),
             fact(tag="NetIncomeLoss", value=40, fy=2022, filed=D(2023, 6, 1), accn="a",
                  loaded_at=T0 + dt.timedelta(days=1)),
             fact(tag="Revenues", value=10, fy=2021, filed=D(2022, 2, 1), accn="b"),
             _shares(4, D(2022, 1, 1), D(2022, 1, 1))]
    got = _valued(spark, moved, [D(2023, 3, 1), D(2023, 7, 1)])
    assert [(r.fiscal_year, r.price_to_earnings) for r in got.values()] == [(2023, 0.8), (2022, 1.0)]
    gone = moved[:1] + [fact(tag="NetIncomeLoss", value=40, fy=None, filed=D(2023, 6, 1), accn="a",
                             loaded_at=T0 + dt.timedelta(days=1))]
    assert [r.fiscal_year for r in _valued(spark, gone, [D(2023, 3, 1), D(2023, 7, 1)]).values()] == [2023, None]


def test_valuation_in_another_currency(spark):
    facts = [fact(tag="NetIncomeLoss", value=50, filed=D(2023, 2, 1)), _shares(5, D(2023, 2, 1), D(2023, 1, 1))]
    row = _valued(spark, facts, [D(2023, 3, 1)], currency="EUR")[D(2023, 3, 1)]
    assert (row.fiscal_year, row.market_cap, row.price_to_earnings) == (2023, 50.0, None)


def test_company_versions(spark):
    def on(day, name, hour=6):
        return sub(name=name, loaded_at=dt.datetime(2025, 1, day, hour))
    subs = subs_df(spark, [on(6, "Old"), on(13, "Old"), on(20, "Mid", 5), on(20, "New", 7), on(27, "Old"),
                           on(27, "Old")])
    versions = company_versions(subs)
    got = [(r.name, str(r.valid_from), str(r.valid_to), r.is_current)
           for r in versions.orderBy("valid_from").collect()]
    assert got == [("Old", "1900-01-01", "2025-01-20", False), ("New", "2025-01-20", "2025-01-27", False),
                   ("Old", "2025-01-27", "None", True)]
    filed = [D(2024, 1, 1), D(2025, 1, 19), D(2025, 1, 20), None, D(2030, 1, 1)]
    facts = spark.createDataFrame([(320193, "", d) for d in filed] + [(7, "", None)],
                                  "cik bigint, company_key string, filed_date date")
    keyed = with_version_key(facts, versions)
    assert keyed.count() == 6 and keyed.where("company_key IS NULL").count() == 1
    counts = company_history(versions, keyed).orderBy("valid_from").collect()
    assert [r.facts for r in counts] == [2, 1, 2]


def _quarter(number, value, year=2023, **kw):
    starts = [D(year, 1, 1), D(year, 4, 1), D(year, 7, 1), D(year, 10, 1), D(year + 1, 1, 1)]
    return fact(value=value, start=starts[number - 1], end=starts[number] - dt.timedelta(days=1),
                accn=f"{year}-{number}", **kw)


def test_last_quarter_is_derived(spark):
    year = fact(value=100, start=D(2023, 1, 1), end=D(2023, 12, 31), accn="year")
    rows = [_quarter(1, 10), _quarter(2, 20), _quarter(3, 30), year, _quarter(1, 15, 2024)]

    def run(facts):
        found = trailing_twelve_months(normalize_concepts(facts_df(spark, facts), map_df(spark)))
        return {r.period_end: (r.value, r.derived, r.ttm) for r in found.collect()}

    got = run(rows)
    assert got[D(2023, 12, 31)] == (40.0, True, 100.0) and got[D(2024, 3, 31)] == (15.0, False, 105.0)
    assert got[D(2023, 9, 30)] == (30.0, False, None)
    assert run(rows + [_quarter(4, 45)])[D(2023, 12, 31)] == (45.0, False, 105.0)
    gap = run([r for r in rows if r[10] != D(2023, 4, 1)])
    assert D(2023, 12, 31) not in gap and gap[D(2024, 3, 31)][2] is None


def test_restatement_versions(spark):
    rows = [fact(value=5, filed=D(2023, 1, 1), accn="a"), fact(value=5, filed=D(2023, 2, 1), accn="b"),
            fact(value=7, filed=D(2023, 3, 1), accn="c"), fact(value=6, filed=None, accn="z"),
            fact(value=9, filed=D(2023, 3, 1), accn="c", tag="SalesRevenueNet"),
            fact(value=1, filed=D(2022, 3, 1), accn="d", end=D(2020, 1, 1))]
    got = restatement_history(normalize_concepts(facts_df(spark, rows), map_df(spark)))
    assert [(r.version, r.accession_number, r.value, r.change) for r in got.orderBy("version").collect()] == [
        (1, "z", 6.0, None), (2, "a", 5.0, -1.0), (3, "b", 5.0, 0.0), (4, "c", 7.0, 2.0)]


def test_percentiles_of_one_large_group(spark):
    """A single peer group is ranked in ranges; ties share a percentile."""
    mart = spark.range(2000).select(
        F.col("id").alias("cik"), F.lit(2023).alias("fiscal_year"), F.lit("Steel").alias("industry"),
        (F.col("id") % 500).cast("double").alias("net_margin"),
        F.when(F.col("id") == 3, 1.0).alias("roe"))
    rows = {r.cik: r for r in peer_percentiles(mart).collect()}
    assert len(rows) == 2000 and {r.net_margin_peers for r in rows.values()} == {2000}
    assert all(r.net_margin_percentile == (c % 500) * 4 / 1999 for c, r in rows.items())
    assert rows[3].roe_percentile == 0.0 and rows[4].roe_percentile is None and rows[4].roe_peers == 1


def test_mapping_evidence_counts(spark):
    def pair(accn, tag_value, concept_value, cik=1):
        found = [fact(cik=cik, tag="Turnover", value=tag_value, accn=accn)]
        return found + ([fact(cik=cik, value=concept_value, accn=accn)] if concept_value is not None else [])
    facts = pair("a", 5, 5) + pair("b", 5, 6) + pair("c", 5, None) + pair("d", 7, 7, 2) + pair("e", 3, 0)
    got = tag_mapping_evidence(facts_df(spark, facts + facts), map_df(spark)).collect()
    assert [tuple(r) for r in got] == [("us-gaap", "Turnover", "revenue", 3, 2, 2, 1)]


ENTRY = {"val": 1, "accn": "x", "start": "2023-01-01", "end": "2023-12-31", "filed": "2024-01-05"}


def _facts_body(*entries):
    return json.dumps({"cik": 1, "entityName": "Made Up Co", "facts": {"us-gaap": {"Assets": {
        "units": {"USD": list(entries)}}}}})


@pytest.mark.parametrize("endpoint, body, defects", [
    ("companyfacts", _facts_body(ENTRY, ENTRY | {"val": "12.5", "extra": []}), []),
    ("companyfacts", _facts_body(ENTRY, ENTRY | {"val": None, "filed": "2023-02-30"}),
     [("facts.us-gaap.Assets.units.USD.1.val", "missing"), ("facts.us-gaap.Assets.units.USD.1.filed", "date")]),
    ("companyfacts", _facts_body(ENTRY | {"accn": 5}, None),
     [("facts.us-gaap.Assets.units.USD.0.accn", "type"), ("facts.us-gaap.Assets.units.USD.1", "missing")]),
    ("companyfacts", '{"cik": 1, "facts": {"dei": []}}', [("entityName", "missing"), ("facts.dei", "type")]),
    ("companyfacts", _facts_body(ENTRY)[:-3], [("", "json")]),
    ("companyconcept", '{"cik": 1, "taxonomy": "t", "tag": 4, "entityName": "E"}',
     [("tag", "type"), ("units", "missing")]),
    ("frames", '{"taxonomy": "t", "tag": "x", "ccp": "c", "uom": "u", "data": [{"accn": "a", "cik": true, "val": 1}]}',
     [("data.0.cik", "type"), ("data.0.entityName", "missing")]),
    ("submissions", '{"cik": "1", "name": "N", "filings": {"recent": {"filingDate": [null, "2023-1-1"]}}}',
     [("filings.recent.filingDate.1", "date")]),
    ("submissions", '{"cik": "1", "name": "N", "filings": null}', []),
    ("company_tickers", '{"7": {"cik_str": 1, "ticker": "A", "title": ["T"]}}', [("7.title", "type")]),
    ("company_tickers", "[]", [("", "type")]),
])
def test_defects_and_verdicts_agree(spark, endpoint, body, defects):
    from ledgerlake.sources.documents import validate_documents
    assert body_defects(endpoint, body) == defects
    row = spark.createDataFrame([(1, endpoint, 200, body)],
                                "response_id bigint, endpoint string, status int, body string")
    quoted = '"12.5"' in body
    assert validate_documents(row).first().valid == (not defects and not quoted)


def test_defects_explain_the_rejected(spark, scratch):
    from ledgerlake.sources.documents import rejected_documents
    from ledgerlake.sources.tables import read_table
    base = sf_dir("sf0.1")
    out = os.path.join(scratch, "rejected")
    found = {r.response_id for r in analyses.document_defects(spark, base, out).collect()}
    rejected = {r.response_id: r for r in rejected_documents(read_table(spark, base, "raw_responses")).collect()}
    assert found and found <= set(rejected)
    assert all(not body_defects(r.endpoint, r.body) for i, r in rejected.items() if i not in found)
    once = spark.read.parquet(f"{out}/quarantine").count()
    analyses.document_defects(spark, base, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == once == len(rejected)
    assert spark.read.parquet(f"{out}/unfit_rows").count() == 3


def test_filings_are_requested_once(spark, scratch):
    path = os.path.join(scratch, "requests")
    missing = analyses.unfetched_filings(spark, sf_dir("sf0.01"), path).count()
    analyses.unfetched_filings(spark, sf_dir("sf0.01"), path)
    made = spark.read.parquet(path)
    assert made.count() == missing > 0 and made.where("path IS NULL").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_facts_in_usd_equal_sql(spark, tables):
    """Mean rates often lie halfway between two rounded values, so they are compared by distance."""
    base = sf_dir(tables)
    want = {r[:4]: r[4:] for r in duck(base).execute(sql.FACTS_IN_USD_SQL).fetchall()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in analyses.facts_in_usd(spark, base).collect()}
    assert got.keys() == want.keys()
    assert any(r[0] != "USD" and r[2] for r in want.values())
    for key, (unit, *numbers) in want.items():
        assert got[key][0] == unit
        for mine, number in zip(got[key][1:], numbers, strict=True):
            assert mine is None if number is None else mine == pytest.approx(number, rel=1e-12), key


def test_first_run_twice(spark, scratch):
    from ledgerlake.plans import jobs
    from ledgerlake.sources.tables import read_table
    base = sf_dir("sf0.1")
    first = sorted(map(str, analyses.first_run(spark, base, scratch).collect()))
    assert first == sorted(map(str, analyses.first_run(spark, base, scratch).collect())) != []
    tables = {r.table_name: r.rows_landed for r in spark.read.parquet(f"{scratch}/rows_landed").collect()}
    assert tables["ticker_map"] == read_table(spark, base, "ticker_map").count()
    facts = spark.read.parquet(f"{scratch}/company_facts")
    assert tables["company_facts"] == facts.count() == jobs.br.fact_identity(facts).count()
    assert spark.read.parquet(f"{scratch}/marts/quality_report").count() > 0


def test_changes_by_load(spark):
    day = dt.timedelta(days=1)
    first = fact(value=10, accn="a", filed=D(2023, 2, 1))
    loads = [
        first,
        fact(value=10, accn="a", filed=D(2023, 2, 1), loaded_at=T0 + day),
        fact(value=9, accn="0", filed=D(2022, 2, 1), loaded_at=T0 + 2 * day),
        fact(value=11, accn="b", filed=D(2023, 5, 1), loaded_at=T0 + 3 * day),
        fact(value=12, accn="b", filed=D(2023, 5, 1), loaded_at=T0 + 3 * day + day / 4),
        # The winner moves to another year, and the value before it counts again.
        fact(value=12, accn="b", filed=D(2023, 5, 1), fy=2022, loaded_at=T0 + 4 * day),
    ]
    rows = sorted(((r.load_date - T0.date()).days, r.fiscal_year, r.value, r.old_value)
                  for r in fact_changes(facts_df(spark, loads), map_df(spark)).collect())
    assert rows == [(0, 2023, 10, None), (3, 2023, 12, 10), (4, 2022, 12, None), (4, 2023, 10, 12)]
    assert fact_changes(facts_df(spark, []), map_df(spark)).count() == 0
