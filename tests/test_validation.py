"""Validation verdicts on crafted documents. All bodies are made up for the test,
including the deliberately broken ones."""

import json

import pytest

from ledgerlake.sources import documents as dc

RESP_DDL = ("response_id bigint, endpoint string, path string, cik bigint, "
            "fetched_at timestamp, status int, body string")


def entry(**kw):
    e = {"start": "2023-01-01", "end": "2023-12-31", "val": 5.0, "accn": "0000000001-24-000001",
         "fy": 2023, "fp": "FY", "form": "10-K", "filed": "2024-02-01"}
    e.update(kw)
    return {k: v for k, v in e.items() if v is not ...}


def facts_doc(entries, **top):
    d = {"cik": 1, "entityName": "Made Up Co",
         "facts": {"us-gaap": {"Revenues": {"label": "x", "units": {"USD": entries}}}}}
    d.update(top)
    return json.dumps(d)


CASES = [
    (1, "companyfacts", facts_doc([entry()]), True),
    (2, "companyfacts", facts_doc([entry(val=...)]), False),
    (3, "companyfacts", facts_doc([entry(filed="2023-02-30")]), False),
    (4, "companyfacts", facts_doc([entry(segment="extra")], meta={"x": 1}), True),
    (5, "companyfacts", facts_doc([entry()])[:-7], False),
    (6, "companyfacts", facts_doc([entry(accn=None)]), False),
    (7, "companyfacts", facts_doc([entry(end="2020")]), False),
    (8, "companyfacts", json.dumps({"cik": 1, "entityName": "E", "facts": {}}), True),
    (9, "companyfacts", json.dumps({"cik": 1, "facts": {}}), False),
    (10, "companyfacts", json.dumps({"cik": 1, "entityName": "E",
                                     "facts": {"us-gaap": {"T": {"label": "l"}}}}), False),
    (11, "companyfacts", facts_doc([entry(start=None)]), True),
    (12, "submissions", json.dumps({"cik": "0000000001", "name": "N"}), True),
    (13, "submissions", json.dumps({"cik": "1", "tickers": ["A"]}), False),
    (14, "submissions", json.dumps({"cik": "1", "name": "N", "filings": {"recent": {
        "filingDate": ["2024-13-01"]}}}), False),
    (15, "company_tickers", json.dumps({"0": {"cik_str": 1, "ticker": "A", "title": "T"}}), True),
    (16, "company_tickers", json.dumps({"0": {"cik_str": 1, "ticker": "A"}}), False),
    (17, "frames", json.dumps({"taxonomy": "us-gaap", "tag": "Revenues", "ccp": "CY2023",
                               "uom": "USD", "data": [{"accn": "a", "cik": 1,
                                                       "entityName": "E", "val": 1.0}]}), True),
    (18, "frames", json.dumps({"taxonomy": "us-gaap", "tag": "Revenues", "ccp": "CY2023",
                               "uom": "USD", "data": [{"accn": "a", "cik": 1, "val": 1.0}]}),
     False),
    (19, "companyconcept", json.dumps({"cik": 1, "taxonomy": "us-gaap", "tag": "Revenues",
                                       "entityName": "E", "units": {"USD": [entry()]}}), True),
    (20, "companyconcept", json.dumps({"cik": 1, "taxonomy": "us-gaap", "tag": "Revenues",
                                       "entityName": "E"}), False),
    (21, "companyfacts", "", False),
    (22, "somethingelse", "{}", False),
    (23, "companyfacts", facts_doc([entry()]) + " and more", False),
    (24, "companyfacts", facts_doc([entry()]) + "," + facts_doc([entry()]), False),
    (25, "submissions", "{'cik': '1', 'name': 'N'}", False),
    (26, "companyfacts", facts_doc([entry()], entityName=7), False),
    (27, "submissions", json.dumps({"cik": "1", "name": {"short": "N"}}), False),
]


@pytest.fixture
def responses(spark):
    rows = [(rid, ep, f"p/{rid}", None, None, 200, body) for rid, ep, body, _ in CASES]
    rows.append((99, "companyfacts", "p/99", None, None, 500, '{"message": "error"}'))
    return spark.createDataFrame(rows, RESP_DDL)


def test_verdicts(responses):
    got = {r.response_id: (r.valid, r.reason) for r in dc.validate_documents(responses).collect()}
    assert 99 not in got
    for rid, _ep, _body, valid in CASES:
        assert got[rid][0] is valid, (rid, got[rid])
        assert (got[rid][1] is None) == valid


def test_valid_documents_flatten(responses):
    rows = dc.flatten_company_facts(responses).collect()
    assert sorted({r.response_id for r in rows}) == [1, 4, 11]
    r11 = [r for r in rows if r.response_id == 11][0]
    assert r11.start is None and r11.value == 5.0 and r11.filed.isoformat() == "2024-02-01"
    subs = {r.response_id: r for r in dc.read_submissions(responses).collect()}
    assert subs[12].cik == "0000000001" and subs[12].tickers == [] and subs[12].exchanges == []
    assert dc.recent_filings(responses).where("response_id = 12").count() == 0
    listing = dc.join_listing_lists(dc.read_submissions(responses)).first()
    assert listing.tickers is None and listing.exchanges is None


def test_documents_from_files(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.json").write_text(facts_doc([entry(), entry(val=7.0, fp="Q1")]))
    (folder / "b.json").write_text(facts_doc([entry(val=...)]))
    raw = dc.documents_from_files(spark, str(folder), "companyfacts")
    verdicts = {r.valid for r in dc.validate_documents(raw).collect()}
    assert verdicts == {True, False}
    flat = dc.flatten_company_facts(raw).collect()
    assert sorted(r.value for r in flat) == [5.0, 7.0]
