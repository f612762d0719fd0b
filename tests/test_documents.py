"""Document readers against a plain-Python reading of the same bodies."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from helpers import norm_rows, spark_rows
from ledgerlake.sources import documents as docs


def _date(s):
    if s is None:
        return None
    return dt.date.fromisoformat(s)


def _real_date(s):
    if s is None:
        return True
    if not isinstance(s, str) or len(s) != 10:
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def _responses(base):
    return pq.read_table(os.path.join(base, "raw_responses.parquet")).to_pylist()


def _load(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _entry_ok(e):
    return (isinstance(e, dict) and isinstance(e.get("val"), (int, float))
            and not isinstance(e.get("val"), bool) and isinstance(e.get("accn"), str)
            and all(_real_date(e.get(k)) for k in ("start", "end", "filed")))


def _facts_ok(j):
    if not isinstance(j, dict) or not isinstance(j.get("cik"), int):
        return False
    if not isinstance(j.get("entityName"), str) or not isinstance(j.get("facts"), dict):
        return False
    for tags in j["facts"].values():
        if not isinstance(tags, dict):
            return False
        for t in tags.values():
            if not isinstance(t, dict) or not isinstance(t.get("units"), dict):
                return False
            for arr in t["units"].values():
                if not isinstance(arr, list) or not all(_entry_ok(e) for e in arr):
                    return False
    return True


def expected_flat(base):
    rows = []
    for r in _responses(base):
        if r["endpoint"] != "companyfacts" or r["status"] != 200:
            continue
        j = _load(r["body"])
        if not _facts_ok(j):
            continue
        for tax, tags in j["facts"].items():
            for tag, t in tags.items():
                for unit, arr in t["units"].items():
                    for e in arr:
                        rows.append((r["response_id"], j["cik"], tax, tag, unit, float(e["val"]),
                                     e.get("fy"), e.get("fp"), e.get("form"), e.get("frame"),
                                     e["accn"], _date(e.get("start")), _date(e.get("end")),
                                     _date(e.get("filed"))))
    return norm_rows(rows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_flatten_matches_python(spark, sf):
    base = sf_dir(sf)
    raw = spark.read.parquet(os.path.join(base, "raw_responses.parquet"))
    got = docs.flatten_company_facts(raw)
    assert got.columns == docs.FLAT_COLUMNS
    assert spark_rows(got) == expected_flat(base)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_validation_verdicts(spark, sf):
    base = sf_dir(sf)
    raw = spark.read.parquet(os.path.join(base, "raw_responses.parquet"))
    got = {r.response_id: (r.endpoint, r.valid) for r in docs.validate_documents(raw).collect()}
    for r in _responses(base):
        if r["status"] != 200:
            assert r["response_id"] not in got
            continue
        j = _load(r["body"])
        ep = r["endpoint"]
        if ep == "companyfacts":
            want = _facts_ok(j)
        elif ep == "submissions":
            want = (isinstance(j, dict) and isinstance(j.get("cik"), str)
                    and isinstance(j.get("name"), str)
                    and all(_real_date(d) for d in
                            ((j.get("filings") or {}).get("recent") or {}).get("filingDate")
                            or []))
        elif ep == "companyconcept":
            want = (isinstance(j, dict) and all(j.get(k) is not None for k in
                                                ("cik", "taxonomy", "tag", "entityName"))
                    and isinstance(j.get("units"), dict)
                    and all(isinstance(a, list) and all(_entry_ok(e) for e in a)
                            for a in j["units"].values()))
        elif ep == "frames":
            want = (isinstance(j, dict) and all(j.get(k) is not None for k in
                                                ("taxonomy", "tag", "ccp", "uom"))
                    and isinstance(j.get("data"), list)
                    and all(all(e.get(k) is not None for k in ("accn", "cik", "entityName",
                                                               "val")) for e in j["data"]))
        else:
            want = isinstance(j, dict) and all(
                all(e.get(k) is not None for k in ("cik_str", "ticker", "title"))
                for e in j.values())
        assert got[r["response_id"]] == (ep, want), (r["response_id"], ep)


def test_submissions_and_filings(spark):
    base = sf_dir("sf0.1")
    raw = spark.read.parquet(os.path.join(base, "raw_responses.parquet"))
    subs = {r.response_id: r for r in docs.read_submissions(raw).collect()}
    filings = {}
    for r in docs.recent_filings(raw).collect():
        filings.setdefault(r.response_id, []).append(r)
    for r in _responses(base):
        if r["endpoint"] != "submissions" or r["status"] != 200:
            continue
        j = _load(r["body"])
        if not isinstance(j, dict) or j.get("name") is None:
            assert r["response_id"] not in subs
            continue
        s = subs[r["response_id"]]
        assert s.cik == j["cik"]
        assert s.tickers == (j.get("tickers") or [])
        assert s.exchanges == (j.get("exchanges") or [])
        recent = (j.get("filings") or {}).get("recent") or {}
        keys = ["accessionNumber", "form", "filingDate", "primaryDocument",
                "primaryDocDescription"]
        arrays = [recent.get(k) or [] for k in keys]
        n = max(len(a) for a in arrays)
        rows = sorted(filings.get(r["response_id"], []), key=lambda x: x.position)
        assert [x.position for x in rows] == list(range(n))
        for x in rows:
            vals = [a[x.position] if x.position < len(a) else None for a in arrays]
            assert x.accession_number == vals[0] and x.form == vals[1]
            assert x.filing_date == _date(vals[2])
            assert x.primary_document == vals[3] and x.primary_doc_description == vals[4]
            assert x.cik == int(j["cik"])


def test_ticker_map_and_frames(spark):
    base = sf_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(base, "raw_responses.parquet"))
    tick = spark_rows(docs.read_ticker_map(raw))
    want, frames = [], []
    for r in _responses(base):
        j = _load(r["body"])
        if r["endpoint"] == "company_tickers" and r["status"] == 200:
            want += [(r["response_id"], k, int(k), e["cik_str"], e["ticker"], e["title"])
                     for k, e in j.items()]
        if r["endpoint"] == "frames" and r["status"] == 200 and j["uom"] == "USD" \
                and j["taxonomy"] == "us-gaap":
            frames += [(r["response_id"], j["taxonomy"], j["tag"], j["ccp"], j["uom"],
                        j.get("label"), j.get("pts"), e["accn"], e["cik"], e["entityName"],
                        _date(e.get("start")), _date(e.get("end")), float(e["val"]))
                       for e in j["data"]]
    assert tick == norm_rows(want)
    assert spark_rows(docs.read_frames(raw)) == norm_rows(frames)


def test_company_concept_filters(spark):
    base = sf_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(base, "raw_responses.parquet"))
    all_rows = docs.read_company_concept(raw)
    assert all_rows.columns == docs.FLAT_COLUMNS
    some = all_rows.select("cik", "raw_tag").first()
    narrowed = docs.read_company_concept(raw, cik=some.cik, tag=some.raw_tag)
    assert narrowed.count() > 0
    assert narrowed.where(f"cik <> {some.cik} OR raw_tag <> '{some.raw_tag}'").count() == 0
    assert docs.read_company_concept(raw, taxonomy="no-such").count() == 0


def test_quarantine_and_raise(spark, scratch):
    base = sf_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(base, "raw_responses.parquet"))
    with pytest.raises(docs.DocumentValidationError):
        docs.enforce_valid(raw, "companyfacts")
    q = os.path.join(scratch, "quarantine")
    valid = docs.enforce_valid(raw, "companyfacts", "quarantine", q)
    rejected = spark.read.parquet(q)
    assert rejected.count() > 0 and valid.count() > 0
    assert rejected.where("reason IS NULL").count() == 0


SQL_CASES = ["read_ticker_map", "read_submissions", "join_listing_lists", "recent_filings",
             "read_frames", "flatten_company_facts", "conform_bronze", "incremental_facts",
             "read_company_concept", "upsert_submissions", "frame_fact_mismatches"]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_readers_match_sql(spark, sf, name):
    from helpers import duck, duck_rows
    from ledgerlake.plans import jobs
    from ledgerlake.sources import document_sql as ds
    base = sf_dir(sf)
    sql = getattr(ds, name.upper() + "_SQL")
    assert spark_rows(getattr(jobs, name)(spark, base)) == duck_rows(duck(base), sql)
