"""More registered queries against plain-Python versions over the same tables."""

import hashlib
import os

import pytest

from conftest import sf_dir
from helpers import norm_rows, spark_rows
from ledgerlake.plans import jobs
from test_bruteforce import _current_facts, _table
from test_documents import _date, _facts_ok, _load, expected_flat


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_read_company_facts(spark, sf):
    base = sf_dir(sf)
    got = {r.response_id: r for r in jobs.read_company_facts(spark, base).collect()}
    want = {}
    for r in _table(base, "raw_responses"):
        if r["endpoint"] == "companyfacts" and r["status"] == 200:
            j = _load(r["body"])
            if _facts_ok(j):
                want[r["response_id"]] = j
    assert set(got) == set(want)
    for rid, j in want.items():
        row = got[rid]
        assert row.cik == j["cik"] and row.entity_name == j["entityName"]
        assert set(row.facts) == set(j["facts"])
        for tax, tags in j["facts"].items():
            assert set(row.facts[tax]) == set(tags)
            for tag, t in tags.items():
                typed = row.facts[tax][tag]
                assert typed.label == t.get("label")
                for unit, arr in t["units"].items():
                    entries = typed.units[unit]
                    assert [(e.val, e.accn, e.start, e.end, e.fy, e.fp, e.form, e.filed, e.frame)
                            for e in entries] == [
                        (float(e["val"]), e["accn"], _date(e.get("start")), _date(e.get("end")),
                         e.get("fy"), e.get("fp"), e.get("form"), _date(e.get("filed")),
                         e.get("frame")) for e in arr]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_read_company_concept(spark, sf):
    base = sf_dir(sf)
    want = []
    for r in _table(base, "raw_responses"):
        if r["endpoint"] != "companyconcept" or r["status"] != 200:
            continue
        j = _load(r["body"])
        ok = (isinstance(j, dict) and all(j.get(k) is not None for k in
                                          ("cik", "taxonomy", "tag", "entityName"))
              and isinstance(j.get("units"), dict)
              and all(isinstance(a, list) and all(
                  isinstance(e.get("val"), (int, float)) and e.get("accn") is not None
                  for e in a) for a in j["units"].values()))
        if not ok or j["taxonomy"] != "us-gaap":
            continue
        for unit, arr in j["units"].items():
            for e in arr:
                want.append((r["response_id"], j["cik"], j["taxonomy"], j["tag"], unit,
                             float(e["val"]), e.get("fy"), e.get("fp"), e.get("form"),
                             e.get("frame"), e["accn"], _date(e.get("start")),
                             _date(e.get("end")), _date(e.get("filed"))))
    assert spark_rows(jobs.read_company_concept(spark, base)) == norm_rows(want)


def test_conform_bronze_and_listing_lists(spark):
    base = sf_dir("sf0.1")
    flat = expected_flat(base)
    want = [r[1:] for r in flat if all(r[i] is not None for i in (1, 2, 3, 4, 5, 10))]
    assert spark_rows(jobs.conform_bronze(spark, base)) == norm_rows(want)
    lists = []
    for r in _table(base, "raw_responses"):
        if r["endpoint"] != "submissions" or r["status"] != 200:
            continue
        j = _load(r["body"])
        if isinstance(j, dict) and j.get("cik") is not None and j.get("name") is not None:
            lists.append((r["response_id"], j["cik"], ",".join(j.get("tickers") or []) or None,
                          ",".join(j.get("exchanges") or []) or None))
    assert spark_rows(jobs.join_listing_lists(spark, base)) == norm_rows(lists)


def test_replace_ticker_map(spark, scratch):
    base = sf_dir("sf0.1")
    target = os.path.join(scratch, "tickers")
    want = norm_rows([(t["cik_str"], t["ticker"], t["title"]) for t in _table(base, "ticker_map")])
    assert spark_rows(jobs.replace_ticker_map(spark, base, target)) == want
    assert spark_rows(jobs.replace_ticker_map(spark, base, target)) == want


def test_resolve_universe_every_run(spark):
    base = sf_dir("sf0.1")
    directory = {}
    for t in _table(base, "ticker_map"):
        key = t["ticker"].upper()
        if key not in directory or int(t["entry_key"]) > int(directory[key]["entry_key"]):
            directory[key] = t
    for req in _table(base, "universe_requests"):
        entries = [e.strip() for e in req["tickers"].split(",")]
        entries = [e for e in entries if e]
        want = []
        for pos, e in enumerate(entries):
            t = directory.get(e.upper())
            if t is not None:
                want.append((pos, t["ticker"].upper(), t["cik_str"], f"{t['cik_str']:010d}",
                             t["title"]))
        got = jobs.resolve_universe(spark, base, run_id=req["run_id"])
        assert spark_rows(got) == norm_rows(want), req["run_id"]


def test_upsert_facts_registered(spark):
    base = sf_dir("sf0.01")
    current = {f["fact_id"]: tuple(f[c] for c in (
        "fact_id", "cik", "taxonomy", "raw_tag", "unit", "value", "fy", "fp", "form", "frame",
        "accn", "start", "end", "filed")) for f in _current_facts(base)}
    fetched = {r["response_id"]: r["fetched_at"] for r in _table(base, "raw_responses")}
    best = {}
    for row in expected_flat(base):
        rid, cik, tax, tag, unit, value, fy, fp, form, frame, accn, start, end, filed = row
        text = "|".join("" if v is None else str(v) for v in (
            cik if cik != 0 else None, tax, tag, unit, accn, start, end, fp, frame))
        fid = hashlib.sha1(text.encode()).hexdigest()
        key = (fetched[rid], filed is not None, filed or 0, value, rid)
        if fid not in best or key > best[fid][0]:
            best[fid] = (key, (fid, cik, tax, tag, unit, value, fy, fp, form, frame, accn, start,
                               end, filed))
    for fid, (_k, row) in best.items():
        current[fid] = row
    assert spark_rows(jobs.upsert_facts(spark, base)) == norm_rows(current.values())
