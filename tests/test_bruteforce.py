"""Queries without a SQL statement, checked against plain-Python versions
or against the error bounds their results promise."""

import bisect
import os

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from helpers import annual_rows, duck, norm_rows, spark_rows
from ledgerlake.plans import jobs
from ledgerlake.plans import reference_sql as ref
from test_documents import _date, _load, expected_flat


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _current_facts(base):
    con = duck(base)
    cols = [d[0] for d in con.execute(ref.SCAN_BRONZE_SQL).description]
    return [dict(zip(cols, r)) for r in con.execute(ref.SCAN_BRONZE_SQL).fetchall()]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_frame_fact_mismatches(spark, sf):
    base = sf_dir(sf)
    index = {}
    for f in _current_facts(base):
        key = (f["cik"], f["accn"], f["taxonomy"], f["raw_tag"], f["unit"], f["start"], f["end"])
        index.setdefault(key, []).append(f["value"])
    want = []
    for r in _table(base, "raw_responses"):
        if r["endpoint"] != "frames" or r["status"] != 200:
            continue
        j = _load(r["body"])
        if j is None or j.get("uom") != "USD" or j.get("taxonomy") != "us-gaap":
            continue
        for e in j["data"]:
            key = (e["cik"], e["accn"], j["taxonomy"], j["tag"], j["uom"],
                   _date(e.get("start")), _date(e.get("end")))
            vals = index.get(key)
            if not vals:
                want.append((r["response_id"], j["ccp"], j["tag"], e["cik"], e["accn"],
                             float(e["val"]), None, "missing"))
            elif float(e["val"]) not in vals:
                want.append((r["response_id"], j["ccp"], j["tag"], e["cik"], e["accn"],
                             float(e["val"]), max(vals), "differs"))
    got = jobs.frame_fact_mismatches(spark, base)
    assert spark_rows(got) == norm_rows(want)


@pytest.mark.parametrize("scope", ["issuer", "global"])
def test_incremental_facts(spark, scope):
    base = sf_dir("sf0.1")
    marks = {}
    for f in _table(base, "company_facts"):
        if f["filed"] is not None:
            marks[f["cik"]] = max(marks.get(f["cik"], f["filed"]), f["filed"])
    overall = max(marks.values()) if marks else None
    want = []
    for row in expected_flat(base):
        cik, filed = row[1], row[13]
        mark = marks.get(cik) if scope == "issuer" else overall
        if mark is None or filed is None or filed >= mark:
            want.append(row)
    got = jobs.incremental_facts(spark, base, scope)
    assert spark_rows(got) == norm_rows(want)


def test_upsert_submissions(spark):
    base = sf_dir("sf0.1")
    best = {}
    for s in _table(base, "submissions"):
        try:
            cik = int(s["cik"].strip())
        except (TypeError, ValueError):
            continue
        key = (0, s["loaded_at"], 0, s["name"] or "", s["tickers"] is not None,
               s["tickers"] or "")
        row = (cik, s["name"], s["tickers"], s["exchanges"], s["sic"], s["sic_description"],
               s["state_of_incorporation"], s["fiscal_year_end"])
        if cik not in best or key > best[cik][0]:
            best[cik] = (key, row)
    for r in _table(base, "raw_responses"):
        if r["endpoint"] != "submissions" or r["status"] != 200:
            continue
        j = _load(r["body"])
        if not isinstance(j, dict) or j.get("cik") is None or j.get("name") is None:
            continue
        cik = int(j["cik"])
        tick = ",".join(j.get("tickers") or []) or None
        exch = ",".join(j.get("exchanges") or []) or None
        key = (1, r["fetched_at"], r["response_id"], j["name"], tick is not None, tick or "")
        row = (cik, j["name"], tick, exch, j.get("sic"), j.get("sicDescription"),
               j.get("stateOfIncorporation"), j.get("fiscalYearEnd"))
        if cik not in best or key > best[cik][0]:
            best[cik] = (key, row)
    got = jobs.upsert_submissions(spark, base)
    assert spark_rows(got) == norm_rows([v[1] for v in best.values()])


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_industry_ratio_quantiles_within_bounds(spark, sf):
    base = sf_dir(sf)
    con = duck(base)
    groups = {}
    for m in annual_rows(con):
        if m["industry"] is None:
            continue
        g = groups.setdefault((m["industry"], m["fiscal_year"]), ([], []))
        if m["net_margin"] is not None:
            g[0].append(m["net_margin"])
        if m["roe"] is not None:
            g[1].append(m["roe"])

    def within(values, got, q):
        values = sorted(values)
        n = len(values)
        if got not in values:
            return False
        lo = bisect.bisect_left(values, got) + 1
        hi = bisect.bisect_right(values, got)
        target, slack = q * n, 0.01 * n + 1
        return lo - slack <= target <= hi + slack

    rows = {(r.industry, r.fiscal_year): r for r in
            jobs.industry_ratio_quantiles(spark, base).collect()}
    assert set(rows) == {k for k, v in groups.items() if v[0]}
    for key, r in rows.items():
        nm, roe = groups[key]
        assert r.n == len(nm)
        for q, got in ((0.1, r.net_margin_p10), (0.5, r.net_margin_p50), (0.9, r.net_margin_p90)):
            assert within(nm, got, q), (key, q)
        if roe:
            assert within(roe, r.roe_p50, 0.5), key
        else:
            assert r.roe_p50 is None


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_tag_coverage_within_bounds(spark, sf):
    base = sf_dir(sf)
    con = duck(base)
    exact = {(t, g): (i, n) for t, g, i, n in con.execute(
        "SELECT taxonomy, raw_tag, count(DISTINCT cik), count(*) FROM company_facts "
        "GROUP BY ALL").fetchall()}
    mapped = {(t, g) for t, g in con.execute(
        "SELECT DISTINCT taxonomy, raw_tag FROM concept_map").fetchall()}
    rows = jobs.tag_coverage_approx(spark, base).collect()
    assert {(r.taxonomy, r.raw_tag) for r in rows} == set(exact)
    close = 0
    for r in rows:
        issuers, n = exact[(r.taxonomy, r.raw_tag)]
        assert r.rows == n and r.issuers >= 1
        assert r.mapped == ((r.taxonomy, r.raw_tag) in mapped)
        close += abs(r.issuers - issuers) <= 0.05 * issuers
    assert close >= 0.95 * len(rows)
