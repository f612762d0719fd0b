"""Universe resolution, bronze writes and the ingest run."""

import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import sf_dir
from fixtures import D, fact, facts_df
from helpers import assert_same, duck, spark_rows
from ledgerlake.operators import bronze as br
from ledgerlake.operators import ingest as ig
from ledgerlake.plans import jobs
from ledgerlake.plans import reference_sql as ref
from ledgerlake.plans.ingest import BronzePaths, run_ingest
from ledgerlake.schemas import FACT_COLUMNS
from ledgerlake.sinks import bronze as sk
from ledgerlake.sources.tables import read_table

REQ_DDL = "run_id bigint, requested_at timestamp, tickers string"
TM_DDL = "entry_key string, cik_str bigint, ticker string, title string"


def test_unresolved_matches_sql(spark):
    base = sf_dir("sf0.01")
    assert_same(jobs.unresolved_tickers(spark, base), duck(base), ref.UNRESOLVED_TICKERS_SQL)


def test_restrict_keeps_rows_once(spark):
    base = sf_dir("sf0.01")
    facts = read_table(spark, base, "company_facts")
    universe = jobs.resolve_universe(spark, base)
    ciks = {r.cik for r in universe.select("cik").distinct().collect()}
    got = jobs.restrict_to_universe(spark, base)
    assert got.count() == facts.where(F.col("cik").isin(list(ciks))).count()


def test_append_partitioned_round_trip(spark, scratch):
    path = os.path.join(scratch, "facts")
    empty = facts_df(spark, []).select(*FACT_COLUMNS)
    assert sk.append_partitioned(empty, path) == 0 and not os.path.exists(path)
    batch = facts_df(spark, [fact(fy=None), fact(fy=2022), fact(fy=2022)]).select(*FACT_COLUMNS)
    assert sk.append_partitioned(batch, path) == 3
    assert sk.append_partitioned(batch, path) == 3
    back = sk.read_partitioned(spark, path, FACT_COLUMNS)
    assert back.columns[:13] == FACT_COLUMNS
    assert back.count() == 6 and back.where("fy IS NULL").count() == 2


def test_append_evolving(spark, scratch):
    path = os.path.join(scratch, "tickers")
    old = spark.createDataFrame([("0", 2, "A", "a")], TM_DDL)
    sk.append_evolving(spark, old, path)
    new = spark.createDataFrame([("x0", 2, "A", "a", "NYSE")], TM_DDL + ", exchange string")
    sk.append_evolving(spark, new, path)
    lacking = spark.createDataFrame([("y0", "B")], "entry_key string, ticker string")
    sk.append_evolving(spark, lacking, path)
    back = sk.read_evolving(spark, path)
    assert back.columns == ["entry_key", "cik_str", "ticker", "title", "exchange"]
    rows = {r.entry_key: r for r in back.collect()}
    assert rows["0"].exchange is None and rows["x0"].exchange == "NYSE"
    assert rows["y0"].cik_str is None
    retyped = spark.createDataFrame([("z", "2")], "entry_key string, cik_str string")
    with pytest.raises(sk.SchemaEvolutionError):
        sk.append_evolving(spark, retyped, path)
    odd_type = spark.createDataFrame([("z", [1])], "entry_key string, tags array<int>")
    with pytest.raises(sk.SchemaEvolutionError):
        sk.append_evolving(spark, odd_type, path)
    assert sk.read_evolving(spark, path).count() == 3


def _batch(spark, rows, fetched):
    df = facts_df(spark, rows).drop("loaded_at")
    return df.withColumn("fetched_at", F.lit(fetched).cast("timestamp")).withColumn(
        "response_id", F.lit(1).cast("bigint"))


def test_upsert_idempotent_and_replacing(spark):
    bronze = facts_df(spark, [fact(value=1), fact(tag="Assets", value=5, start=None)])
    batch = _batch(spark, [fact(value=2), fact(tag="Assets", value=5, start=None)],
                   dt.datetime(2026, 1, 1))
    merged = ig.merged_facts(bronze, batch)
    assert {(r.raw_tag, r.value) for r in merged.collect()} == {("Revenues", 2.0),
                                                                 ("Assets", 5.0)}
    to_add = ig.facts_to_append(bronze, batch).collect()
    assert [(r.raw_tag, r.value) for r in to_add] == [("Revenues", 2.0)]
    landed = bronze.unionByName(ig.facts_to_append(bronze, batch).drop("fact_id").withColumn(
        "loaded_at", F.lit(dt.datetime(2026, 1, 2))))
    assert ig.facts_to_append(landed, batch).count() == 0
    assert spark_rows(ig.merged_facts(landed, batch)) == spark_rows(merged)


def test_cursor_scopes(spark):
    bronze = facts_df(spark, [fact(cik=1, filed=D(2024, 1, 1)), fact(cik=2, filed=D(2020, 1, 1))])
    cands = facts_df(spark, [fact(cik=1, filed=D(2023, 1, 1)), fact(cik=1, filed=D(2024, 1, 1)),
                             fact(cik=1, filed=None), fact(cik=2, filed=D(2021, 1, 1)),
                             fact(cik=3, filed=D(2000, 1, 1)), fact(cik=3, filed=D(2000, 1, 1))])
    issuer = br.apply_filed_cursor(cands, bronze).collect()
    assert sorted((r.cik, str(r.filed)) for r in issuer) == [
        (1, "2024-01-01"), (1, "None"), (2, "2021-01-01"), (3, "2000-01-01"),
        (3, "2000-01-01")]
    glob = br.apply_filed_cursor(cands, bronze, "global").collect()
    assert sorted((r.cik, str(r.filed)) for r in glob) == [(1, "2024-01-01"), (1, "None")]
    assert br.apply_filed_cursor(cands, bronze.limit(0), "global").count() == 6


def test_detect_new_filings(spark):
    bronze = facts_df(spark, [fact(filed=D(2024, 1, 1)), fact(filed=None)])
    r = br.detect_new_filings(bronze, None).first()
    assert (r.latest_filed, r.changed) == (D(2024, 1, 1), True)
    assert br.detect_new_filings(bronze, D(2024, 1, 1)).first().changed is False
    assert br.detect_new_filings(bronze, D(2025, 1, 1)).first().changed is True
    e = br.detect_new_filings(bronze.limit(0), None).first()
    assert (e.latest_filed, e.changed) == (None, False)


def test_ingest_run_twice_lands_once(spark, scratch):
    base = sf_dir("sf0.01")
    raw = read_table(spark, base, "raw_responses")
    req = read_table(spark, base, "universe_requests")
    tm = read_table(spark, base, "ticker_map")
    subs = read_table(spark, base, "submissions")
    paths = BronzePaths(os.path.join(scratch, "lake"))
    # An empty bronze: every fetched fact of the universe is new.
    empty_facts = read_table(spark, base, "company_facts").limit(0)
    want = jobs.ingest_bronze(spark, base).count()
    first = {r.table_name: r.rows_landed for r in run_ingest(
        spark, raw, req, tm, empty_facts, subs.limit(0), paths, run_id=0,
        loaded_at=dt.datetime(2027, 1, 5)).collect()}
    facts = spark.read.parquet(paths.facts)
    assert first["company_facts"] == facts.count() > 0
    assert facts.select("fy").distinct().count() > 1
    uni = {r.cik for r in spark.read.parquet(paths.universe(0)).collect()}
    assert {r.cik for r in facts.select("cik").distinct().collect()} <= uni
    landed_subs = spark.read.parquet(paths.submissions)
    second = {r.table_name: r.rows_landed for r in run_ingest(
        spark, raw, req, tm, facts, landed_subs, paths, run_id=0,
        loaded_at=dt.datetime(2027, 1, 6)).collect()}
    assert second["company_facts"] == 0 and second["submissions"] == 0
    assert second["ticker_map"] == tm.count()
    assert spark.read.parquet(paths.quarantine).count() > 0
    assert want >= 0


def test_cursor_is_stored_and_bronze_views(spark, scratch):
    from ledgerlake.plans.build import advance_filing_cursor
    from ledgerlake.sources.tables import register_bronze_views
    facts = facts_df(spark, [fact(filed=D(2024, 1, 1))])
    path = os.path.join(scratch, "cursor")
    assert advance_filing_cursor(spark, facts, path).first().changed is True
    assert advance_filing_cursor(spark, facts, path).first().changed is False
    later = facts_df(spark, [fact(filed=D(2024, 1, 1)), fact(filed=D(2024, 2, 1), accn="b")])
    assert advance_filing_cursor(spark, later, path).first().latest_filed == D(2024, 2, 1)
    names = register_bronze_views(spark, sf_dir("sf0.001"))
    assert names == ["bronze_company_facts", "bronze_submissions", "bronze_ticker_map"]
    n = spark.sql("SELECT count(*) AS n FROM bronze_company_facts").first().n
    assert n == jobs.scan_bronze(spark, sf_dir("sf0.001")).count()


def test_ingest_into_bucketed_table(spark, scratch):
    base = sf_dir("sf0.001")
    raw = read_table(spark, base, "raw_responses")
    req = read_table(spark, base, "universe_requests")
    tm = read_table(spark, base, "ticker_map")
    subs = read_table(spark, base, "submissions")
    spark.sql("DROP TABLE IF EXISTS ingest_bucketed_facts")
    paths = BronzePaths(os.path.join(scratch, "lake"))
    empty = read_table(spark, base, "company_facts").limit(0)
    first = {r.table_name: r.rows_landed for r in run_ingest(
        spark, raw, req, tm, empty, subs, paths, run_id=0, facts_table="ingest_bucketed_facts",
        loaded_at=dt.datetime(2027, 1, 5)).collect()}
    table = spark.table("ingest_bucketed_facts")
    assert first["company_facts"] == table.count() > 0
    second = {r.table_name: r.rows_landed for r in run_ingest(
        spark, raw, req, tm, table, subs, paths, run_id=0, facts_table="ingest_bucketed_facts",
        loaded_at=dt.datetime(2027, 1, 6)).collect()}
    assert second["company_facts"] == 0
    spark.sql("DROP TABLE ingest_bucketed_facts")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_universe_matches_sql(spark, sf):
    base = sf_dir(sf)
    con = duck(base)
    assert_same(jobs.resolve_universe(spark, base), con, ref.RESOLVE_UNIVERSE_SQL)
    assert_same(jobs.restrict_to_universe(spark, base), con, ref.RESTRICT_TO_UNIVERSE_SQL)
    assert_same(jobs.ingest_bronze(spark, base), con, ref.INGEST_BRONZE_SQL)


def _rows_at(spark, path):
    from ledgerlake.plans.ingest import landed_rows
    landed = landed_rows(spark, path)
    return 0 if landed is None else landed.count()


@pytest.fixture
def outdated(spark, scratch):
    """The given tables with a bronze from before most facts were fetched."""
    base = os.path.join(scratch, "tables")
    for name in ("raw_responses", "universe_requests", "ticker_map", "submissions"):
        read_table(spark, sf_dir("sf0.01"), name).write.parquet(f"{base}/{name}.parquet")
    facts = read_table(spark, sf_dir("sf0.01"), "company_facts")
    facts.where("cik % 2 = 0 AND filed < '2020-01-01'").write.parquet(f"{base}/company_facts.parquet")
    return base


def test_registered_writes_land_once(spark, scratch, outdated):
    lake, merged = os.path.join(scratch, "lake"), os.path.join(scratch, "merged")
    first = jobs.ingest_bronze(spark, outdated, lake=lake)
    landed = first.count()
    assert landed == _rows_at(spark, f"{lake}/company_facts") > 0
    assert _rows_at(spark, f"{lake}/quarantine") > 0 and _rows_at(spark, f"{lake}/ticker_map") > 0
    assert jobs.ingest_bronze(spark, outdated, lake=lake).count() == 0
    assert _rows_at(spark, f"{lake}/company_facts") == landed

    state = spark_rows(jobs.upsert_facts(spark, outdated, merged))
    appended = _rows_at(spark, merged)
    assert spark_rows(jobs.upsert_facts(spark, outdated, merged)) == state
    assert _rows_at(spark, merged) == appended > 0


def test_upsert_compares_issuers_of_the_batch_alone(spark):
    bronze = facts_df(spark, [fact(cik=1), fact(cik=2)])
    batch = facts_df(spark, [fact(cik=1)]).withColumn("fetched_at", F.col("loaded_at")).withColumn("response_id", F.lit(1))
    added = ig.facts_to_append(bronze, batch)
    assert "LeftSemi" in added._jdf.queryExecution().executedPlan().toString() and added.count() == 0


def test_unfit_rows_are_counted_while_writing(spark, scratch):
    seen = Observation("unfit")
    fit, unfit = sk.conform_facts(facts_df(spark, [fact(), fact(accn=None)]), seen=seen)
    assert sk.replace_table(fit, os.path.join(scratch, "facts")) == 1
    assert seen.get["unfit"] == unfit.count() == 1
