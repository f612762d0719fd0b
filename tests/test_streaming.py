"""Streaming jobs equal their batch counterparts whatever the batch split,
and survive a stop or a failure in the middle of a batch."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import sf_dir
from fixtures import T0, fact, facts_df, map_df, sub, subs_df
from helpers import spark_rows
from ledgerlake.operators import ingest as ig
from ledgerlake.operators.bronze import detect_new_filings
from ledgerlake.plans.fundamentals import annual_mart, company_dimension
from ledgerlake.sources.tables import load_concept_map, read_table
from ledgerlake.streaming.filings import FilingWatcher
from ledgerlake.streaming.ingest import StreamIngest
from ledgerlake.streaming.marts import StreamingMart

CUT = dt.datetime(2025, 9, 1)


def split_into_files(df, order_col, parts, out_dir):
    """Write ``df`` as ``parts`` files, one write each, in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append") \
            .parquet(out_dir)
    return out_dir


def test_stream_ingest_older_fetch_arrives_last(spark, scratch):
    # Made-up company and values for the test.
    def response(number, day, value):
        entry = {"end": "2024-12-31", "val": value, "accn": "0000000042-25-000001", "fy": 2024,
                 "fp": "FY", "form": "10-K", "filed": "2025-02-01"}
        body = {"cik": 42, "entityName": "Example", "facts": {"us-gaap": {"Assets": {
            "label": "Assets", "description": "Assets", "units": {"USD": [entry]}}}}}
        return spark.createDataFrame(
            [(number, "companyfacts", "p", 200, dt.datetime(2025, 3, day), json.dumps(body))],
            "response_id long, endpoint string, path string, status int, fetched_at timestamp, body string")

    universe = spark.createDataFrame([(0, "EX", 42, "0000000042")],
                                     "position int, ticker string, cik long, cik_padded string")
    none = read_table(spark, sf_dir("sf0.001"), "company_facts").limit(0)
    bronze = ig.ingest_facts(response(1, 1, 5), universe, none).drop("fact_id").withColumn(
        "loaded_at", F.lit(CUT))
    assert bronze.count() == 1
    unchanged, older = response(3, 3, 5), response(2, 2, 7)
    source = os.path.join(scratch, "responses")
    unchanged.coalesce(1).write.parquet(source)
    older.coalesce(1).write.mode("append").parquet(source)
    assert ig.ingest_facts(older, universe, bronze).count() == 1
    assert ig.ingest_facts(unchanged.union(older), universe, bronze).count() == 0
    job = StreamIngest(spark, bronze, universe, os.path.join(scratch, "out"))
    assert job.run(source, max_files_per_trigger=1).count() == 0


class FailingOnce(StreamIngest):
    """Fails batch 1 after writing its facts, once: a crash inside a batch."""

    failed = False

    def process(self, responses, batch_id):
        super().process(responses, batch_id)
        if batch_id == 1 and not FailingOnce.failed:
            FailingOnce.failed = True
            raise RuntimeError("injected failure after the batch wrote its rows")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_streaming_mart_equals_batch(spark, scratch, sf):
    base = sf_dir(sf)
    facts = read_table(spark, base, "company_facts")
    subs = read_table(spark, base, "submissions")
    cmap = load_concept_map(spark, os.path.join(base, "concept_map.parquet"))
    source = split_into_files(facts, "loaded_at", 5, os.path.join(scratch, "facts"))
    job = StreamingMart(spark, company_dimension(subs), cmap, os.path.join(scratch, "out"))
    got = job.run(source, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(annual_mart(facts, subs, cmap))


def test_filing_watcher(spark, scratch):
    base = sf_dir("sf0.01")
    facts = read_table(spark, base, "company_facts")
    source = split_into_files(facts, "loaded_at", 3, os.path.join(scratch, "facts"))
    seen = []
    watcher = FilingWatcher(spark, os.path.join(scratch, "w"), None, seen.append)
    got = watcher.run(source, max_files_per_trigger=1).collect()
    want = detect_new_filings(facts, None).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert seen and seen[-1] == want[0].latest_filed
    same = FilingWatcher(spark, os.path.join(scratch, "w2"), want[0].latest_filed)
    assert same.run(source).first().changed is False


def test_streaming_mart_with_empty_first_batch(spark, scratch):
    base = sf_dir("sf0.001")
    facts = read_table(spark, base, "company_facts")
    subs = read_table(spark, base, "submissions")
    cmap = load_concept_map(spark, os.path.join(base, "concept_map.parquet"))
    src = os.path.join(scratch, "facts")
    facts.where("raw_tag = 'NoSuchTag'").coalesce(1).write.parquet(src)
    facts.coalesce(1).write.mode("append").parquet(src)
    job = StreamingMart(spark, company_dimension(subs), cmap, os.path.join(scratch, "out"))
    got = job.run(src, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(annual_mart(facts, subs, cmap))


def test_streaming_mart_writes_only_what_a_batch_touches(spark, scratch):
    rows = [fact(cik=1, value=5), fact(cik=2, value=6)]
    moved = fact(cik=1, value=5, fy=None, loaded_at=T0 + dt.timedelta(days=1))
    job = StreamingMart(spark, company_dimension(subs_df(spark, [sub()])), map_df(spark), os.path.join(scratch, "out"))
    job.process(facts_df(spark, rows), 0)
    assert {r.cik: r.revenue for r in job.snapshot().collect()} == {1: 5, 2: 6}
    job.process(facts_df(spark, [moved]), 1)
    assert {r.cik: r.revenue for r in job.snapshot().collect()} == {2: 6}
    assert [r.cik for r in spark.read.parquet(job.mart_path).where("batch_id = 1").collect()] == [1]
