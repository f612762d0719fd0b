"""Physical plan properties that matter at scale."""

import pytest

from conftest import sf_dir
from ledgerlake.plans import jobs

PLAIN_JOBS = [
    "scan_bronze", "fact_identity", "stage_facts", "stage_submissions", "dim_company_table",
    "normalize_concepts", "concept_for_tag", "unmapped_revenue_tags", "authoritative",
    "restated", "fct_financials", "fundamentals_annual", "latest_fundamentals",
    "mixed_unit_ratios", "top_net_margin", "screen", "metric_timeseries", "peer_comparison",
    "list_companies", "list_industries", "list_fiscal_years", "bronze_duplicate_facts",
    "issuers_without_metadata", "validate_documents", "read_company_facts",
    "flatten_company_facts", "read_company_concept", "read_frames", "read_submissions",
    "recent_filings", "read_ticker_map", "frame_fact_mismatches", "upsert_facts",
    "upsert_submissions", "incremental_facts", "resolve_universe", "unresolved_tickers",
    "restrict_to_universe", "ingest_bronze", "check_not_null", "check_unique",
    "quality_report", "table_stats", "industry_ratio_quantiles", "tag_coverage_approx",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plans(spark, name):
    p = plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in p, name


def explained(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_mart_plan_shape(spark):
    df = jobs.fundamentals_annual(spark, sf_dir("sf0.01"))
    p = plan(df)
    assert "EqualTo(fp,FY)" in explained(df)
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    # Both windowed top-1 steps cut rows on the map side before their shuffle.
    assert p.count("WindowGroupLimit") >= 4 and "Partial" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_bucketed_bronze_dedups_without_exchange(spark):
    from helpers import spark_rows
    from ledgerlake.operators.bronze import scan_bronze
    from ledgerlake.sinks.bronze import append_bucketed_facts
    from ledgerlake.sources.tables import read_table
    facts = read_table(spark, sf_dir("sf0.01"), "company_facts")
    spark.sql("DROP TABLE IF EXISTS bucketed_facts_test")
    half = facts.where("loaded_at < '2026-01-01'")
    rest = facts.where("loaded_at >= '2026-01-01'")
    assert append_bucketed_facts(spark, half, "bucketed_facts_test", buckets=8) == half.count()
    append_bucketed_facts(spark, rest, "bucketed_facts_test", buckets=8)
    table = spark.table("bucketed_facts_test")
    current = scan_bronze(table)
    assert "Exchange" not in plan(current)
    assert spark_rows(current) == spark_rows(scan_bronze(facts))
    spark.sql("DROP TABLE bucketed_facts_test")


@pytest.mark.parametrize("name", ["scan_bronze", "stage_facts", "fact_identity"])
def test_whole_dedup_sorts_and_hashes_after_its_shuffle(spark, name):
    steps = plan(getattr(jobs, name)(spark, sf_dir("sf0.01"))).split("Exchange")
    assert len(steps) == 2 and "Sort" not in steps[1] and "Aggregate" not in steps[1]


def test_dedup_sorts_by_hash_first(spark):
    assert "Sort [_hash" in plan(jobs.scan_bronze(spark, sf_dir("sf0.01")))
