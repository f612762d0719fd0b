import os

from conftest import sf_dir
from ledgerlake import cli


def test_query_and_build(spark, scratch):
    assert "fundamentals_annual" in cli.available_queries()
    out = os.path.join(scratch, "mart")
    assert cli.main(["query", "fundamentals_annual", "--tables", sf_dir("sf0.001"),
                     "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    marts = os.path.join(scratch, "marts")
    assert cli.main(["build", "--tables", sf_dir("sf0.001"), "--out", marts]) == 0
    assert cli.main(["build", "--tables", sf_dir("sf0.001"), "--out", marts, "--strict"]) in (0, 1)


def test_marts_available_and_rebuild_is_stable(spark, scratch):
    from helpers import spark_rows
    from ledgerlake.plans import jobs
    from ledgerlake.plans.build import QualityGateError, marts_available
    out = os.path.join(scratch, "marts")
    assert not marts_available(spark, out)
    first = spark_rows(jobs.build_marts(spark, sf_dir("sf0.001"), out))
    mart1 = spark_rows(spark.read.parquet(os.path.join(out, "fundamentals_annual")))
    assert marts_available(spark, out)
    second = spark_rows(jobs.build_marts(spark, sf_dir("sf0.001"), out))
    mart2 = spark_rows(spark.read.parquet(os.path.join(out, "fundamentals_annual")))
    assert first == second and mart1 == mart2 and len(first) == 29
    failing = [r for r in first if r[2] == "error" and not r[4]]
    if failing:
        try:
            jobs.build_marts(spark, sf_dir("sf0.001"), out, fail_on_error=True)
            raise AssertionError("an error rule failed but the build passed")
        except QualityGateError as err:
            assert err.failures
        assert marts_available(spark, out)


def test_repeated_ingest_lands_no_facts(spark, scratch):
    lake = os.path.join(scratch, "lake")
    command = ["ingest", "--tables", sf_dir("sf0.001"), "--lake", lake]
    assert cli.main(command) == 0
    first = spark.read.parquet(os.path.join(lake, "company_facts")).count()
    rejected = spark.read.parquet(os.path.join(lake, "quarantine")).count()
    assert first > 0 and rejected > 0
    assert cli.main(command) == 0
    assert spark.read.parquet(os.path.join(lake, "company_facts")).count() == first
    assert spark.read.parquet(os.path.join(lake, "quarantine")).count() == rejected
