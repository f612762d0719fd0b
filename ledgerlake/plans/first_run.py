"""From nothing to stored marts: the first run of a new installation.

Bronze starts empty and is built from the fetched documents alone. Every table is written
as a whole, so a second run over the same input leaves all as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.bronze import newest_landed
from ledgerlake.operators.ingest import fetched_submissions
from ledgerlake.operators.universe import (resolve_universe, restrict_submissions_to_universe, restrict_to_universe,
                                           save_universe)
from ledgerlake.plans.build import build_marts, mart_path
from ledgerlake.plans.ingest import BronzePaths, quarantine_documents
from ledgerlake.schemas import FACT_COLUMNS
from ledgerlake.sinks.bronze import conform_facts, conform_submissions, conform_tickers, replace_table, report_rejects
from ledgerlake.sources.documents import flatten_valid_company_facts, split_documents


def first_run(spark: SparkSession, responses: DataFrame, requests: DataFrame, ticker_map: DataFrame,
              concept_map: DataFrame, lake: str, run_id: int | None = None, fail_on_error: bool = True) -> DataFrame:
    """Build bronze, the marts and their quality report below ``lake``; returns the annual mart.

    The universe is that of ``run_id``, or of all requests together; unknown tickers are
    skipped. ``lake`` gets the universe, quarantined documents, the three bronze tables,
    ``rows_landed`` and, below ``marts``, the dimension, fact table, annual mart and
    report. With ``fail_on_error`` a failed quality rule raises once all is stored.
    """
    paths = BronzePaths(lake.rstrip("/"))
    name = paths.universe(run_id) if run_id is not None else f"{paths.root}/universe/all"
    save_universe(resolve_universe(requests, ticker_map, run_id, strict=False), name)
    universe = spark.read.parquet(name)
    quarantine_documents(spark, responses, paths.quarantine)

    valid, _rejected = split_documents(responses, "companyfacts")
    flat = flatten_valid_company_facts(valid, extra=("fetched_at",)).withColumnRenamed("fetched_at", "loaded_at")
    facts = newest_landed(restrict_to_universe(flat.select(*FACT_COLUMNS, "loaded_at"), universe))
    submissions = restrict_submissions_to_universe(fetched_submissions(responses), universe).withColumnRenamed(
        "fetched_at", "loaded_at")
    landed = []
    for table, rows, conform, path in (("company_facts", facts, conform_facts, paths.facts),
                                       ("submissions", submissions, conform_submissions, paths.submissions),
                                       ("ticker_map", ticker_map, conform_tickers, paths.tickers)):
        seen = Observation(f"unfit {table}")
        fit, unfit = conform(rows, *[c for c in ("loaded_at",) if c in rows.columns], seen=seen)
        landed.append((table, replace_table(fit, path)))
        if seen.get["unfit"]:
            report_rejects(unfit, table)
    replace_table(spark.createDataFrame(landed, "table_name string, rows_landed bigint"), f"{paths.root}/rows_landed")

    marts = f"{paths.root}/marts"
    build_marts(spark, spark.read.parquet(paths.facts), spark.read.parquet(paths.submissions), ticker_map, concept_map,
                marts, fail_on_error=fail_on_error)
    return spark.read.parquet(mart_path(marts, "fundamentals_annual"))
