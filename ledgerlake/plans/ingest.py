"""One ingest run: documents and a universe request to bronze tables.

Steps: resolve the run's universe (and store it), quarantine the rejected
documents of every kind, append new or changed facts to bronze facts partitioned by
``fy``, upsert the universe issuers' submissions, replace the ticker
directory, and report the rows landed per table. Facts and submissions
carry ``loaded_at``, so the current state of bronze is always the newest
landed version and a rerun of the same run appends nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.joins import null_safe_equal
from ledgerlake.operators.ingest import (SUBMISSION_COLUMNS, fetched_submissions, ingest_facts,
                                         merged_submissions)
from ledgerlake.operators.staging import current_submissions
from ledgerlake.operators.universe import (resolve_universe, restrict_submissions_to_universe,
                                           save_universe)
from ledgerlake.schemas import FACT_COLUMNS
from ledgerlake.sinks.bronze import (append_bucketed_facts, append_partitioned, append_rows,
                                     conform_facts, conform_submissions, conform_tickers,
                                     replace_table, report_rejects)
from ledgerlake.sources.documents import (flatten_company_facts, read_submissions,
                                          read_ticker_map, rejected_documents)


@dataclass(frozen=True)
class BronzePaths:
    """Where one lakehouse keeps its bronze tables and run artefacts."""

    root: str

    @property
    def facts(self) -> str:
        return f"{self.root}/company_facts"

    @property
    def submissions(self) -> str:
        return f"{self.root}/submissions"

    @property
    def tickers(self) -> str:
        return f"{self.root}/ticker_map"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def universe(self, run_id: int) -> str:
        return f"{self.root}/universe/run_id={run_id}"


def submissions_to_append(current: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetched issuer rows whose merged values differ from the issuer's current row."""
    merged = merged_submissions(current, fetched)
    cur = current_submissions(current).select(*SUBMISSION_COLUMNS)
    return merged.join(cur, null_safe_equal(merged, cur, SUBMISSION_COLUMNS), "left_anti")


def landed_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """What earlier runs have written to ``path``, or None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def with_landed(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """``table`` and the rows that earlier runs appended at ``path``."""
    landed = landed_rows(spark, path)
    return table if landed is None else table.unionByName(landed.select(*table.columns))


def quarantine_documents(spark: SparkSession, responses: DataFrame, path: str) -> int:
    """Keep the rejected documents of every endpoint at ``path``, each once over all runs.

    Returns how many were added.
    """
    rejected = rejected_documents(responses)
    known = landed_rows(spark, path)
    if known is not None:
        rejected = rejected.join(known.select("response_id"), "response_id", "left_anti")
    return append_rows(rejected, path)


def unfit_rows(responses: DataFrame) -> DataFrame:
    """How many rows of valid documents lack a required field of their bronze table.

    One row per table: ``table_name, rows, unfit``.
    """
    tables = {"company_facts": conform_facts(flatten_company_facts(responses)),
              "submissions": conform_submissions(read_submissions(responses)),
              "ticker_map": conform_tickers(read_ticker_map(responses))}
    counts = [fit.select(F.lit(0).alias("unfit")).unionByName(unfit.select(F.lit(1).alias("unfit")))
              .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("unfit"), F.lit(0)).alias("unfit"))
              .select(F.lit(name).alias("table_name"), "rows", "unfit")
              for name, (fit, unfit) in tables.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def next_load_time(*tables: DataFrame) -> dt.datetime:
    """The time to stamp a load with: now, or just after the latest load where that is later.

    The newest landed row of a fact counts, so a load must never look older than the
    rows it replaces, whatever the machine's clock says.
    """
    latest = [t.agg(F.unix_micros(F.max("loaded_at"))).first()[0] for t in tables]
    now = dt.datetime.now(dt.timezone.utc)
    return max([now, *[dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=us + 1)
                       for us in latest if us is not None]])


def run_ingest(spark: SparkSession, responses: DataFrame, requests: DataFrame,
               ticker_map: DataFrame, bronze_facts: DataFrame, bronze_submissions: DataFrame,
               paths: BronzePaths, run_id: int, loaded_at: dt.datetime | None = None,
               strict: bool = False, facts_table: str | None = None) -> DataFrame:
    """Run one ingest and return ``table_name, rows_landed``.

    ``bronze_facts`` and ``bronze_submissions`` are the current bronze tables
    (with ``loaded_at``); new rows are appended under ``paths``, or, for
    facts, to the bucketed catalog table ``facts_table`` when given. The
    universe is resolved non-strictly by default: unknown tickers are skipped.
    """
    loaded_at = loaded_at or next_load_time(bronze_facts, bronze_submissions)
    stamp = F.lit(loaded_at).cast("timestamp")

    universe = resolve_universe(requests, ticker_map, run_id, strict=strict)
    save_universe(universe, paths.universe(run_id))
    universe = spark.read.parquet(paths.universe(run_id))

    quarantine_documents(spark, responses, paths.quarantine)

    facts = ingest_facts(responses, universe, bronze_facts).select(*FACT_COLUMNS)
    stamped = facts.withColumn("loaded_at", stamp)
    if facts_table:
        landed_facts = append_bucketed_facts(spark, stamped, facts_table)
    else:
        landed_facts = append_partitioned(stamped, paths.facts)

    fetched = restrict_submissions_to_universe(fetched_submissions(responses), universe)
    subs, rejects = conform_submissions(submissions_to_append(bronze_submissions, fetched))
    report_rejects(rejects, "submissions")
    landed_subs = append_rows(subs.withColumn("loaded_at", stamp), paths.submissions)

    tickers, rejects = conform_tickers(ticker_map)
    report_rejects(rejects, "ticker directory")
    landed_tickers = replace_table(tickers, paths.tickers)

    return spark.createDataFrame(
        [("company_facts", landed_facts), ("submissions", landed_subs),
         ("ticker_map", landed_tickers)], "table_name string, rows_landed bigint")
