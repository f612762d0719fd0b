"""Rebuild and store the three marts in full, then run every quality rule.

``dim_company`` and ``fct_financials`` are computed from bronze and written;
the annual mart is computed from the stored fact table, so the expensive
resolution runs once. The quality report reads the stored tables. Every
table is overwritten as a whole, so a rerun on unchanged input gives the
same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.bronze import detect_new_filings
from ledgerlake.operators.marts import fundamentals_annual
from ledgerlake.operators.quality import QualityInputs, failed_errors, quality_report
from ledgerlake.operators.staging import stage_submissions, stage_ticker_map
from ledgerlake.plans.fundamentals import company_dimension, fact_table
from ledgerlake.sinks.bronze import replace_table

MART_TABLES = ("dim_company", "fct_financials", "fundamentals_annual")


class QualityGateError(RuntimeError):
    """Raised after a build when an error-severity rule failed; carries the report."""

    def __init__(self, failures: list, report: DataFrame):
        super().__init__("quality rules failed: " + ", ".join(
            f"{r.check_name} {r.table_name} ({r.failures})" for r in failures))
        self.failures, self.report = failures, report


def mart_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}"


def build_marts(spark: SparkSession, facts: DataFrame, submissions: DataFrame,
                tickers: DataFrame, concept_map: DataFrame, out_dir: str,
                as_of: dt.date | None = None, fail_on_error: bool = True) -> DataFrame:
    """Write the dimension, the fact table and the annual mart; return the quality report.

    With ``fail_on_error`` a failed error-severity rule raises
    ``QualityGateError`` after the tables are written; warnings never fail.
    """
    replace_table(company_dimension(submissions), mart_path(out_dir, "dim_company"))
    dim = spark.read.parquet(mart_path(out_dir, "dim_company"))
    replace_table(fact_table(facts, submissions, concept_map), mart_path(out_dir, "fct_financials"))
    fct = spark.read.parquet(mart_path(out_dir, "fct_financials"))
    replace_table(fundamentals_annual(fct, dim), mart_path(out_dir, "fundamentals_annual"))
    mart = spark.read.parquet(mart_path(out_dir, "fundamentals_annual"))

    inputs = QualityInputs(
        stage_facts=None,
        stage_submissions=stage_submissions(submissions),
        stage_ticker_map=stage_ticker_map(tickers),
        dim_company=dim, fct_financials=fct, fundamentals_annual=mart,
        concept_map=concept_map, facts=facts)
    report = quality_report(inputs, as_of=as_of)
    report_path = mart_path(out_dir, "quality_report")
    replace_table(report, report_path)
    report = spark.read.parquet(report_path)
    if fail_on_error:
        failures = failed_errors(report)
        if failures:
            raise QualityGateError(failures, report)
    return report


def advance_filing_cursor(spark: SparkSession, facts: DataFrame, cursor_path: str) -> DataFrame:
    """Compare bronze's latest filing date with the stored cursor; store it when changed.

    Returns the one-row ``latest_filed, changed`` verdict. A missing cursor
    table counts as a NULL cursor.
    """
    try:
        row = spark.read.parquet(cursor_path).first()
        cursor = row.cursor if row is not None else None
    except AnalysisException:
        cursor = None
    verdict = detect_new_filings(facts, cursor).first()
    if verdict.changed:
        spark.createDataFrame([(verdict.latest_filed,)], "cursor date").write.mode(
            "overwrite").parquet(cursor_path)
    return spark.createDataFrame([tuple(verdict)], "latest_filed date, changed boolean")


def marts_available(spark: SparkSession, out_dir: str) -> bool:
    """Whether the annual mart has been built under ``out_dir``."""
    try:
        spark.read.parquet(mart_path(out_dir, "fundamentals_annual")).schema
        return True
    except AnalysisException:
        return False
