"""Data-quality checks. Each check returns its offending rows (empty = pass);
``quality_report`` turns them into one pass/fail line per rule.

The checks are plain aggregates and anti joins over the staged tables and
marts; one ``count_if`` pass per table serves all its not-null rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.bronze import current_null_counts
from ledgerlake.operators.concepts import check_concept_map, unmapped_revenue_tags
from ledgerlake.schemas import CONCEPTS

NOT_NULL_RULES = [
    ("stage_facts", ["cik", "raw_tag", "value", "taxonomy"]),
    ("stage_submissions", ["cik", "company_name"]),
    ("stage_ticker_map", ["cik", "ticker"]),
    ("dim_company", ["company_key", "cik", "is_current"]),
    ("fct_financials", ["financial_key", "cik", "standard_concept", "value"]),
    ("fundamentals_annual", ["cik", "fiscal_year"]),
]

UNIQUE_KEYS = [
    ("stage_submissions", "cik"),
    ("stage_ticker_map", "ticker"),
    ("dim_company", "company_key"),
    ("fct_financials", "financial_key"),
]

WARN_CHECKS = {"range", "freshness", "unmapped_revenue_tags"}


@dataclass
class QualityInputs:
    """The tables the rules read. ``facts`` is bronze.

    ``stage_facts`` may be None: its NULL counts are then taken from bronze
    directly, deduplicating only identities that have NULL rows.
    """

    stage_facts: DataFrame | None
    stage_submissions: DataFrame
    stage_ticker_map: DataFrame
    dim_company: DataFrame
    fct_financials: DataFrame
    fundamentals_annual: DataFrame
    concept_map: DataFrame
    facts: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def check_not_null(q: QualityInputs) -> DataFrame:
    """One row per rule: ``table_name, column_name, failures`` (NULL count)."""
    parts = []
    for table, cols in NOT_NULL_RULES:
        if table == "stage_facts" and q.stage_facts is None:
            staged_names = {"cik": "cik", "raw_tag": "raw_tag", "value": "value",
                            "taxonomy": "taxonomy"}
            counts = current_null_counts(q.facts, [staged_names[c] for c in cols])
            parts.append(counts.select(F.lit(table).alias("table_name"), "column_name",
                                       "failures"))
            continue
        counts = q.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
            for c in cols])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.column_name",
                                    "r.failures"))
    return reduce(DataFrame.unionByName, parts)


def check_unique(q: QualityInputs) -> DataFrame:
    """Repeated non-NULL values of the single-column keys, with occurrences."""
    parts = []
    for table, col in UNIQUE_KEYS:
        dup = (q.table(table).where(F.col(col).isNotNull()).groupBy(col).count()
               .where("count > 1"))
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                F.col(col).cast("string").alias("value"),
                                F.col("count").alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)


def check_grain(mart: DataFrame) -> DataFrame:
    """Issuer-year keys (NULLs grouped) that occur more than once in the mart."""
    return (mart.groupBy("cik", "fiscal_year").count().where("count > 1")
            .select("cik", "fiscal_year", F.col("count").alias("occurrences")))


def check_accepted_values(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Concepts outside the five and current flags outside true/false (NULL passes)."""
    concept = (fct.where(F.col("standard_concept").isNotNull()
                         & ~F.col("standard_concept").isin(*CONCEPTS))
               .groupBy("standard_concept").count()
               .select(F.lit("fct_financials").alias("table_name"),
                       F.lit("standard_concept").alias("column_name"),
                       F.col("standard_concept").alias("value"),
                       F.col("count").alias("occurrences")))
    flag = F.col("is_current").cast("string")
    current = (dim.where(F.col("is_current").isNotNull() & ~flag.isin("true", "false"))
               .groupBy(flag.alias("value")).count()
               .select(F.lit("dim_company").alias("table_name"),
                       F.lit("is_current").alias("column_name"), "value",
                       F.col("count").alias("occurrences")))
    return concept.unionByName(current)


def check_relationships(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose issuer is NULL or missing from the dimension."""
    known = dim.select("cik").where(F.col("cik").isNotNull()).distinct()
    orphans = fct.join(known, "cik", "left_anti")
    return orphans.select("financial_key", "cik")


def check_range(mart: DataFrame, low: float = -10.0, high: float = 10.0) -> DataFrame:
    """Company-years with a net margin outside [low, high]; the rows stay in the mart."""
    bad = mart.where(F.col("net_margin").isNotNull()
                     & ((F.col("net_margin") < low) | (F.col("net_margin") > high)))
    return bad.select("cik", "fiscal_year", "net_margin")


def check_freshness(mart: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row: the mart's latest fiscal year (0 when empty) against year(as_of) - 2."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    latest = mart.agg(F.coalesce(F.max("fiscal_year"), F.lit(0)).cast("int")
                      .alias("latest_fiscal_year"))
    min_year = F.lit(as_of.year - 2).cast("int")
    return latest.select("latest_fiscal_year", min_year.alias("min_year"),
                         (F.col("latest_fiscal_year") >= min_year).alias("passed"))


def _line(check: str, table: str, failures: Column) -> list[Column]:
    severity = "warn" if check in WARN_CHECKS else "error"
    return [F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
            F.lit(severity).alias("severity"), failures.cast("bigint").alias("failures")]


def quality_report(q: QualityInputs, as_of: dt.date | None = None,
                   range_low: float = -10.0, range_high: float = 10.0) -> DataFrame:
    """One line per rule: ``check_name, table_name, severity, failures, passed``."""
    spark: SparkSession = q.fct_financials.sparkSession
    lines = []
    nn = check_not_null(q)
    lines.append(nn.select(F.lit("not_null").alias("check_name"),
                           F.concat_ws(".", "table_name", "column_name").alias("table_name"),
                           F.lit("error").alias("severity"), "failures"))
    uniq = check_unique(q)
    for table, col in UNIQUE_KEYS:
        n = uniq.where((F.col("table_name") == table) & (F.col("column_name") == col))
        lines.append(n.agg(F.count(F.lit(1)).alias("n")).select(
            *_line("unique", f"{table}.{col}", F.col("n"))))
    lines.append(check_grain(q.fundamentals_annual).agg(F.count(F.lit(1)).alias("n"))
                 .select(*_line("grain", "fundamentals_annual", F.col("n"))))
    acc = check_accepted_values(q.fct_financials, q.dim_company)
    for table, col in [("fct_financials", "standard_concept"), ("dim_company", "is_current")]:
        n = acc.where((F.col("table_name") == table) & (F.col("column_name") == col))
        lines.append(n.agg(F.count(F.lit(1)).alias("n")).select(
            *_line("accepted_values", f"{table}.{col}", F.col("n"))))
    lines.append(check_relationships(q.fct_financials, q.dim_company)
                 .agg(F.count(F.lit(1)).alias("n"))
                 .select(*_line("relationships", "fct_financials", F.col("n"))))
    lines.append(check_range(q.fundamentals_annual, range_low, range_high)
                 .agg(F.count(F.lit(1)).alias("n"))
                 .select(*_line("range", "fundamentals_annual", F.col("n"))))
    lines.append(check_freshness(q.fundamentals_annual, as_of).select(
        *_line("freshness", "fundamentals_annual",
               F.when(F.col("passed"), 0).otherwise(1))))
    lines.append(unmapped_revenue_tags(q.facts, q.concept_map).agg(F.count(F.lit(1)).alias("n"))
                 .select(*_line("unmapped_revenue_tags", "stage_facts", F.col("n"))))
    lines.append(check_concept_map(q.concept_map).agg(F.count(F.lit(1)).alias("n"))
                 .select(*_line("concept_map", "concept_map", F.col("n"))))
    report = reduce(DataFrame.unionByName, lines)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_errors(report: DataFrame) -> list:
    """The error-severity lines that did not pass (collected; at most 29 rows)."""
    return report.where((F.col("severity") == "error") & ~F.col("passed")).collect()


def table_stats(facts: DataFrame, submissions: DataFrame, tickers: DataFrame,
                mart: DataFrame) -> DataFrame:
    """Row counts of the bronze tables and the mart, with the mart's latest year."""
    def bronze(name, df):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(None).cast("int").alias("latest_fiscal_year"))
    m = mart.agg(F.count(F.lit(1)).alias("row_count"),
                 F.coalesce(F.max("fiscal_year"), F.lit(0)).cast("int").alias("latest_fiscal_year"))
    return (bronze("company_facts", facts).unionByName(bronze("submissions", submissions))
            .unionByName(bronze("ticker_map", tickers))
            .unionByName(m.select(F.lit("fundamentals_annual").alias("table_name"), "row_count",
                                  "latest_fiscal_year")))
