"""Staging views: typed, renamed bronze columns, one current row per issuer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import first_list_entry, numeric_cik


def stage_facts(current_facts: DataFrame, *also: str) -> DataFrame:
    """Rename and type current bronze facts; no row is dropped.

    ``current_facts`` is the output of ``scan_bronze`` (or any frame with the
    bronze columns). ``also`` names further columns to keep at the end.
    """
    return current_facts.select(
        F.col("cik").cast("bigint").alias("cik"),
        "taxonomy", "raw_tag", "unit",
        F.col("value").cast("double").alias("value"),
        F.col("fy").cast("int").alias("fiscal_year"),
        F.col("fp").alias("fiscal_period"),
        "form", "frame",
        F.col("accn").alias("accession_number"),
        F.col("start").cast("date").alias("period_start"),
        F.col("end").cast("date").alias("period_end"),
        F.col("filed").cast("date").alias("filed_date"), *also)


def current_submissions(submissions: DataFrame, *per: str) -> DataFrame:
    """Newest submissions row per issuer (and per value of the columns ``per``),
    issuer ids compared as numbers.

    Latest ``loaded_at`` wins; ties go to the greater name, then the greater
    ticker list, NULLs last. Output ``cik`` is numeric. Each issuer has one row
    per load, so no window partition grows with the fact volume.
    """
    keyed = submissions.withColumn("cik", numeric_cik(F.col("cik")))
    if "loaded_at" not in keyed.columns:
        keyed = keyed.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    w = Window.partitionBy("cik", *per).orderBy(F.col("loaded_at").desc_nulls_last(),
                                                F.col("name").desc_nulls_last(),
                                                F.col("tickers").desc_nulls_last())
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stage_submissions(submissions: DataFrame, *per: str) -> DataFrame:
    """One current row per issuer with its primary ticker and exchange.

    With ``per``, one row per issuer and value of those columns, which are kept.
    """
    cur = current_submissions(submissions, *per)
    return cur.select(
        "cik",
        F.col("name").alias("company_name"),
        first_list_entry(F.col("tickers")).alias("primary_ticker"),
        first_list_entry(F.col("exchanges")).alias("primary_exchange"),
        "tickers", "exchanges", "sic", "sic_description", "state_of_incorporation",
        "fiscal_year_end", *per)


def stage_ticker_map(ticker_map: DataFrame) -> DataFrame:
    """Ticker directory rows with upper-cased tickers; repeats kept."""
    cik = "cik_str" if "cik_str" in ticker_map.columns else "cik"
    return ticker_map.select(F.col(cik).cast("bigint").alias("cik"),
                             F.upper("ticker").alias("ticker"),
                             F.col("title").alias("company_title"))
