"""Filings that issuers list but bronze has no facts of, and requests to fetch them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.joins import bounded_broadcast
from ledgerlake.functions.text import padded_cik

FILING_COLUMNS = ["cik", "accession_number", "form", "filing_date", "primary_document"]


def unfetched_filings(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Listed filings whose accession number no fact in bronze has.

    ``filings`` are rows of ``recent_filings`` with their response's ``fetched_at``; the
    latest fetch of a filing counts. Forms that bronze has no fact of carry none and
    are left out; a filing without a form stays. A late filing is found however old
    it is, as only its accession number counts.
    """
    w = Window.partitionBy("cik", "accession_number").orderBy(
        F.col("fetched_at").desc_nulls_last(), F.col("response_id").desc(), F.col("position").asc())
    listed = (filings.where(F.col("accession_number").isNotNull())
              .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*FILING_COLUMNS))
    landed = facts.select(F.col("accn").alias("accession_number")).distinct()
    forms = bounded_broadcast(facts.select("form").where("form IS NOT NULL").distinct()
                              .withColumnRenamed("form", "_form"))
    missing = listed.join(landed, "accession_number", "left_anti")
    return (missing.join(forms, F.col("form") == F.col("_form"), "left")
            .where(F.col("form").isNull() | F.col("_form").isNotNull()).select(*FILING_COLUMNS))


def ingest_requests(unfetched: DataFrame) -> DataFrame:
    """One request per filing, naming the company-facts document that holds its facts.

    ``request_key`` is the accession number: a filing that is requested again has the
    same key, so a requester can tell which ones it has already made.
    """
    path = F.concat(F.lit("companyfacts/CIK"), padded_cik(F.col("cik")), F.lit(".json"))
    return unfetched.select(F.col("accession_number").alias("request_key"), "cik",
                            F.lit("companyfacts").alias("endpoint"), path.alias("path"))
