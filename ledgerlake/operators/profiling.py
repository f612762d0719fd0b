"""Approximate profiles for benchmarks and map coverage at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.joins import bounded_broadcast
from ledgerlake.schemas import CONCEPTS

# percentile_approx accuracy: relative rank error 1/accuracy, well inside 1%.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation for distinct issuer counts.
DISTINCT_RSD = 0.01


def industry_ratio_quantiles(mart: DataFrame) -> DataFrame:
    """Per industry and year: net margin p10/p50/p90 and ROE median, with exact ``n``.

    Built from mergeable quantile sketches, so each task summarises its rows
    before the shuffle.
    """
    rows = mart.where(F.col("industry").isNotNull())
    q = F.percentile_approx("net_margin", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy("industry", "fiscal_year").agg(
        F.count("net_margin").alias("n"), q.alias("_q"),
        F.percentile_approx("roe", 0.5, QUANTILE_ACCURACY).alias("roe_p50"))
    return agg.where("n > 0").select(
        "industry", "fiscal_year", "n", F.col("_q")[0].alias("net_margin_p10"),
        F.col("_q")[1].alias("net_margin_p50"), F.col("_q")[2].alias("net_margin_p90"),
        "roe_p50")


def tag_coverage_approx(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Per taxonomy and tag: approximate distinct issuers, exact rows, and whether mapped."""
    per_tag = facts.groupBy("taxonomy", "raw_tag").agg(
        F.approx_count_distinct("cik", DISTINCT_RSD).alias("issuers"),
        F.count(F.lit(1)).alias("rows"))
    mapped = concept_map.select("taxonomy", "raw_tag").distinct().withColumn("mapped", F.lit(True))
    out = per_tag.join(bounded_broadcast(mapped), ["taxonomy", "raw_tag"], "left")
    return out.select("taxonomy", "raw_tag", F.greatest("issuers", F.lit(1)).alias("issuers"),
                      "rows", F.coalesce("mapped", F.lit(False)).alias("mapped"))


def concept_coverage(mart: DataFrame) -> DataFrame:
    """Per fiscal year: issuers in the mart, how many report each concept, and all five.

    Shows where the concept map leaves the mart incomplete; one partial and
    one final aggregate over the mart.
    """
    complete = None
    for c in CONCEPTS:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return mart.where(F.col("fiscal_year").isNotNull()).groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("issuers"),
        *[F.count(c).alias(f"with_{c}") for c in CONCEPTS],
        F.count_if(complete).alias("complete"))


def stale_issuers(facts: DataFrame, as_of, max_age_days: int = 400) -> DataFrame:
    """Issuers whose latest filing in bronze is older than ``as_of`` minus ``max_age_days``.

    ``latest_filed`` is the latest non-NULL ``filed``; issuers with no dated
    fact are listed with NULL. ``age_days`` counts from ``latest_filed`` to
    ``as_of``. Partial aggregation per task keeps a hot issuer to one row.
    """
    latest = facts.groupBy("cik").agg(F.max("filed").alias("latest_filed"))
    ref_date = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    age = F.datediff(ref_date.cast("date"), F.col("latest_filed"))
    return (latest.withColumn("age_days", age)
            .where(F.col("latest_filed").isNull() | (F.col("age_days") > max_age_days))
            .select("cik", "latest_filed", F.col("age_days").cast("int").alias("age_days")))
