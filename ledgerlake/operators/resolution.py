"""Restatement resolution: one authoritative value per issuer, year, period, concept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAIN = ["cik", "fiscal_year", "fiscal_period", "standard_concept"]

# Preference among competing values of one grain. USD first; then the latest
# filing, so an amendment beats its original; then the greatest accession;
# the latest period end and earliest start; the map's priority; tag, unit and
# form ascending; the largest value. NULLs sort last in every key.
def authority_order() -> list:
    return [
        (F.col("unit") == "USD").desc_nulls_last(),
        F.col("filed_date").desc_nulls_last(),
        F.col("accession_number").desc_nulls_last(),
        F.col("period_end").desc_nulls_last(),
        F.col("period_start").asc_nulls_last(),
        F.col("priority").asc_nulls_last(),
        F.col("raw_tag").asc_nulls_last(),
        F.col("unit").asc_nulls_last(),
        F.col("form").asc_nulls_last(),
        F.col("value").desc_nulls_last(),
    ]


AUTHORITATIVE_COLUMNS = ["cik", "fiscal_year", "fiscal_period", "standard_concept", "unit",
                         "value", "form", "period_start", "period_end", "filed_date", "raw_tag",
                         "accession_number"]


def authoritative_facts(normalized: DataFrame) -> DataFrame:
    """The winning normalized row per grain; rows without year or period are dropped.

    Planned as a windowed top-1 whose partial step runs before the shuffle,
    so a grain with many competing rows is cut down on each map task.
    """
    dated = normalized.where(F.col("fiscal_year").isNotNull() & F.col("fiscal_period").isNotNull())
    w = Window.partitionBy(*GRAIN).orderBy(*authority_order())
    top = dated.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return top.select(*AUTHORITATIVE_COLUMNS)


# Which candidate counts as first reported: the earliest filing (NULL last),
# then the smallest accession, priority and tag, then the largest value.
def original_order() -> list:
    return [
        F.col("filed_date").asc_nulls_last(),
        F.col("accession_number").asc_nulls_last(),
        F.col("priority").asc_nulls_last(),
        F.col("raw_tag").asc_nulls_last(),
        F.col("value").desc_nulls_last(),
    ]


def restated_values(normalized: DataFrame, authoritative: DataFrame) -> DataFrame:
    """Grains whose authoritative value differs from the value first reported.

    Candidates share the winner's grain, unit and period (NULLs equal). The
    winner has one row per grain, so the join to it never fans out.
    """
    period = ["unit", "period_start", "period_end"]
    winners = authoritative.select(
        *GRAIN, *[F.col(c).alias(f"_w_{c}") for c in period],
        F.col("value").alias("final_value"), F.col("accession_number").alias("final_accn"))
    dated = normalized.where(F.col("fiscal_year").isNotNull() & F.col("fiscal_period").isNotNull())
    cond = [dated[c] == winners[c] for c in GRAIN] + [
        dated[c].eqNullSafe(winners[f"_w_{c}"]) for c in period]
    cands = dated.join(winners, cond, "inner").select(
        *[dated[c] for c in GRAIN], "filed_date", "accession_number", "priority", "raw_tag",
        dated["value"], "final_value", "final_accn")
    w = Window.partitionBy(*GRAIN).orderBy(*original_order())
    first = cands.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    changed = first.where(~F.col("value").eqNullSafe(F.col("final_value")))
    return changed.select(
        *GRAIN, F.col("value").alias("original_value"),
        F.col("accession_number").alias("original_accn"), "final_value", "final_accn",
        (F.col("final_value") - F.col("value")).alias("change"))


def restatement_history(normalized: DataFrame) -> DataFrame:
    """Every value a grain had over successive filings, numbered in filing order.

    The candidates of a grain share the unit and period of its authoritative value
    (NULLs equal). Each filing counts once, with its preferred candidate, so repeated
    loads and synonym tags add no versions. ``change`` is the difference from the
    version before, NULL for the first. All steps group by the grain or finer, so one
    shuffle serves them.
    """
    period = F.struct("unit", "period_start", "period_end")
    dated = (normalized.where(F.col("fiscal_year").isNotNull() & F.col("fiscal_period").isNotNull())
             .repartition(*GRAIN))
    preferred = Window.partitionBy(*GRAIN).orderBy(*authority_order())
    same = (dated.withColumn("_period", F.first(period).over(preferred))
            .where(period.eqNullSafe(F.col("_period"))))
    filing = Window.partitionBy(*GRAIN, "accession_number").orderBy(*authority_order())
    versions = same.withColumn("_rn", F.row_number().over(filing)).where("_rn = 1")
    in_order = Window.partitionBy(*GRAIN).orderBy(F.col("filed_date").asc_nulls_first(),
                                                  F.col("accession_number").asc())
    return versions.select(
        *GRAIN, F.row_number().over(in_order).alias("version"), "accession_number", "filed_date",
        "form", "unit", "value", (F.col("value") - F.lag("value").over(in_order)).alias("change"))
