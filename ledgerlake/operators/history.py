"""The company dimension with history, and facts keyed to the version of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date
from ledgerlake.functions.keys import company_key
from ledgerlake.operators.company import VALID_FROM, dim_company
from ledgerlake.operators.staging import stage_submissions

ATTRIBUTES = ["ticker", "name", "sic", "industry", "fiscal_year_end", "state"]


def company_versions(submissions: DataFrame) -> DataFrame:
    """One row per version of an issuer's attributes, valid in ``valid_from <= day < valid_to``.

    The snapshots of an issuer are its current rows at the end of each load day
    (UTC). Successive equal snapshots form one version; a return to earlier values
    starts a new one. The first version reaches back to 1900, as the state before
    the first load is unknown. Repeated loads change nothing.
    """
    daily = submissions.withColumn("_day", utc_date(F.col("loaded_at")))
    staged = stage_submissions(daily, "_day")
    snapshots = dim_company(staged, "_day").select("cik", *ATTRIBUTES, "_day")
    w = Window.partitionBy("cik").orderBy("_day")
    now = F.struct(*ATTRIBUTES)
    starts = (snapshots.withColumn("_number", F.row_number().over(w))
              .withColumn("_changed", ~now.eqNullSafe(F.lag(now).over(w)))
              .where("_number = 1 OR _changed"))
    dated = starts.withColumn("valid_from", F.when(F.col("_number") == 1, F.lit(VALID_FROM))
                              .otherwise(F.col("_day")))
    valid_to = F.lead("valid_from").over(Window.partitionBy("cik").orderBy("valid_from"))
    return dated.select(company_key(F.col("cik"), F.col("valid_from")).alias("company_key"), "cik",
                        *ATTRIBUTES, "valid_from", valid_to.alias("valid_to"),
                        valid_to.isNull().alias("is_current"))


def with_version_key(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """``facts`` with the ``company_key`` of the version current when they were filed.

    Facts without a filing date get the current version, those of issuers without
    metadata NULL. Versions don't overlap, so no fact is repeated.
    """
    v = versions.select(F.col("cik").alias("_cik"), F.col("company_key").alias("_key"),
                        "valid_from", "valid_to", "is_current")
    filed = F.col("filed_date")
    held = F.when(filed.isNull(), F.col("is_current")).otherwise(
        (F.col("valid_from") <= filed) & (F.col("valid_to").isNull() | (filed < F.col("valid_to"))))
    joined = facts.join(v, (F.col("cik") == F.col("_cik")) & held, "left")
    return joined.select(*[F.col("_key").alias(c) if c == "company_key" else F.col(c)
                           for c in facts.columns])


def company_history(versions: DataFrame, keyed_facts: DataFrame) -> DataFrame:
    """``versions`` with the number of ``keyed_facts`` that point at each."""
    counts = keyed_facts.groupBy("company_key").agg(F.count(F.lit(1)).alias("facts"))
    return versions.join(counts, "company_key", "left").withColumn(
        "facts", F.coalesce("facts", F.lit(0).cast("bigint")))
