"""What every load of bronze facts changed in the authoritative values.

A load is a UTC day on which rows landed. Rather than resolving all values anew for
every load, each fact becomes versions that were valid from one load to another, and a
value is looked at only on the days on which one of its candidates came or went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date
from ledgerlake.functions.joins import broadcast_if, is_small
from ledgerlake.operators.resolution import GRAIN, authority_order
from ledgerlake.operators.staging import stage_facts
from ledgerlake.schemas import FACT_IDENTITY


def landed_versions(facts: DataFrame) -> DataFrame:
    """Each fact as bronze held it over time: valid in ``known_from <= load < known_to``.

    Of the rows of a fact identity that landed on one day, the newest counts. A repeated
    landing without a difference starts no version.
    """
    content = ["filed", "value", "fy", "form"]
    newest = (facts.groupBy(*FACT_IDENTITY, utc_date(F.col("loaded_at")).alias("known_from"))
              .agg(F.max(F.struct("loaded_at", *content)).alias("_landed"))
              .select(*FACT_IDENTITY, "known_from", F.struct(*[f"_landed.{c}" for c in content]).alias("_now")))
    in_order = Window.partitionBy(*FACT_IDENTITY).orderBy("known_from")
    changed = (newest.withColumn("_before", F.lag("_now").over(in_order))
               .where(~F.col("_now").eqNullSafe(F.col("_before"))))
    return changed.select(*FACT_IDENTITY, "_now.*", "known_from",
                          F.lead("known_from").over(in_order).alias("known_to"))


def fact_changes(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Per load, the company figures that appeared or took another value or unit.

    A figure is an issuer's value of a standard concept in a fiscal year and period, as
    ``authoritative_facts`` resolves it. ``old_value`` and ``old_unit`` are those after
    the load before, NULL for a figure that wasn't there. Late filings that don't win and
    repeated landings give no row. A figure that loses its last candidate, because the
    fact moved to another fiscal year, gives none either.
    """
    small = is_small(concept_map)
    rules = concept_map.select("raw_tag", "taxonomy", "standard_concept", "sign", "priority")
    tags = broadcast_if(rules.select("raw_tag", "taxonomy").distinct(), small)
    versions = stage_facts(landed_versions(facts.join(tags, ["raw_tag", "taxonomy"], "left_semi")),
                           "known_from", "known_to")
    grain = Window.partitionBy(*GRAIN)
    candidates = (versions.where(F.col("fiscal_year").isNotNull() & F.col("fiscal_period").isNotNull())
                  .join(broadcast_if(rules, small), ["raw_tag", "taxonomy"])
                  .withColumn("value", F.col("value") * F.col("sign"))
                  .select(*GRAIN, "known_from", "known_to", F.struct(
                      F.row_number().over(grain.orderBy(*authority_order())).alias("rank"),
                      "value", "unit", "accession_number", "filed_date").alias("best")))
    days = candidates.select(*GRAIN, F.explode(F.array("known_from", "known_to")).alias("load_date")
                             ).where("load_date IS NOT NULL").distinct()
    # Candidates that stay need only a running minimum; the few replaced ones meet the days they lasted.
    staying = (candidates.where("known_to IS NULL").groupBy(*GRAIN, F.col("known_from").alias("load_date"))
               .agg(F.min("best").alias("staying")))
    replaced = (candidates.where("known_to IS NOT NULL").join(days, GRAIN)
                .where("known_from <= load_date AND load_date < known_to")
                .groupBy(*GRAIN, "load_date").agg(F.min("best").alias("replaced")))
    in_order = grain.orderBy("load_date")
    states = (days.join(staying, [*GRAIN, "load_date"], "left").join(replaced, [*GRAIN, "load_date"], "left")
              .withColumn("now", F.least(F.min("staying").over(in_order), "replaced"))
              .withColumn("old", F.lag("now").over(in_order)))
    differs = F.col("old").isNull() | ~(F.col("now.value").eqNullSafe(F.col("old.value"))
                                        & F.col("now.unit").eqNullSafe(F.col("old.unit")))
    return states.where(F.col("now").isNotNull() & differs).select(
        "load_date", *GRAIN, "now.value", "now.unit", "now.accession_number", "now.filed_date",
        F.col("old.value").alias("old_value"), F.col("old.unit").alias("old_unit"))
