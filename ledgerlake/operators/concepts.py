"""Tag-to-concept mapping: normalization, labelling and checks of the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.joins import bounded_broadcast, broadcast_if, is_small
from ledgerlake.operators.bronze import scan_bronze
from ledgerlake.operators.staging import stage_facts
from ledgerlake.schemas import CONCEPTS

# The default rules every map must contain: us-gaap tag and its concept, sign +1.
DEFAULT_RULES = [
    ("RevenueFromContractWithCustomerExcludingAssessedTax", "revenue"),
    ("RevenueFromContractWithCustomerIncludingAssessedTax", "revenue"),
    ("Revenues", "revenue"),
    ("SalesRevenueNet", "revenue"),
    ("NetIncomeLoss", "net_income"),
    ("ProfitLoss", "net_income"),
    ("Assets", "total_assets"),
    ("StockholdersEquity", "total_equity"),
    ("StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest", "total_equity"),
    ("Liabilities", "total_liabilities"),
]


def mapped_current_facts(facts: DataFrame, concept_map: DataFrame,
                         small_map: bool | None = None) -> DataFrame:
    """Current bronze facts restricted to tags the map covers (before the dedup).

    The identity includes tag and taxonomy, so filtering by the map commutes
    with the newest-version dedup; filtering first keeps unmapped tags, the
    bulk of all facts, out of the shuffle.
    """
    small = is_small(concept_map) if small_map is None else small_map
    keys = broadcast_if(concept_map.select("raw_tag", "taxonomy").distinct(), small)
    return scan_bronze(facts.join(keys, ["raw_tag", "taxonomy"], "left_semi"))


def normalize_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Staged facts joined to the map on exact ``raw_tag`` and ``taxonomy``.

    ``value`` is multiplied by the rule's sign. A repeated map row repeats the
    fact, as an inner join does.
    """
    small = is_small(concept_map)
    staged = stage_facts(mapped_current_facts(facts, concept_map, small))
    rules = broadcast_if(concept_map.select("raw_tag", "taxonomy", "standard_concept",
                                            "sign", "priority"), small)
    joined = staged.join(rules, ["raw_tag", "taxonomy"], "inner")
    return joined.select(
        "cik", "fiscal_year", "fiscal_period", "form", "unit", "accession_number",
        "filed_date", "period_start", "period_end", "raw_tag", "standard_concept",
        (F.col("value") * F.col("sign")).alias("value"), "priority")


def concept_for_tag(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Every distinct raw tag of bronze with its concept under any taxonomy, or NULL."""
    tags = facts.select("raw_tag").distinct()
    labels = concept_map.groupBy("raw_tag").agg(F.min("standard_concept").alias("standard_concept"))
    return tags.join(bounded_broadcast(labels), "raw_tag", "left")


def candidate_tags(concept_map: DataFrame) -> DataFrame:
    """The distinct raw tags any concept draws on."""
    return concept_map.select("raw_tag").distinct()


def unmapped_revenue_tags(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Revenue-like us-gaap tags of bronze that the map does not send to revenue.

    Distinct tags of bronze equal those of its current state, so the dedup is
    skipped.
    """
    tags = (facts.where((F.col("taxonomy") == "us-gaap")
                        & F.lower("raw_tag").contains("revenue"))
            .select("raw_tag").distinct())
    revenue_rules = concept_map.where((F.col("taxonomy") == "us-gaap")
                                      & (F.col("standard_concept") == "revenue")
                                      ).select("raw_tag").distinct()
    return (tags.join(bounded_broadcast(revenue_rules), "raw_tag", "left_anti")
            .select("raw_tag", F.lit("us-gaap").alias("taxonomy")))


def check_concept_map(concept_map: DataFrame) -> DataFrame:
    """One row per violation of the map's rules: ``rule, raw_tag, taxonomy``.

    Rules: 'empty' (no rows), 'concept' (not one of the five), 'sign' (not
    +1 or -1), 'repeated' (a tag and taxonomy on several rows), 'expected'
    (a default us-gaap rule missing or with another concept or sign).
    """
    spark = concept_map.sparkSession
    empty = (spark.range(1)
             .where(~concept_map.exists())
             .select(F.lit("empty").alias("rule"), F.lit(None).cast("string").alias("raw_tag"),
                     F.lit(None).cast("string").alias("taxonomy")))
    bad_concept = (concept_map.where(~F.col("standard_concept").isin(*CONCEPTS)
                                     | F.col("standard_concept").isNull())
                   .select(F.lit("concept").alias("rule"), "raw_tag", "taxonomy"))
    bad_sign = (concept_map.where(~F.col("sign").isin(1, -1) | F.col("sign").isNull())
                .select(F.lit("sign").alias("rule"), "raw_tag", "taxonomy"))
    repeated = (concept_map.groupBy("raw_tag", "taxonomy").count().where("count > 1")
                .select(F.lit("repeated").alias("rule"), "raw_tag", "taxonomy"))
    expected = spark.createDataFrame(DEFAULT_RULES, "raw_tag string, standard_concept string")
    good = concept_map.where((F.col("taxonomy") == "us-gaap") & (F.col("sign") == 1)).select(
        "raw_tag", "standard_concept")
    missing = (expected.join(good, ["raw_tag", "standard_concept"], "left_anti")
               .select(F.lit("expected").alias("rule"), "raw_tag",
                       F.lit("us-gaap").alias("taxonomy")))
    return (empty.unionByName(bad_concept).unionByName(bad_sign).unionByName(repeated)
            .unionByName(missing).distinct())
