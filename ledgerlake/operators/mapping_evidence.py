"""Evidence for new rules of the concept map: which tags carry a concept's amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.joins import broadcast_if, is_small
from ledgerlake.operators.bronze import newest_landed
from ledgerlake.schemas import FACT_COLUMNS

TAG = ["taxonomy", "raw_tag"]

# Where a filing states amounts: one unit and period of one filing.
POINT = ["cik", "accn", "unit", "start", "end"]


def tag_mapping_evidence(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """How often each unmapped tag states the amounts of each standard concept.

    ``shared`` counts the points where both have a non-zero value, ``agreeing`` those
    where a value is the same, and ``issuers`` the issuers of these. ``gaps`` counts
    the filings with the tag that state nothing for the concept: what a new rule
    would fill in. Every tag counts, issuers' own ones too.

    All facts are shuffled once, by point; the dedup, the join and the count per point
    follow that partitioning. Even an issuer with a large share of all facts spreads
    over its filings. The concepts' side holds at most a few values per point.
    """
    small = is_small(concept_map)
    mapped_tags = broadcast_if(concept_map.select(*TAG).distinct(), small)
    rules = broadcast_if(concept_map.select(*TAG, "standard_concept", "sign").distinct(), small)
    # Dates as text, with a NULL date as '', so that plain equality matches points.
    rows = facts.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          if c in ("start", "end") else F.col(c) for c in FACT_COLUMNS], "loaded_at")

    def current(some: DataFrame) -> DataFrame:
        return newest_landed(some.repartition(*POINT)).where("value != 0")

    concepts = (current(rows.join(mapped_tags, TAG, "left_semi")).join(rules, TAG)
                .groupBy(*POINT, "standard_concept")
                .agg(F.collect_set(F.col("value") * F.col("sign")).alias("amounts")))
    tags = current(rows.join(mapped_tags, TAG, "left_anti")).select(*POINT, *TAG, "value")
    points = tags.join(concepts, POINT).groupBy(*POINT, *TAG, "standard_concept").agg(
        F.bool_or(F.array_contains("amounts", F.col("value"))).alias("agrees"))
    pair = [*TAG, "standard_concept"]
    shared = (points.groupBy(*pair, "cik")
              .agg(F.count(F.lit(1)).alias("shared"), F.count_if("agrees").alias("agreeing"))
              .groupBy(*pair)
              .agg(F.sum("shared").alias("shared"), F.sum("agreeing").alias("agreeing"),
                   F.count_if(F.col("agreeing") > 0).alias("issuers")))

    filing = ["cik", "accn"]
    with_tag = facts.join(mapped_tags, TAG, "left_anti").select(*filing, *TAG).distinct()
    with_concept = facts.join(rules, TAG).select(*filing, "standard_concept").distinct()
    filings = with_tag.groupBy(*TAG).agg(F.count(F.lit(1)).alias("filings"))
    both = with_tag.join(with_concept, filing).groupBy(*pair).agg(F.count(F.lit(1)).alias("both"))
    return (shared.join(both, pair).join(filings, TAG)
            .select(*pair, "shared", "agreeing", "issuers",
                    (F.col("filings") - F.col("both")).alias("gaps")))
