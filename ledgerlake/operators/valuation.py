"""Valuation over time: prices against the figures that were filed on each day.

Filing dates cut an issuer's history into intervals in which what is known about
it stays the same. Each price row then meets the one interval that holds its day.
Nothing filed later can reach it, so a backtest sees what an investor saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.joins import broadcast_if, is_small
from ledgerlake.functions.ratios import ratio
from ledgerlake.operators.company import current_companies
from ledgerlake.operators.resolution import authority_order
from ledgerlake.operators.staging import stage_facts
from ledgerlake.schemas import FACT_IDENTITY

# The annual figures a price is compared with.
FIGURES = ["revenue", "net_income", "total_equity"]

VALUATION_COLUMNS = ["ticker", "price_date", "cik", "close", "fiscal_year", "market_cap",
                     "price_to_earnings", "price_to_sales", "price_to_book"]


def known_versions(facts: DataFrame) -> DataFrame:
    """Each fact as bronze knew it over time, from its filing date on.

    Of the rows of a fact identity filed by some day, the newest landed one counts
    on that day. A later filing of the same identity replaces it from ``known_to``
    on; ``moved`` says that the replacement reports another fiscal year. Rows
    without a filing date are never known.
    """
    landed = F.struct("loaded_at", "filed", "value", "fy", "form")
    newest = (facts.where(F.col("filed").isNotNull()).groupBy(*FACT_IDENTITY, "filed")
              .agg(F.max(landed).alias("_landed")))
    by_day = Window.partitionBy(*FACT_IDENTITY).orderBy("filed")
    current = (newest.withColumn("_newest", F.max("_landed").over(by_day))
               .where(F.col("_landed").eqNullSafe(F.col("_newest"))))
    known_to = F.lead("filed").over(by_day)
    moved = known_to.isNotNull() & ~F.lead("_landed.fy").over(by_day).eqNullSafe(F.col("_landed.fy"))
    return current.select(*FACT_IDENTITY, "filed", "_landed.value", "_landed.fy", "_landed.form",
                          known_to.alias("known_to"), moved.alias("moved"))


def annual_candidates(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Versions of annual facts under their standard concept, best of each year first.

    ``rank`` is the order in which ``authoritative_facts`` prefers the candidates
    of an issuer, year and concept.
    """
    small = is_small(concept_map)
    rules = broadcast_if(concept_map.select("raw_tag", "taxonomy", "standard_concept", "sign",
                                            "priority"), small)
    tags = broadcast_if(concept_map.select("raw_tag", "taxonomy").distinct(), small)
    annual = facts.where(F.col("fp") == "FY").join(tags, ["raw_tag", "taxonomy"], "left_semi")
    mapped = stage_facts(known_versions(annual), "known_to", "moved").join(
        rules, ["raw_tag", "taxonomy"]).withColumn("value", F.col("value") * F.col("sign"))
    grain = Window.partitionBy("cik", "fiscal_year", "standard_concept")
    return mapped.select("cik", "fiscal_year", "standard_concept", "unit", "value",
                         F.col("filed_date").alias("known_from"), "known_to", "moved",
                         F.row_number().over(grain.orderBy(*authority_order())).alias("rank"))


def annual_states(candidates: DataFrame) -> DataFrame:
    """What the latest fiscal year of each issuer looked like, from day to day.

    One row per issuer and day on which it may have changed: ``cik, known_from,
    annual`` with the year and a (rank, unit, value) per figure. ``annual.fiscal_year``
    is NULL where nothing is known any more.

    While facts only arrive, the best candidate so far is a running minimum. A fact
    that moves to another fiscal year breaks that, as it leaves its old year. Such
    days (few, if any) start a new stretch, which begins with the candidates still
    valid then.
    """
    cuts = (candidates.where("moved").groupBy("cik")
            .agg(F.array_sort(F.collect_set("known_to")).alias("cuts")))
    first = F.array(F.lit("0001-01-01").cast("date"))
    stretches = F.transform(F.col("cuts"), lambda since, i: F.struct(
        since.alias("since"), F.get("cuts", i + 1).alias("until")))
    overlapping = F.filter(stretches, lambda s: (
        (F.col("known_to").isNull() | (s["since"] < F.col("known_to")))
        & (s["until"].isNull() | (F.col("known_from") < s["until"]))))
    rows = (candidates.where(F.col("fiscal_year").isNotNull()).join(cuts, "cik", "left")
            .withColumn("cuts", F.concat(first, F.coalesce("cuts", F.array().cast("array<date>"))))
            .withColumn("stretch", F.explode(overlapping))
            .withColumn("known_from", F.greatest("known_from", "stretch.since")))
    best = F.struct("rank", "unit", "value")
    days = rows.groupBy("cik", "stretch.since", "fiscal_year", "known_from").agg(*[
        F.min(F.when(F.col("standard_concept") == c, best)).alias(c) for c in FIGURES])
    so_far = Window.partitionBy("cik", "since").orderBy("known_from")
    in_year = Window.partitionBy("cik", "since", "fiscal_year").orderBy("known_from")
    latest = (days.select("cik", "since", "known_from", "fiscal_year",
                          F.max("fiscal_year").over(so_far).alias("latest"),
                          *[F.min(c).over(in_year).alias(c) for c in FIGURES])
              .where("fiscal_year = latest"))
    states = latest.select("cik", "known_from", F.struct("fiscal_year", *FIGURES).alias("annual"))
    nothing = F.struct(*[F.lit(None).cast(latest.schema[c].dataType).alias(c)
                         for c in ["fiscal_year", *FIGURES]])
    emptied = cuts.select("cik", F.explode("cuts").alias("known_from"), nothing.alias("annual"))
    return states.unionByName(emptied)


def share_counts(facts: DataFrame) -> DataFrame:
    """Shares outstanding as known over time: ``cik, known_from, shares``.

    The cover page's count with the latest date counts, then the latest filing, the
    greatest accession number and the largest value.
    """
    counts = facts.where((F.col("taxonomy") == "dei") & (F.col("unit") == "shares")
                         & (F.col("raw_tag") == "EntityCommonStockSharesOutstanding")
                         & F.col("filed").isNotNull())
    daily = counts.groupBy("cik", "filed").agg(
        F.max(F.struct("end", "filed", "accn", "value")).alias("best"))
    so_far = Window.partitionBy("cik").orderBy("filed")
    return daily.select("cik", F.col("filed").alias("known_from"),
                        F.max("best").over(so_far).alias("shares"))


def issuer_timeline(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """What is known of each issuer in ``known_from <= day < known_to``, one row per interval."""
    annual = annual_states(annual_candidates(facts, concept_map))
    shares = share_counts(facts)
    events = annual.unionByName(shares, allowMissingColumns=True)
    days = events.groupBy("cik", "known_from").agg(F.max("annual").alias("annual"),
                                                   F.max("shares").alias("shares"))
    w = Window.partitionBy("cik").orderBy("known_from")
    return days.select("cik", "known_from", F.lead("known_from").over(w).alias("known_to"),
                       F.last("annual", ignorenulls=True).over(w).alias("annual"),
                       F.last("shares", ignorenulls=True).over(w)["value"].alias("shares"))


def valuation_history(prices: DataFrame, dim: DataFrame, facts: DataFrame,
                      concept_map: DataFrame) -> DataFrame:
    """Every price row of a known issuer with its market value and price ratios that day.

    A price belongs to each issuer whose current ticker equals its own exactly; other
    prices give no row. Figures in another currency than the price give no ratio.
    The join is on issuer and calendar year, so one busy issuer spreads over its
    years, and a price meets at most one interval.
    """
    tickers = current_companies(dim).where(F.col("ticker").isNotNull()).select("cik", "ticker")
    quotes = (prices.select("ticker", "price_date", "close", "currency").join(tickers, "ticker")
              .withColumn("year", F.year("price_date")))
    last_day = prices.select(F.max("price_date")).scalar()
    until = F.coalesce(F.col("known_to"), last_day, F.col("known_from"))
    intervals = (issuer_timeline(facts, concept_map)
                 .withColumnRenamed("cik", "_cik")
                 .withColumn("_year", F.explode(F.sequence(
                     F.year("known_from"), F.greatest(F.year("known_from"), F.year(until))))))
    day = F.col("price_date")
    valued = quotes.join(intervals, (F.col("cik") == F.col("_cik")) & (F.col("year") == F.col("_year"))
                         & (F.col("known_from") <= day)
                         & (F.col("known_to").isNull() | (day < F.col("known_to"))), "left")

    def figure(name: str):
        found = F.col(f"annual.{name}")
        return F.when(found["unit"] == F.col("currency"), found["value"])

    cap = F.col("close") * F.col("shares")
    return valued.select(
        "ticker", "price_date", "cik", "close", F.col("annual.fiscal_year").alias("fiscal_year"),
        cap.alias("market_cap"), ratio(cap, figure("net_income")).alias("price_to_earnings"),
        ratio(cap, figure("revenue")).alias("price_to_sales"),
        ratio(cap, figure("total_equity")).alias("price_to_book"))
