"""Ingest logic: fetched documents to the facts a load must append.

    valid company-facts documents of the universe -> flattened values with
    fact_id -> newest fetch per fact_id -> filing-date cursor -> rows that
    differ from the current bronze state

Everything is a lazy DataFrame; ``plans.ingest`` performs the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.joins import bounded_broadcast, null_safe_equal
from ledgerlake.functions.keys import fact_id
from ledgerlake.functions.text import join_list, numeric_cik
from ledgerlake.operators.bronze import apply_filed_cursor, scan_bronze
from ledgerlake.operators.universe import universe_issuers
from ledgerlake.schemas import FACT_COLUMNS
from ledgerlake.sources.documents import flatten_valid_company_facts, read_submissions, split_documents

BRONZE_ROW = ["fact_id", *FACT_COLUMNS]


def fetched_facts(valid_docs: DataFrame) -> DataFrame:
    """Flattened values of valid company-facts documents with ``fetched_at`` and ``fact_id``."""
    flat = flatten_valid_company_facts(valid_docs, extra=("fetched_at",))
    return flat.withColumn("fact_id", fact_id())


def newest_fetch(candidates: DataFrame) -> DataFrame:
    """One row per ``fact_id``: latest ``fetched_at``, then latest ``filed``, largest value."""
    order = [F.col("fetched_at").desc_nulls_last(), F.col("filed").desc_nulls_last(),
             F.col("value").desc_nulls_last(), F.col("response_id").desc_nulls_last()]
    w = Window.partitionBy("fact_id").orderBy(*order)
    return candidates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def changed_against(winners: DataFrame, current: DataFrame) -> DataFrame:
    """Winners whose thirteen bronze values differ (NULLs equal) from the current row."""
    cur = current.select(*BRONZE_ROW)
    same = null_safe_equal(winners, cur, BRONZE_ROW)
    return winners.join(cur, same, "left_anti")


def ingest_facts(responses: DataFrame, universe: DataFrame, bronze: DataFrame,
                 cursor_scope: str = "issuer") -> DataFrame:
    """Facts one ingest run appends: ``fact_id`` plus the thirteen bronze columns.

    Documents: valid status-200 company-facts responses whose body cik is in
    the universe. Bronze is read only for universe issuers, for both the
    filing-date cursor and the comparison with the current state.
    """
    issuers = universe_issuers(universe)
    valid, _rejected = split_documents(responses, "companyfacts")
    docs = valid.join(issuers, valid["doc.cik"] == issuers["cik"], "left_semi")
    winners = newest_fetch(fetched_facts(docs))
    scoped = bronze.join(issuers, "cik", "left_semi")
    kept = apply_filed_cursor(winners, scoped, cursor_scope)
    return changed_against(kept, scan_bronze(scoped)).select(*BRONZE_ROW)


def merged_facts(bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """Bronze state after merging a fetched batch (flattened rows with ``fetched_at``).

    A batch row beats any bronze row of its ``fact_id``; among batch rows the
    newest fetch wins; among bronze rows the newest landed. Merging the same
    batch twice gives the same state.
    """
    winners = newest_fetch(batch.withColumn("fact_id", fact_id())).select(*BRONZE_ROW)
    current = scan_bronze(bronze).select(*BRONZE_ROW)
    kept = current.join(winners.select("fact_id"), "fact_id", "left_anti")
    return kept.unionByName(winners)


def facts_to_append(bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch winners that differ from the current bronze state (the rows an upsert lands).

    Of bronze, only the facts of issuers in the batch are brought up to date and compared.
    """
    winners = newest_fetch(batch.withColumn("fact_id", fact_id())).select(*BRONZE_ROW)
    issuers = bounded_broadcast(batch.select("cik").distinct())
    known = bronze.join(issuers, bronze["cik"].eqNullSafe(issuers["cik"]), "left_semi")
    return changed_against(winners, scan_bronze(known))


SUBMISSION_COLUMNS = ["cik", "name", "tickers", "exchanges", "sic", "sic_description",
                      "state_of_incorporation", "fiscal_year_end"]


def fetched_submissions(responses: DataFrame) -> DataFrame:
    """Valid submissions documents in the bronze layout, with ``fetched_at``."""
    return read_submissions(responses, "fetched_at").select(
        "response_id", "fetched_at", *[
            join_list(F.col(c)).alias(c) if c in ("tickers", "exchanges") else c
            for c in SUBMISSION_COLUMNS])


def merged_submissions(bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """Issuer metadata after merging fetched submissions into bronze, one row per issuer.

    Issuers are keyed by numeric cik. Batch rows are newer than every bronze
    row; among them the latest fetch wins. Among bronze rows the latest load
    wins, ties to the greater name, then the greater ticker list.
    """
    b = bronze.select(numeric_cik(F.col("cik")).alias("cik"), *SUBMISSION_COLUMNS[1:],
                      F.lit(0).alias("_src"), F.col("loaded_at").alias("_t"),
                      F.lit(None).cast("bigint").alias("_rid"))
    n = batch.select(numeric_cik(F.col("cik")).alias("cik"), *SUBMISSION_COLUMNS[1:],
                     F.lit(1).alias("_src"), F.col("fetched_at").alias("_t"),
                     F.col("response_id").alias("_rid"))
    w = Window.partitionBy("cik").orderBy(
        F.col("_src").desc(), F.col("_t").desc_nulls_last(), F.col("_rid").desc_nulls_last(),
        F.col("name").desc_nulls_last(), F.col("tickers").desc_nulls_last())
    both = b.unionByName(n).where(F.col("cik").isNotNull())
    top = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return top.select(*SUBMISSION_COLUMNS)
