"""Fact identity and the current state of bronze facts.

Bronze is append-only: a fact fetched again is landed again. The current
state is therefore the newest landed version per fact identity. The dedup
shuffles on the full identity, which spreads even an issuer that holds a
large share of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.joins import broadcast_if, is_small
from ledgerlake.functions.keys import fact_id
from ledgerlake.functions.text import numeric_cik
from ledgerlake.schemas import FACT_COLUMNS, FACT_IDENTITY


def with_fact_id(facts: DataFrame) -> DataFrame:
    """Add ``fact_id`` (SHA-1 of the identity fields) as the first column."""
    return facts.select(fact_id().alias("fact_id"), *facts.columns)


def by_identity(facts: DataFrame) -> DataFrame:
    """``facts`` dealt out by identity, so that what follows sorts or hashes small parts.

    A file split holds many times its size in rows, as facts compress well. Without this,
    the first step of a dedup holds all rows of a split in the memory of one task.
    """
    return facts.repartition(*FACT_IDENTITY)


def fact_identity(facts: DataFrame) -> DataFrame:
    """One row per distinct fact identity (NULLs equal) with its ``fact_id``."""
    distinct = by_identity(facts.select(*FACT_IDENTITY)).distinct()
    return distinct.select(fact_id().alias("fact_id"), *FACT_IDENTITY)


def newest_landed(facts: DataFrame) -> DataFrame:
    """Keep the newest landed row of every fact identity.

    Order within an identity: latest ``loaded_at``, then latest ``filed``,
    largest ``value``, largest ``fy``, largest ``form``, NULLs last. Rows
    still tied are identical. The top-1 filter is applied on each map task
    before the shuffle, so repeated loads shrink before they move. Sorting begins
    with a hash of the identity, as issuers and tags repeat too often to tell rows apart.
    """
    order = [F.col("loaded_at").desc_nulls_last(), F.col("filed").desc_nulls_last(),
             F.col("value").desc_nulls_last(), F.col("fy").desc_nulls_last(),
             F.col("form").desc_nulls_last()]
    w = Window.partitionBy("_hash", *FACT_IDENTITY).orderBy(*order)
    hashed = facts.withColumn("_hash", F.hash(*FACT_IDENTITY))
    return hashed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_hash")


def scan_bronze(facts: DataFrame) -> DataFrame:
    """Current bronze facts: ``fact_id``, the thirteen bronze columns, ``loaded_at``."""
    current = newest_landed(facts.select(*FACT_COLUMNS, "loaded_at"))
    return current.select(fact_id().alias("fact_id"), *FACT_COLUMNS, "loaded_at")


def current_null_counts(facts: DataFrame, columns: list[str]) -> DataFrame:
    """NULL counts of ``columns`` over the current state, without deduplicating all of bronze.

    For an identity column, the current rows with a NULL there are the distinct
    identities of the NULL rows. For any other column, only identities that
    have a NULL row somewhere can have a NULL current row, so just those are
    deduplicated. Returns one row per column: ``column_name, failures``.
    """
    counts = []
    for c in columns:
        nulls = facts.where(F.col(c).isNull())
        if c in FACT_IDENTITY:
            n = nulls.select(*FACT_IDENTITY).distinct().agg(F.count(F.lit(1)).alias("failures"))
        else:
            suspects = nulls.select(*FACT_IDENTITY).distinct()
            small = is_small(suspects)
            if small and suspects.isEmpty():
                n = facts.sparkSession.range(1).select(F.lit(0).alias("failures"))
            else:
                suspects = broadcast_if(suspects, small)
                cur = newest_landed(facts.join(suspects, null_safe_keys(facts, suspects),
                                               "left_semi"))
                n = cur.agg(F.count_if(F.col(c).isNull()).alias("failures"))
        counts.append(n.select(F.lit(c).alias("column_name"),
                               F.col("failures").cast("bigint").alias("failures")))
    out = counts[0]
    for n in counts[1:]:
        out = out.unionByName(n)
    return out


def null_safe_keys(left: DataFrame, right: DataFrame):
    """Null-safe equality of the identity columns of two frames."""
    cond = None
    for c in FACT_IDENTITY:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def bronze_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Fact identities stored more than once, with how far their values disagree."""
    # Counting per value first keeps every step to plain sums and minima.
    values = facts.groupBy(*FACT_IDENTITY, "value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
    grouped = values.groupBy(*FACT_IDENTITY).agg(
        F.sum("rows").alias("rows"), F.count("value").alias("distinct_values"),
        F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"))
    return grouped.where("rows > 1").select(
        fact_id().alias("fact_id"), "cik", "rows", "distinct_values", "first_loaded",
        "last_loaded")


def issuers_without_metadata(facts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Issuers with facts but no submissions row (ids compared as numbers)."""
    per_issuer = facts.groupBy("cik").agg(F.count(F.lit(1)).alias("fact_rows"))
    known = submissions.select(numeric_cik(F.col("cik")).alias("cik")).where("cik IS NOT NULL")
    return per_issuer.join(known.distinct(), "cik", "left_anti").select("cik", "fact_rows")


def filed_watermarks(bronze: DataFrame) -> DataFrame:
    """Latest non-NULL ``filed`` per issuer: ``cik, watermark``."""
    return (bronze.where(F.col("filed").isNotNull())
            .groupBy("cik").agg(F.max("filed").alias("watermark")))


def apply_filed_cursor(candidates: DataFrame, bronze: DataFrame,
                       scope: str = "issuer") -> DataFrame:
    """Keep candidates filed on or after the watermark that applies to them.

    ``scope='issuer'`` uses each issuer's own latest filing date in bronze;
    ``'global'`` uses the latest over all of bronze for every issuer. A
    candidate with no watermark (a new issuer, or an empty bronze) or with a
    NULL ``filed`` is kept. Repeated candidates stay repeated.
    """
    if scope == "issuer":
        return apply_watermarks(candidates, filed_watermarks(bronze))
    if scope != "global":
        raise ValueError(f"unknown cursor scope: {scope!r}")
    mark = bronze.select(F.max("filed")).scalar()
    keep = mark.isNull() | F.col("filed").isNull() | (F.col("filed") >= mark)
    return candidates.where(keep)


def apply_watermarks(candidates: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep candidates filed on or after their issuer's watermark (``cik, watermark``).

    Issuers without a watermark and NULL ``filed`` are kept. The watermark
    table has one row per issuer, so the join never fans out.
    """
    joined = candidates.join(marks.select("cik", "watermark"), "cik", "left")
    mark = F.col("watermark")
    keep = mark.isNull() | F.col("filed").isNull() | (F.col("filed") >= mark)
    return joined.where(keep).select(*candidates.columns)


def detect_new_filings(bronze: DataFrame, cursor) -> DataFrame:
    """One row: the latest non-NULL ``filed`` and whether it differs from ``cursor``.

    A NULL cursor counts as different; an empty bronze never reports a change.
    ``cursor`` is a ``datetime.date`` or None.
    """
    latest = bronze.agg(F.max("filed").alias("latest_filed"))
    cursor_col = F.lit(cursor).cast("date")
    changed = F.col("latest_filed").isNotNull() & ~F.col("latest_filed").eqNullSafe(cursor_col)
    return latest.select("latest_filed", changed.alias("changed"))
