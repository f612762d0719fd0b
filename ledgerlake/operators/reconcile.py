"""Reconciliation of frame documents with company facts in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.bronze import scan_bronze

LOOKUP = ["cik", "accn", "taxonomy", "raw_tag", "unit", "start", "end"]


def frame_fact_mismatches(frames: DataFrame, facts: DataFrame) -> DataFrame:
    """Frame rows without a matching bronze fact ('missing') or with none equal ('differs').

    ``frames`` is the output of ``read_frames`` plus a ``position`` column that
    tells repeated rows apart. Bronze is first cut to the frames' tags (tag
    and taxonomy are part of the fact identity, so the cut commutes with the
    newest-version dedup). Facts are matched on issuer, accession, taxonomy,
    tag, unit and period, NULLs equal.
    """
    f = frames.select(
        "response_id", "position", "ccp", "tag", "cik", "accn",
        F.col("val").alias("frame_value"),
        *[F.col(a).alias(f"_f_{b}") for a, b in
          [("cik", "cik"), ("accn", "accn"), ("taxonomy", "taxonomy"), ("tag", "raw_tag"),
           ("uom", "unit"), ("start", "start"), ("end", "end")]])
    # Issuer, accession, taxonomy and tag are part of the fact identity, so
    # cutting bronze to the frames' combinations commutes with the dedup and
    # keeps the rest of bronze out of every shuffle.
    wanted = frames.select("cik", "accn", "taxonomy", F.col("tag").alias("raw_tag")).distinct()
    current = scan_bronze(facts.join(wanted, ["cik", "accn", "taxonomy", "raw_tag"],
                                     "left_semi"))
    fact_keys = current.select(*[F.col(c).alias(f"_b_{c}") for c in LOOKUP],
                               F.col("value").alias("fact_value_one"))
    cond = None
    for c in LOOKUP:
        term = f[f"_f_{c}"].eqNullSafe(fact_keys[f"_b_{c}"])
        cond = term if cond is None else cond & term
    joined = f.join(fact_keys, cond, "left")
    per_frame = joined.groupBy("response_id", "position", "ccp", "tag", "cik", "accn",
                               "frame_value").agg(
        F.count("fact_value_one").alias("_matches"),
        F.max(F.when(F.col("fact_value_one") == F.col("frame_value"), 1)).alias("_equal"),
        F.max("fact_value_one").alias("fact_value"))
    status = (F.when(F.col("_matches") == 0, F.lit("missing"))
              .when(F.col("_equal").isNull(), F.lit("differs")))
    out = per_frame.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("response_id", "ccp", "tag", "cik", "accn", "frame_value",
                      F.when(F.col("status") == "differs", F.col("fact_value")).alias("fact_value"),
                      "status")
