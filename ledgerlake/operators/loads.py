"""Watching the loads of bronze facts for unusual volume and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date

WATCHED = ["fy", "fp", "form", "frame", "start", "end", "filed"]

# Loads that a value is compared with, at least and at most, and the score that is unusual.
LEAST, MOST, UNUSUAL = 7, 14, 3


def load_anomalies(facts: DataFrame) -> DataFrame:
    """Every load (UTC day) and monitor with its value, what was expected, and whether it is unusual.

    Monitors are the number of rows and issuers, and the share of NULLs in seven columns.
    A value is judged by its distance from the mean of the loads before it, in standard
    deviations, so later loads never change a verdict. Rows are counted per load and
    issuer first; what is compared are a few numbers per load.
    """
    per_issuer = facts.groupBy(utc_date(F.col("loaded_at")).alias("load_date"), "cik").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in WATCHED])
    loads = per_issuer.groupBy("load_date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("issuers"), *[F.sum(c).alias(c) for c in WATCHED])
    monitors = {"rows": F.col("rows"), "issuers": F.col("issuers"),
                **{f"null.{c}": F.col(c) / F.col("rows") for c in WATCHED}}
    values = loads.select("load_date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("monitor"), value.cast("double").alias("value"))
        for name, value in monitors.items()])))
    before = Window.partitionBy("monitor").orderBy("load_date").rowsBetween(-MOST, -1)
    enough = F.count("value").over(before) >= LEAST
    varied = F.min("value").over(before) < F.max("value").over(before)
    judged = (values.withColumn("expected", F.when(enough, F.avg("value").over(before)))
              .withColumn("score", F.when(enough & varied, (F.col("value") - F.avg("value").over(before))
                                          / F.stddev_samp("value").over(before))))
    return judged.select("load_date", "monitor", "value", "expected", "score",
                         F.coalesce(F.abs("score") > UNUSUAL, F.lit(False)).alias("anomalous"))
