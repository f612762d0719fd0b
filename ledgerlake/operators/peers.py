"""Percentile ranks of issuers among their industry peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ordering import counts_below

PEER_GROUP = ["industry", "fiscal_year"]


def _percentile(below: Column, peers: Column) -> Column:
    """``below`` of the other peers as a share; NULL for a row without the ratio."""
    return F.when(below.isNotNull(), F.coalesce(F.try_divide(below, peers - 1), F.lit(0.0)))


def peer_percentiles(mart: DataFrame) -> DataFrame:
    """Each company-year's percentile rank of net margin and return on equity.

    Peers share industry and fiscal year. The percentile is the share of the other
    peers with a smaller ratio, so the lowest has 0 and a sole highest 1; issuers
    without the ratio don't count and have none. Rows without an industry have no
    peers. ``mart`` is read several times, so pass a stored table.
    """
    ranked = mart.select("cik", "fiscal_year", "industry", "net_margin", "roe")
    grouped = mart.where(F.col("industry").isNotNull() & F.col("fiscal_year").isNotNull())
    for ratio in ("net_margin", "roe"):
        ranks = counts_below(grouped, PEER_GROUP, ratio)
        sizes = grouped.groupBy(*PEER_GROUP).agg(F.count(ratio).alias(f"{ratio}_peers"))
        ranked = (ranked.join(sizes, PEER_GROUP, "left")
                  .join(ranks.withColumnRenamed("below", f"_{ratio}_below"), [*PEER_GROUP, ratio], "left")
                  .withColumn(f"{ratio}_percentile",
                              _percentile(F.col(f"_{ratio}_below"), F.col(f"{ratio}_peers"))))
    return ranked.select("cik", "fiscal_year", "industry", "net_margin", "net_margin_peers",
                         "net_margin_percentile", "roe", "roe_peers", "roe_percentile")
