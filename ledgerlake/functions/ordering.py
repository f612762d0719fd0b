"""Positions over a total order without gathering all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position in ``order`` for a small result (one sorted task).

    Use only where the input is bounded by the query itself (a limit, a
    list of distinct years).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _with_range(df: DataFrame, key: Column) -> DataFrame:
    """``df`` with its sort key ``_key`` and ``_range``, the number of its range in that order.

    ``key`` is a struct of the sort keys that tells rows apart; within it NULL
    sorts first. A bounded sample of the keys themselves, picked by hash, cuts
    the order into about as many ranges as the session has shuffle partitions,
    so ranges hold similar numbers of rows whatever the keys look like.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", key)
    cuts = (keyed.select("_key").orderBy(F.xxhash64("_key"), "_key").limit(ranges)
            .agg(F.collect_list("_key").alias("_cuts")))
    return (keyed.join(F.broadcast(cuts))
            .withColumn("_range", F.size(F.filter("_cuts", lambda cut: cut <= F.col("_key")))).drop("_cuts"))


def with_range_position(df: DataFrame, key: Column, name: str = "position") -> DataFrame:
    """1-based position in ascending order of ``key``, numbered in ranges side by side.

    ``key`` tells rows apart, as in ``_with_range``. Only the ranges' row counts meet
    in one task.
    """
    keyed = _with_range(df, key)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy("_key"))
    return (keyed.withColumn("_rank", rank).join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("int"))
            .drop("_range", "_key", "_rank", "_offset"))


def counts_below(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """For every group and value in it, how many rows of the group have a smaller value.

    Returns ``*group, value, below``; NULL values are left out. Equal values are
    counted together first. A group of any size is then counted in ranges of its
    values side by side, and only the ranges' totals of a group meet in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _with_range(counts, F.struct(*group, value)).drop("_key")
    before = Window.unboundedPreceding, -1
    inside = F.sum("_n").over(Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(*before))
    earlier = F.sum("_total").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(*before))
    offsets = (ranged.groupBy(*group, "_range").agg(F.sum("_n").alias("_total"))
               .select(*group, "_range", F.coalesce(earlier, F.lit(0)).alias("_offset")))
    below = F.col("_offset") + F.coalesce("_inside", F.lit(0))
    return (ranged.withColumn("_inside", inside).join(offsets, [*group, "_range"])
            .select(*group, value, below.alias("below")))
