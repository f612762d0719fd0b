"""Standalone quarters and trailing twelve-month totals.

Filings describe a quarter by its dates; fiscal year and period belong to the filing,
which repeats earlier quarters too. So quarters and years are told by their length.
Issuers rarely report the last quarter alone: it is the year less the other three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.resolution import authority_order

# Days in a quarter, a year, and between the ends of a quarter and the third after it.
QUARTER_DAYS = (80, 100)
YEAR_DAYS = (350, 380)
THREE_QUARTERS = (260, 290)

SERIES = ["cik", "standard_concept", "unit"]


def reported_periods(normalized: DataFrame, concepts: tuple[str, ...]) -> DataFrame:
    """The authoritative quarter and year of every series and end date.

    ``span`` is 'quarter' or 'year'; periods of other lengths are left out. Competing
    values are cut down on each map task before the shuffle.
    """
    days = F.date_diff("period_end", "period_start") + 1
    span = F.when(days.between(*QUARTER_DAYS), "quarter").when(days.between(*YEAR_DAYS), "year")
    rows = normalized.where(F.col("standard_concept").isin(*concepts)).withColumn("span", span)
    w = Window.partitionBy(*SERIES, "period_end", "span").orderBy(*authority_order())
    top = rows.where("span IS NOT NULL").withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return top.select(*SERIES, "period_start", "period_end", "value", "span")


def standalone_quarters(periods: DataFrame) -> DataFrame:
    """Reported quarters, and last quarters derived from their year.

    A last quarter is derived when exactly three quarters lie within the year and none
    ends on its last day. A year looks back over the quarters that end within its
    length, so no join of years and quarters is needed.
    """
    day = F.unix_date("period_end")
    recent = Window.partitionBy(*SERIES).orderBy(day).rangeBetween(-YEAR_DAYS[1], 0)
    quarter = F.when(F.col("span") == "quarter", F.struct("period_end", "period_start", "value"))
    seen = periods.withColumn("_quarters", F.collect_list(quarter).over(recent))
    inside = F.array_sort(F.filter("_quarters", lambda q: q["period_start"] >= F.col("period_start")))
    last_missing = ~F.exists("_quarters", lambda q: q["period_end"] == F.col("period_end"))
    years = (seen.where(F.col("span") == "year").withColumn("_inside", inside)
             .where((F.size("_inside") == 3) & last_missing))
    total = F.aggregate("_inside", F.lit(0.0), lambda acc, q: acc + q["value"])
    derived = years.select(*SERIES, "period_end", (F.col("value") - total).alias("value"),
                           F.lit(True).alias("derived"))
    reported = periods.where(F.col("span") == "quarter").select(
        *SERIES, "period_end", "value", F.lit(False).alias("derived"))
    return reported.unionByName(derived)


def trailing_twelve_months(normalized: DataFrame,
                           concepts: tuple[str, ...] = ("revenue", "net_income")) -> DataFrame:
    """Every standalone quarter with the total of it and the three before, ``ttm``.

    ``ttm`` is NULL where the four quarters don't follow one another, judged by the
    days between the ends of the first and the last. Units are never converted.
    """
    quarters = standalone_quarters(reported_periods(normalized, concepts))
    w = Window.partitionBy(*SERIES).orderBy("period_end")
    values = [F.col("value"), *[F.lag("value", i).over(w) for i in (1, 2, 3)]]
    apart = F.date_diff(F.col("period_end"), F.lag("period_end", 3).over(w))
    total = values[3] + values[2] + values[1] + values[0]
    return quarters.select(*SERIES, "period_end", "value", "derived",
                           F.when(apart.between(*THREE_QUARTERS), total).alias("ttm"))
