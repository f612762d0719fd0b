"""Passages of whole lines that stand in several places, found with a suffix array over line ids.

Lines become ids, and the suffixes of these id sequences are ranked by prefix
doubling: a suffix's rank by its first 2n lines follows from its rank by the
first n and that of the suffix n lines later. Suffixes with equal ranks form an
interval of the suffix array whose common prefix has that length, so two ranks
that overlap tell for a run of any length where else it stands. Lines and runs
that stand in one place only drop out at once, and little is left to rank.

Everything is DataFrame code: ranks come from range-sorted distinct keys, and no
group of equal lines meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored

#: A passage has at least so many words; shorter repeats, such as headings, are left alone.
LEAST_WORDS = 50
#: Chinese and Japanese characters.
_EAST = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9D}\x{20000}-\x{3FFFF}"
#: Thai, Lao, Burmese and Khmer characters.
_SOUTH_EAST = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
#: Words stand between spaces. In scripts without spaces, a Chinese or Japanese
#: character counts as one, and so do five characters of the others, about a word's length.
WORD = rf"[^\s{_EAST}{_SOUTH_EAST}]+|[{_EAST}][\p{{P}}\x{{3000}}]*|[{_SOUTH_EAST}]{{1,5}}"


def _named(rows: DataFrame, key: list[str]) -> DataFrame:
    """``doc, line, rank`` for keys that occur more than once; ranks follow the order of the keys."""
    several = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    ranks = stored(several.orderBy(*key).select(*key, F.monotonically_increasing_id().alias("rank")))
    return rows.join(ranks, key).drop(*key)


def _passages(lines: DataFrame, least: int) -> DataFrame:
    """``doc, first, last``: from every repeated line, the fewest lines on or back that have ``least`` words."""
    by_line = Window.partitionBy("doc").orderBy("line")
    runs = lines.withColumn("run", F.col("line") - F.row_number().over(by_line))
    upto = F.sum("words").over(Window.partitionBy("doc", "run").orderBy("line"))
    runs = runs.select("doc", "run", "line", (upto - F.col("words")).alias("before"), upto.alias("upto"))
    begins = runs.select("doc", "run", F.col("before").alias("at"), F.col("line").alias("begin"),
                         F.lit(None).cast("int").alias("end"))
    ends = runs.select("doc", "run", F.col("upto").alias("at"), F.lit(None).cast("int").alias("begin"),
                       F.col("line").alias("end"))
    run = Window.partitionBy("doc", "run")
    onwards = (begins.withColumn("at", F.col("at") + least).union(ends)
               .withColumn("last", F.min("end").over(run.orderBy(F.desc("at"), F.col("begin").asc_nulls_first())
                                                     .rowsBetween(Window.unboundedPreceding, 0)))
               .where("begin IS NOT NULL").select("doc", F.col("begin").alias("first"), "last"))
    back = (begins.union(ends.withColumn("at", F.col("at") - least))
            .withColumn("first", F.max("begin").over(run.orderBy("at", F.col("end").asc_nulls_first())
                                                     .rowsBetween(Window.unboundedPreceding, 0)))
            .where("end IS NOT NULL").select("doc", "first", F.col("end").alias("last")))
    return onwards.union(back).where("first <= last").distinct()


def later_copies(lines: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc, line`` of all lines in passages that stand earlier too, from ``doc, line, a, b, words``.

    ``a`` and ``b`` identify a line's text. Earlier means a smaller ``doc``, or
    the same one further up and not overlapping.
    """
    ranks = stored(_named(lines, ["a", "b"]).dropDuplicates(["doc", "line"]))
    passages = stored(_passages(ranks, least).withColumn("lines", F.col("last") - F.col("first") + 1)
                      .withColumn("level", F.floor(F.log2(F.col("lines") + 0.5)).cast("int")))
    ranks = ranks.select("doc", "line", "rank")
    levels = ranks.withColumn("level", F.lit(0))
    for level in range(passages.agg(F.max("level")).first()[0] or 0):
        ahead = Window.partitionBy("doc").orderBy("line").rangeBetween(1 << level, 1 << level)
        pairs = ranks.withColumn("then", F.max("rank").over(ahead)).where("then IS NOT NULL")
        ranks = stored(_named(pairs.withColumnRenamed("rank", "now"), ["now", "then"]))
        levels = levels.union(ranks.withColumn("level", F.lit(level + 1)))
    # Two overlapping ranks of one level cover a passage: one from its start, one up to its end.
    other = F.expr("last - shiftleft(1, level) + 1")
    later = levels.select("level", "doc", F.col("line").alias("other"), F.col("rank").alias("then"))
    keyed, key = stored(passages.withColumn("line", F.col("first")).withColumn("other", other)
                        .join(levels, ["level", "doc", "line"]).join(later, ["level", "doc", "other"])
                        .select("doc", "first", "last", "lines", "rank", "then")), ["lines", "rank", "then"]
    origin = (keyed.groupBy(*key).agg(F.min(F.struct("doc", "first")).alias("origin"), F.count(F.lit(1)).alias("times"))
              .where("times > 1").drop("times"))
    copies = keyed.join(origin, key).where(
        (F.col("doc") != F.col("origin.doc")) | (F.col("first") >= F.col("origin.first") + F.col("lines")))
    return copies.select("doc", F.explode(F.sequence("first", "last")).alias("line")).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated passages, and how many ``removed_lines`` each lost.

    A passage is a run of whole lines with at least ``least`` words, as ``WORD``
    counts them. The copy in the document with the smallest id stays, in one
    document the first. All columns stay as they are but the text (and a former
    ``removed_lines``).
    NULL and empty texts and texts without copies are unchanged; a text of
    copies alone becomes empty. Rows equal in id and text are one document and
    lose the same lines; a NULL id is the smallest.
    """
    print_of = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("print"))
    lines = (docs.where(F.length(text_col) > 0)
             .select(print_of.alias("doc"), F.posexplode(F.split(text_col, "\n", -1)).alias("line", "text"))
             .select("doc", "line", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"),
                     F.regexp_count("text", F.lit(WORD)).alias("words")))
    lost = later_copies(lines, least).groupBy("doc").agg(F.collect_list("line").alias("lost"))
    # The caller's columns travel in a struct, so that none can clash with those made here. The lines
    # are split below the join: inside the lambda they would be split once for each line.
    others = [c for c in docs.columns if c not in (text_col, "removed_lines")]
    whole = docs.select(F.struct(*others).alias("row"), print_of.alias("of"), F.split(text_col, "\n", -1).alias("lines"))
    joined = whole.join(lost, F.col("of") == F.col("doc"), "left")
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost"))
    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(F.transform(left, lambda k: F.get("lines", k)))
    cleaned = joined.select("row", F.array_join(kept, "\n").alias("text"), F.coalesce(F.size("lost"), F.lit(0)).alias("removed"))
    return cleaned.select(*[F.col("text" if c == text_col else f"row.{c}").alias(c) for c in docs.columns if c != "removed_lines"],
                          F.col("removed").alias("removed_lines"))
