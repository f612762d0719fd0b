"""How far the sources of a language differ in their words, and by which words.

Every source's word frequencies are smoothed into whole billionths, and two sources are
priced by the squared difference of their frequencies over the sum, word by word. All
arithmetic is on whole numbers, so results don't depend on how the work is divided.

Prices add up over words. So the vocabulary is cut into slices by a hash of the word, and
a task gets all sources' entries of one slice: each entry is shuffled once, however many
sources there are, and even a source with a third of all text spreads over the slices.
There the sorted entries of every two sources are merged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored
from ledgerlake.llm.words import portions

#: Lower-cased text as UTF-8: letters and whatever isn't ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
WHOLE = 1_000_000_000
#: Entries that a task counts before it passes them on, and that a slice has on average.
COUNTED, SLICE = 300_000, 1 << 17


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences and documents, added up for each portion of texts."""
    seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(lang, source, term.decode("utf-8", "replace"), n, docs[term])
                for (lang, source), (counts, docs) in seen.items() for term, n in counts.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2, strict=True)],
            names=["lang", "source", "term", "n", "docs"])

    for batch in (part for whole in batches for part in portions(whole, "text")):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            terms = Counter(TERM.findall(text.encode().lower()))
            counts, docs = seen.setdefault((lang, source), (Counter(), Counter()))
            counts.update(terms)
            docs.update(terms.keys())
        if sum(len(counts) for counts, _ in seen.values()) > COUNTED:
            yield counted()
            seen = {}
    yield counted()


def frequency(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Smoothed frequencies in whole billionths, at least 1; the division is exact for any counts."""
    rest, share, divisor = counts.astype(np.int64) + 2, np.zeros(len(counts), np.int64), total + 2 * vocabulary
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, divisor)
        share = share * 1000 + digits
    return share + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def merged_price(one: tuple, two: tuple) -> tuple[int, int]:
    """What two sources' entries add to their divergence, and how many terms either has.

    A source is its sorted term ids, their frequencies, and that of a term it lacks.
    The shorter list is sought in the longer one.
    """
    (ids, p, p_none), (others, q, q_none) = (one, two) if len(one[0]) <= len(two[0]) else (two, one)
    at = np.searchsorted(others, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(others)
    both[inside] = others[at[inside]] == ids[inside]
    alone = np.ones(len(others), bool)
    alone[at[both]] = False
    total = price(p[both], q[at[both]]).sum() + price(p[~both], q_none).sum() + price(q[alone], p_none).sum()
    return int(total), len(ids) + int(alone.sum())


def _price_pairs(table: pa.Table) -> pa.Table:
    """The part of every two sources' divergence that stems from one slice of a language's terms.

    Every source of the language has an entry with id -1, which says that it exists.
    """
    columns = {c: table.column(c).to_numpy() for c in ("place", "id", "n", "total", "vocabulary")}
    order = np.lexsort((columns["id"], columns["place"]))
    place, ids, n, total, vocabulary = (columns[c][order] for c in ("place", "id", "n", "total", "vocabulary"))
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    groups = []
    for begin, end in zip(first, np.append(first[1:], len(place)), strict=True):
        p = frequency(n[begin:end], int(total[begin]), int(vocabulary[begin]))
        groups.append((ids[begin + 1:end], p[1:], p[0]))
    rows = [(place[first[i]], place[first[j]], *merged_price(groups[i], groups[j]))
            for i in range(len(groups)) for j in range(i)]
    a, b, value, seen = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b), "value": value, "seen": seen})


def _share(count: Column, total: Column, vocabulary: Column) -> Column:
    """``frequency`` of one count as a column."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", scaled, total + 2 * vocabulary) + 1


def _price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergence of the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` compares a source with every other source (``item``) of its language.
    Part ``term`` lists up to ``top_terms`` terms that stand out in a source against the
    whole language. ``rank`` counts from 1 per source and part, by falling value and then
    by item.

    Terms are runs of letters, A-Z lower-cased, in at least ``least_docs`` documents of
    the language. NULL texts, languages and sources count as empty texts, so sources
    without terms are compared too; in a language without frequent terms all values are
    0. Repeated rows count each time. An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    parts = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    term = Window.partitionBy("lang", "term")
    counts = (parts.repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .withColumn("docs", F.sum("docs").over(term)).where(F.col("docs") >= least_docs)
              .withColumn("id", F.min(F.monotonically_increasing_id()).over(term))
              .select("lang", "source", "term", "id", "n", F.sum("n").over(term).alias("everywhere")))
    counts = stored(counts)

    # Languages and sources with their sizes; a source's place is its number in its language.
    vocabularies = (counts.groupBy("lang", "id").agg(F.first("everywhere").alias("n"))
                    .groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_total")))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                     .join(vocabularies, "lang", "left").na.fill(0)
                     .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source"))))

    entries = counts.join(sources, ["lang", "source"])
    slices = counts.count() // SLICE + 1
    columns = ["lang", "slice", "id", "n", "place", "total", "vocabulary"]
    present = sources.where("vocabulary > 0").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
        F.lit(-1).cast("long").alias("id"), F.lit(0).cast("long").alias("n"))
    priced = (entries.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices))).select(*columns)
              .unionByName(present.select(*columns)).groupBy("lang", "slice").applyInArrow(_keyed(_price_pairs), "lang string, a long, b long, value long, seen long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    one = sources.select("lang", F.col("place").alias("a"), F.col("source").alias("source_a"),
                         F.col("total").alias("total_a"), "vocabulary")
    two = sources.select("lang", F.col("place").alias("b"), F.col("source").alias("source_b"),
                         F.col("total").alias("total_b"))
    pairs = one.join(two, "lang").where("a > b").join(priced, ["lang", "a", "b"], "left").na.fill(0, ["value", "seen"])
    nothing = F.lit(0).cast("long")
    vocabulary = F.col("vocabulary")
    absent = _price(_share(nothing, F.col("total_a"), vocabulary), _share(nothing, F.col("total_b"), vocabulary))
    value = F.when(vocabulary > 0, F.col("value") + (vocabulary - F.col("seen")) * absent).otherwise(0)
    pairs = pairs.withColumn("value", value)
    both = pairs.select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), "value").unionByName(
        pairs.select("lang", F.col("source_b").alias("source"), F.col("source_a").alias("item"), "value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    p = _share(F.col("n"), F.col("total"), vocabulary)
    q = _share(F.col("everywhere"), F.col("lang_total"), vocabulary)
    terms = (entries.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
             .select("lang", "source", "item", _price(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    ranked = both.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))


def _keyed(run):
    """``run`` on a group's table, with the group's language put before each row."""
    def keyed(key: tuple, table: pa.Table) -> pa.Table:
        found = run(table)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))
    return keyed
