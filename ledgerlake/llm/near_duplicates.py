"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function numbers every shingle; a document's sketch is its ``k``
smallest numbers. Inverted lists of these numbers bring together documents
whose sketches overlap. For a pair, the share of common numbers among the ``k``
smallest of both sketches estimates the similarity and filters; the full
shingle sets then decide.

How lists stay small and hot ones cheap:

* Texts with the same shingle set are one class and take part once.
* A pair as similar as asked shares most of its numbers, so each document enters
  only the lists of its rarest ones. A line that millions of documents share is
  common, not rare, and brings nobody together. Short sketches pick the
  documents that can have a partner at all; longer ones then make their lists.
* In every list, one member (the pivot) is compared with all others. Members
  found connected aren't compared again, which settles most lists. In the rest,
  those outside the largest component are compared with everyone: as pairs in
  short lists, and in long ones as blocks of bounded size, which return links
  between components and no pairs.
* Near copies stand together in dozens of long lists. Lists that overlap are
  joined to one wherever that moves fewer shingle sets than each list by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.joins import bounded_broadcast
from ledgerlake.llm.components import connected_components, spanning_links
from ledgerlake.llm.scratch import stored
from ledgerlake.llm.words import find_words, list_array, mix, portions, spread, text_buffer, word_codes

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
SKETCH, LONG_SKETCH = 48, 256
#: Lists of up to so many documents are compared as pairs, longer ones in blocks of about BLOCK.
SHORT_LIST, BLOCK = 12, 1000
#: Ids of documents to verify that are broadcast (8 bytes each); beyond, the texts are shuffled.
BROADCAST_IDS = 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle numbers of all texts, and where each text's begin.

    A shingle is ``width`` successive words; a shorter text is one shingle as
    a whole, and a text without words has none.
    """
    words, _, _, bounds = find_words(*text_buffer(texts), word_codes(SEPARATORS))
    counts = np.diff(bounds)
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    rows, place = spread(sizes)
    begin = bounds[:-1][rows] + place
    end = np.minimum(begin + width, bounds[1:][rows])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    values = np.zeros(len(begin), np.uint64)
    with np.errstate(over="ignore"):
        for j in range(width):
            factor = mix(np.array([j + 1], np.uint64))[0] | np.uint64(1)
            values += np.where(begin + j < end, padded[begin + j] * factor, np.uint64(0))
    values = mix(values).view(np.int64)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[edges]


def _sketch(width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, "text")):
            values, bounds = shingle_sets(batch.column(1), width)
            sizes = np.diff(bounds)
            rows, place = spread(np.minimum(sizes, k))
            plain = values.view(np.uint64)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (plain, mix(plain))]
            with np.errstate(over="ignore"):
                prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *map(pa.array, prints),
                 list_array(pa.array(values[bounds[:-1][rows] + place]),
                            np.concatenate([[0], np.cumsum(np.minimum(sizes, k))]))],
                names=["doc", "n", "f1", "f2", "sketch"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, "text")):
            values, bounds = shingle_sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), list_array(pa.array(values), bounds)], names=["doc", "shingles"])
    return run


def least_overlap(n: F.Column, threshold: float, k: int) -> F.Column:
    """How many sketch numbers a document of ``n`` shingles shares with any similar one.

    Exact while both sketches hold the full sets; else about five standard
    deviations below the mean, missed once in some hundred thousand pairs that
    are only just similar enough.
    """
    safe = int(threshold * k - 5.3 * (k * threshold * (1 - threshold)) ** 0.5)
    return F.when(n <= int(threshold * k), F.ceil(n * threshold)).otherwise(F.lit(max(safe, 1)))


def _lists(classes: DataFrame, threshold: float, k: int) -> DataFrame:
    """``number, doc``: every class in the lists of the rarest numbers of its sketch."""
    entries = classes.select("doc", "n", F.explode("sketch").alias("number"))
    common = (entries.groupBy("number").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1"))
    held = F.least(F.col("n"), F.lit(k))
    shared = (entries.join(common, "number").groupBy("doc", "n")
              .agg(F.array_sort(F.collect_list(F.struct("docs", "number"))).alias("numbers")))
    rare = held - least_overlap(F.col("n"), threshold, k) + 1 - (held - F.size("numbers"))
    lists = (shared.withColumn("rare", rare.cast("int")).where("rare > 0")
             .select("doc", F.explode(F.slice("numbers", F.lit(1), F.col("rare"))).alias("e"))
             .select("e.number", "doc"))
    return lists


def _similar(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, threshold: float, k: int
             ) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    one = sketches.select(F.col("doc").alias("a"), F.col("n").alias("na"), F.col("sketch").alias("sa"))
    two = sketches.select(F.col("doc").alias("b"), F.col("n").alias("nb"), F.col("sketch").alias("sb"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    common = F.size(F.array_intersect(union, F.array_intersect("sa", "sb")))
    slack = 5.3 * (threshold * (1 - threshold) / k) ** 0.5
    likely = (pairs.join(one, "a").join(two, "b")
              .where((F.least("na", "nb") >= threshold * F.greatest("na", "nb"))
                     & (common >= (threshold - slack) * F.size(union)))
              .select("a", "b"))
    shared = F.size(F.array_intersect("xa", "xb"))
    return (likely.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("xa")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("xb")), "b")
            .withColumn("common", shared)
            .where(100 * F.col("common") >= round(100 * threshold)
                   * (F.size("xa") + F.size("xb") - F.col("common")))
            .select("a", "b"))


def _labelled(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The lists that still hold several components; ``outside``: not in the largest of them."""
    members = (lists.join(labels, lists["doc"] == labels["node"], "left")
               .select("number", "doc", F.coalesce("component", "doc").alias("component")))
    sizes = members.groupBy("number", "component").agg(F.count(F.lit(1)).alias("members"))
    several = (sizes.groupBy("number")
               .agg(F.max_by("component", F.struct("members", "component")).alias("main"),
                    F.count(F.lit(1)).alias("components"), F.sum("members").alias("members"))
               .where("components > 1"))
    return members.join(several, "number").withColumn("outside", F.col("component") != F.col("main"))


def _block_links(threshold: float):
    """Links between components over one block of outsiders against one block of members."""
    def run(block: pa.Table) -> pa.Table:
        sets = block.column("shingles").combine_chunks()
        values, bounds = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths())])
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        out = block.column("asking").to_numpy()
        asking, asked = np.flatnonzero(out), np.flatnonzero(~out)
        place = np.empty(len(out), np.int64)
        place[asking], place[asked] = np.arange(len(asking)), np.arange(len(asked))
        shared = np.intersect1d(values[out[owner]], values[~out[owner]])
        column = np.searchsorted(shared, values)
        known = np.flatnonzero(column < len(shared))
        known = known[shared[column[known]] == values[known]]
        column, owner = column[known], owner[known]
        common = np.zeros((len(asking), len(asked)), np.float32)
        for begin in range(0, len(shared), 4096):
            now = (column >= begin) & (column < begin + 4096)
            sides = []
            for side, rows in ((out, asking), (~out, asked)):
                mine = now & side[owner]
                dense = np.zeros((len(rows), min(4096, len(shared) - begin)), np.float32)
                dense[place[owner[mine]], column[mine] - begin] = 1
                sides.append(dense)
            common += sides[0] @ sides[1].T
        linked = 100 * common >= round(100 * threshold) * (
            sizes[asking][:, None] + sizes[asked][None] - common)
        component = block.column("component").to_numpy()
        return spanning_links(linked, component[asking], component[asked])
    return run


def _joined_lists(members: DataFrame) -> DataFrame:
    """``number, doc`` of long lists, those that hang together joined where it saves sending sets.

    Whoever shared a list still does, so no pair is lost. A list of n members sends each
    of them to n / BLOCK blocks.
    """
    pivots = members.groupBy("number").agg(F.min("doc").alias("pivot"))
    homes = connected_components(members.join(pivots, "number").select(F.col("pivot").alias("a"), F.col("doc").alias("b"))
                                 .distinct()).select(F.col("node").alias("doc"), F.col("component").alias("home"))
    placed = members.select("number", "doc", "members").join(homes, "doc")
    apart = placed.groupBy("home").agg(F.sum(F.ceil(F.col("members") / BLOCK)).alias("apart"))
    together = homes.groupBy("home").agg((F.count(F.lit(1)) * F.ceil(F.count(F.lit(1)) / BLOCK)).alias("together"))
    number = F.when(F.col("together") < F.col("apart"), F.col("home")).otherwise(F.col("number"))
    return placed.join(apart.join(together, "home"), "home").select(number.alias("number"), "doc").distinct()


def _long_lists(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between the components of long lists."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    whole = members.join(sets, "doc")
    asked = whole.select("number", F.explode(every).alias("one"), mine.alias("two"), "component",
                         "shingles", F.lit(False).alias("asking"))
    asking = whole.where("outside").select("number", mine.alias("one"), F.explode(every).alias("two"),
                                           "component", "shingles", F.lit(True).alias("asking"))
    return (asked.union(asking).groupBy("number", "one", "two")
            .applyInArrow(_block_links(threshold), "a long, b long"))


def _compare_lists(lists: DataFrame, sketches: DataFrame, sets: DataFrame, threshold: float
                   ) -> DataFrame:
    """``node, component`` over the members of the lists."""
    pivots = lists.groupBy("number").agg(F.min("doc").alias("pivot"))
    pairs = (lists.join(pivots, "number").where("doc != pivot")
             .select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct())
    labels = connected_components(_similar(pairs, sketches, sets, threshold, LONG_SKETCH))
    members = stored(_labelled(lists, labels))
    long = _joined_lists(members.where(F.col("members") > SHORT_LIST))
    short = members.where(F.col("members") <= SHORT_LIST)
    other = short.where("outside").select("number", F.col("doc").alias("other"),
                                          F.col("component").alias("other_component"))
    pairs = (short.join(other, "number").where("component != other_component")
             .select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b"))
             .distinct())
    return connected_components(
        labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
        .union(_similar(pairs, sketches, sets, threshold, LONG_SKETCH))
        .union(_long_lists(stored(_labelled(long, labels)), sets, threshold)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.75, width: int = 5) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``threshold``. ``component_id`` is the
    smallest id reachable over links, the row's own included; ``kept`` marks the
    row that has it. A NULL, empty or blank text has no shingles and links with
    nothing. Rows repeated with the same id each get the same result; a row
    whose id is NULL stays alone, with a NULL component, and is kept. Other
    columns play no part. Repeated texts of any number cost no comparisons.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(
        _sketch(width, SKETCH), "doc long, n long, f1 long, f2 long, sketch array<long>"))
    same = ["n", "f1", "f2"]
    classes = rows.where("n > 0").groupBy(*same).agg(F.min("doc").alias("class")).where("class IS NOT NULL")
    sketches = rows.select("doc", "n", "sketch").join(
        classes.select(F.col("class").alias("doc")), "doc", "left_semi")
    involved = bounded_broadcast(stored(_lists(sketches, threshold, SKETCH).select("doc").distinct()), BROADCAST_IDS)
    sets = stored(texts.join(involved, "doc", "left_semi").dropDuplicates(["doc"]).mapInArrow(
        _full_sets(width), "doc long, shingles array<long>"))
    sketches = sets.select("doc", F.size("shingles").cast("long").alias("n"),
                           F.slice("shingles", 1, LONG_SKETCH).alias("sketch"))
    lists = stored(_lists(sketches, threshold, LONG_SKETCH))
    labels = _compare_lists(lists, sketches, sets, threshold)
    named = (classes.join(labels, classes["class"] == labels["node"], "left")
             .select(*same, F.coalesce("component", "class").alias("component")))
    joined = rows.drop("sketch").join(named, same, "left").withColumn(
        "component", F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")))
    return joined.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                         F.col("component").alias("component_id"),
                         F.coalesce(F.col("doc") == F.col("component"), F.lit(True)).alias("kept"))
