"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import gathered, stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every linked node; a component is named by its smallest node.

    Every step points the larger neighbours of a node at its smallest one
    (large star), then its smaller neighbours too (small star), until nothing
    moves; the number of steps grows with the logarithm of the longest chain.
    Only minima are grouped, so a node with very many links is no burden on one
    task. Links with a NULL end, and a node's links to itself, are ignored;
    without links the result is empty.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct())
    edges, before = stored(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        edges = gathered(edges, state[0])
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("w"), F.least("u", "m").alias("m"))
        large = (both.join(smallest, F.col("u") == F.col("w")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        smallest = large.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), "m")
        small = (large.join(smallest, F.col("u") == F.col("w")).where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = stored(small.union(smallest.select("w", "m")).distinct())


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Links ``a, b`` that connect what a block of links connects, at most one for each name.

    ``linked[i, j]`` says whether ``left[i]`` and ``right[j]`` are linked.
    """
    names, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    one, two, label = index[:len(left)], index[len(left):], np.arange(len(names))
    while True:
        mine, theirs, before = label[one], label[two], label.copy()
        np.minimum.at(label, one, np.where(linked, theirs[None], len(names)).min(1, initial=len(names)))
        np.minimum.at(label, two, np.where(linked, mine[:, None], len(names)).min(0, initial=len(names)))
        if (label == before).all():
            moved = label != np.arange(len(names))
            return pa.table({"a": names[moved], "b": names[label[moved]]})
