"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in halves, each half has a codebook of its own, and the pairs of
codewords form a grid of cells. Every vector is filed in the cell of its nearest
codewords. It then visits cells in order of their distance (the sum over both
halves), as far as partners at the threshold similarity were found to lie for a
share ``RECALL`` of a bounded sample, and is compared in double precision with
everything filed there.

Partners that only one of both finds count for both. Vectors of another length have a
grid of their own. Equal vectors are filed once. Cells of any size are compared in blocks, which
return counts and the links that connect, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components, spanning_links
from ledgerlake.llm.scratch import stored

#: Vectors that the codebooks are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
RECALL = 0.9995
BLOCK = 4000


def codebook(points: np.ndarray, size: int, seed: int) -> np.ndarray:
    """``size`` means of the points, by Lloyd's iteration."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), size, replace=len(points) < size)]
    for _ in range(12):
        nearest = distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less what is the same for all centres."""
    return (centres ** 2).sum(1) - 2 * points @ centres.T


class Grid:
    """Codebooks for both halves, and how far beyond the nearest cell partners lie."""

    def __init__(self, sample: np.ndarray, size: int, threshold: float):
        self.half = max(sample.shape[1] // 2, 1)
        self.books = [codebook(part, size, seed) for seed, part in enumerate(self._halves(sample))]
        # Few vectors get several partners each, so that the reach never rests on a handful.
        sample = np.tile(sample, (-(-SAMPLE // len(sample)), 1))
        noise = np.random.default_rng(7).normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        partners = threshold * sample + (1 - threshold ** 2) ** 0.5 * noise
        beyond = sum(np.take_along_axis(d, c[:, None], 1)[:, 0]
                     for d, c in zip(self.beyond(sample), self.cells(partners), strict=True))
        self.reach = float(np.quantile(beyond, RECALL))

    def _halves(self, points: np.ndarray) -> list[np.ndarray]:
        return [points[:, :self.half], points[:, self.half:]]

    def cells(self, points: np.ndarray) -> list[np.ndarray]:
        return [distances(p, b).argmin(1) for p, b in zip(self._halves(points), self.books, strict=True)]

    def beyond(self, points: np.ndarray) -> list[np.ndarray]:
        """For each half: how much farther than the nearest codeword all codewords are."""
        return [(d := distances(p, b)) - d.min(1, keepdims=True)
                for p, b in zip(self._halves(points), self.books, strict=True)]

    def visits(self, point: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
        """The cells within reach, nearest first: codewords of the first half, each with those of the second."""
        first, second = point
        order = np.argsort(second, kind="stable")
        rows = np.argsort(first, kind="stable")
        rows = rows[first[rows] <= self.reach]
        ends = np.searchsorted(second[order], self.reach - first[rows], "right")
        return [(int(row), order[:end]) for row, end in zip(rows, ends, strict=True)]


    def unseen(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each point and other: whether the other doesn't visit the point's cell."""
        cells, inverse = np.unique(np.stack(self.cells(points), 1), axis=0, return_inverse=True)
        first, second = self.beyond(others)
        first, second = first[:, cells[:, 0]], second[:, cells[:, 1]]
        return ~((first <= self.reach) & (second <= self.reach - first)).T[inverse.reshape(-1)]


def _unit(vectors: pa.Array) -> np.ndarray:
    points = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    points = points / np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _file(grid: Grid):
    """Each vector once where it is filed, and once for every first codeword whose cells it visits."""
    def run(batches):
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                points = _unit(batch.column("vector"))
                one, two = grid.cells(points)
                near = grid.beyond(points)
                row, cell, inside = list(range(len(batch))), list(one), [[int(c)] for c in two]
                for r in range(len(batch)):
                    for first, seconds in grid.visits([near[0][r], near[1][r]]):
                        row.append(r)
                        cell.append(first)
                        inside.append(seconds)
                taken = pa.array(row)
                yield pa.RecordBatch.from_pydict({
                    "vec": batch.column("vec").take(taken), "copies": batch.column("copies").take(taken),
                    "cell": pa.array(cell, pa.int32()), "inside": pa.array(inside, pa.list_(pa.int32())),
                    "asking": pa.array(np.arange(len(row)) >= len(batch)), "vector": batch.column("vector").take(taken)})
    return run


def _compare(grid: Grid, threshold: float):
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        points, ids, copies = _unit(block.column("vector").combine_chunks()), block.column("vec").to_numpy(), block.column("copies").to_numpy()
        asking, inside = block.column("asking").to_numpy(), block.column("inside").combine_chunks()
        filed = np.flatnonzero(~asking)
        at = inside.take(pa.array(filed)).flatten().to_numpy()
        filed, at = filed[np.argsort(at, kind="stable")], np.sort(at)
        queries = np.flatnonzero(asking)
        visited = inside.take(pa.array(queries))
        cells, who = visited.flatten().to_numpy(), np.repeat(queries, visited.value_lengths().to_numpy())
        order = np.argsort(cells, kind="stable")
        cells, who = cells[order], who[order]
        links, counts = [], np.zeros(len(ids), np.int64)
        for cell in np.intersect1d(cells, at):
            here = filed[slice(*np.searchsorted(at, [cell, cell + 1]))]
            mine = who[slice(*np.searchsorted(cells, [cell, cell + 1]))]
            linked = (points[mine] @ points[here].T >= threshold) & (ids[mine][:, None] != ids[here])
            counts[mine] += linked @ copies[here]
            if linked.any():
                counts[here] += copies[mine] @ (linked & grid.unseen(points[mine], points[here]))
                links.append(spanning_links(linked, ids[mine], ids[here]))
        found = np.flatnonzero(counts)
        links = pa.concat_tables([pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())}), *links])
        return pa.table({"a": pa.concat_arrays([pa.array(ids[found]), *links.column("a").chunks]),
                         "b": pa.concat_arrays([pa.nulls(len(found), pa.int64()), *links.column("b").chunks]),
                         "n": pa.concat_arrays([pa.array(counts[found]), pa.array(np.zeros(len(links), np.int64))])})
    return run


def _links(classes: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect distinct vectors of one length, and counts ``a, n`` of their links."""
    sample = _unit(classes.orderBy(F.xxhash64("vec")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks())
    grid = Grid(sample, int(np.clip(classes.count() ** 0.5 / 4, 2, 512)), threshold)
    filed = stored(classes.mapInArrow(_file(grid), "vec long, copies long, cell int, inside array<int>, asking boolean, vector array<double>"))
    sizes = filed.groupBy("cell").agg(F.ceil(F.count_if("asking") / BLOCK).alias("askers"),
                                      F.ceil(F.count_if(~F.col("asking")) / BLOCK).alias("held"))
    filed = filed.join(F.broadcast(sizes), "cell").where("askers > 0 AND held > 0")
    mine, every = (lambda n: F.array(F.pmod(F.xxhash64("vec"), n))), (lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    blocks = (filed.withColumn("one", F.explode(F.when(F.col("asking"), mine(F.col("askers"))).otherwise(every("askers"))))
              .withColumn("two", F.explode(F.when(F.col("asking"), every("held")).otherwise(mine(F.col("held"))))))
    return stored(blocks.select("cell", "one", "two", "vec", "copies", "inside", "asking", "vector")
                  .groupBy("cell", "one", "two").applyInArrow(_compare(grid, threshold), "a long, b long, n long"))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when they have the same length and their cosine is at least
    ``threshold``. ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks the row that has it.
    Vectors that are NULL, empty, zero or hold a NULL or a component that isn't finite
    link with nothing. Rows with a NULL id link with nothing and are kept; a repeated id
    is one vector for each row. The lengths are handled one after another: a table is
    expected to hold the vectors of a few models.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.col("vec").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec").alias("vec"), F.count(F.lit(1)).alias("copies")))
    found = rows.sparkSession.createDataFrame([], "a long, b long, n long")
    for (length,) in classes.select(F.size("vector")).distinct().collect():
        found = found.union(_links(classes.where(F.size("vector") == length), threshold))
    labels = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    counts = found.where("b IS NULL").groupBy("a").agg(F.sum("n").alias("n"))
    named = (classes.join(labels, classes["vec"] == labels["node"], "left").join(counts, classes["vec"] == counts["a"], "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec").alias("component")))
    joined = rows.join(named, "vector", "left")
    component = F.when(F.col("vec").isNotNull(), F.coalesce("component", "vec"))
    return joined.select(F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(component == F.col("vec"), F.lit(True)).alias("kept"))
