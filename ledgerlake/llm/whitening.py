"""Whitening of embeddings: their strongest directions, each scaled to variance one.

The covariance matrix is never formed. Jacobi-Davidson finds its largest eigenpairs from
products with a few vectors at a time, and each product is one pass over the centred
vectors, which are stored once in blocks. Only matrices of a few columns, as long as a
vector, reach the driver.

Entries count as whole numbers (1024ths, moved by 100000), so sums are exact, and
vectors are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.eigenpairs import largest_eigenpairs
from ledgerlake.llm.scratch import stored

SCALE, SHIFT = 1024, 100_000
#: Directions whose share of the variance is below this are rounding error and left out.
LEAST_SHARE = 1e-12
#: Numbers in a block of vectors (8 bytes each), and tasks that add up partial sums.
BLOCK, ADDERS = 1 << 19, 4

WHITENED = ("component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(-1, size) + SHIFT


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(BLOCK // size, 1)
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, _whole_numbers(part.column("vector"), size)


def _added(parts: DataFrame) -> dict[int, int | float]:
    """``place, value`` rows summed per place, by a few tasks."""
    total = parts.repartition(ADDERS, "place").groupBy("place").agg(F.sum("value").alias("value"))
    return {r["place"]: r["value"] for r in total.collect()}


def _places(values: np.ndarray) -> pa.RecordBatch:
    flat = values.ravel()
    return pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(flat)), pa.int32()), "value": pa.array(flat)})


def _sums(size: int):
    """The sum of every dimension, and last the number of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for _, x in _blocks(batches, size):
            total += np.append(x.sum(0), len(x))
        yield _places(total)
    return run


def _centre(size: int, whole: np.ndarray, rest: np.ndarray):
    """Centred vectors, many to a row; the mean is ``whole + rest``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _blocks(batches, size):
            yield pa.RecordBatch.from_pydict({"block": pa.array([((x - whole) - rest).tobytes()], pa.binary())})
    return run


def _over_blocks(size: int, partial: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]):
    """``partial`` of every block of centred vectors, added up per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column("block"):
                total += partial(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, size))
        yield _places(total)
    return run


def _whiten(size: int, sums: np.ndarray, n: int, directions: np.ndarray, explained: np.ndarray, error: float):
    whole, rest = sums // n, (sums % n) / n
    count = directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches, size):
            projected = ((x - whole) - rest) @ directions
            far = np.abs(x - whole).max(initial=0) + 1
            if float(far) ** 2 * n * n * size < 2**62:
                deviation = ((n * (x - whole) - sums % n) ** 2).sum(1).tolist()
            else:
                deviation = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
                deviation = [d if d < 2**63 else None for d in deviation]
            rows = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1), len(batch)), pa.int32()),
                 pa.array(np.full(len(rows), n)), pa.array(deviation, pa.int64()).take(pa.array(rows)),
                 pa.array(projected.ravel()), pa.array(np.tile(explained, len(batch))),
                 pa.array(np.full(len(rows), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def _whitened_vectors(vectors: DataFrame, size: int, components: int) -> DataFrame | None:
    """The result for vectors of one length, or None if they don't vary."""
    totals = _added(vectors.mapInArrow(_sums(size), "place int, value long"))
    sums, n = np.array([totals[i] for i in range(size)], np.int64), totals[size]
    centred = stored(vectors.mapInArrow(_centre(size, sums // n, (sums % n) / n), "block binary"))

    def over(partial: Callable[[np.ndarray], np.ndarray], *shape: int) -> np.ndarray:
        added = _added(centred.mapInArrow(_over_blocks(size, partial, shape), "place int, value double"))
        return np.array([added[i] for i in range(int(np.prod(shape)))]).reshape(shape) / n

    trace = float(over(lambda y: np.array([np.vdot(y, y)]), 1)[0])
    if trace == 0:
        return None
    values, vectors_found = largest_eigenpairs(
        lambda block: over(lambda y: y.T @ (y @ block), size, block.shape[1]), size, components)
    strong = values > LEAST_SHARE * trace
    directions = vectors_found[:, strong] / np.sqrt(values[strong])
    count = directions.shape[1]
    mean = over(lambda y: (y @ directions).sum(0), count)
    covariance = over(lambda y: (y @ directions - mean).T @ (y @ directions - mean), count, count)
    error = float(np.abs(covariance - np.eye(count)).max())
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(_whiten(size, sums, n, directions, values[strong] / trace, error), f"id {kind}, {WHITENED}")


def whiten(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates, one row per vector and component.

    ``component`` counts directions from 1 by falling variance, ``whitened`` is the
    coordinate, ``explained`` the direction's share of all variance, and ``deviation``
    the squared distance from the mean times ``n`` squared, exact; it is NULL where that
    exceeds a long. ``identity_error`` says how far the covariance of the result is from
    the identity at most.

    Vectors that are NULL or hold NULL or non-finite entries are left out. Directions
    without variance give no rows, so equal vectors, a single one or an empty table give
    none. Repeated rows count and are returned each. Vectors of another length come from
    another model: each length is fitted by itself, with its own ``n``.
    """
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    vectors = embeddings.where(finite & (F.size(entries) > 0)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    sizes = sorted(r[0] for r in vectors.select(F.size("vector")).distinct().collect())
    found = [_whitened_vectors(vectors.where(F.size("vector") == size) if len(sizes) > 1 else vectors, size, components)
             for size in sizes]
    kind = vectors.schema["id"].dataType.simpleString()
    found = [part for part in found if part is not None] or [
        embeddings.sparkSession.createDataFrame([], f"id {kind}, {WHITENED}")]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)
