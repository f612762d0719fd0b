"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are cut into pieces of at most ``capacity`` tokens. Longest first, each
piece goes to the sequence with the smallest gap that holds it, or opens one:

1. Pieces are range-sorted by length; each gets its rank among those of its length.
2. Pieces of one length are alike, and so are sequences with the same gap. The
   packing is therefore planned for whole ranges of them, from the number of pieces
   of each length alone: ``capacity`` numbers at most, however many documents there are.
3. One join with the planned ranges gives every piece its sequence and offset.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import shared_encoder, tokenizer_file
from ledgerlake.llm.scratch import stored

#: Texts encoded together.
ROWS = 500


def _cut(definition: bytes, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(definition), np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, len(whole), ROWS)):
                rows, pieces, starts, parts = [], [], [], []
                for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    size = len(ids) // 4
                    first = size if size <= capacity else size % capacity or capacity
                    edges = [0, *range(first, size + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        rows.append(row)
                        pieces.append(k)
                        starts.append(a)
                        parts.append(ids[4 * a:4 * b])
                columns = {"doc": batch.column(0).take(pa.array(rows, pa.int64())),
                           "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                           "length": pa.array([len(p) // 4 for p in parts], pa.int32()),
                           "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in parts],
                                              pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def ranked(rows: DataFrame, size: str, key: str) -> tuple[DataFrame, dict[int, int]]:
    """``rows`` range-sorted, with their ``rank`` from 0 among equal sizes, and the rows of each size.

    Only how many rows of each size a partition holds comes to the driver.
    """
    placed = stored(rows.orderBy(size, key).withColumn("at", F.monotonically_increasing_id()))
    parts = placed.groupBy(size, F.shiftright("at", 33).alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")).collect()
    counts, offsets = defaultdict(int), []
    for part in sorted(parts, key=lambda p: (p[size], p["part"])):
        offsets.append((part[size], part["part"], part["first"] - counts[part[size]]))
        counts[part[size]] += part["rows"]
    table = rows.sparkSession.createDataFrame(offsets, "size int, part long, origin long")
    joined = placed.join(F.broadcast(table), (placed[size] == table["size"])
                         & (F.shiftright("at", 33) == table["part"]))
    return joined.select(*rows.columns, (F.col("at") - F.col("origin")).alias("rank")), dict(counts)


def planned(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of pieces with the sequences they go to, given the number of pieces of each length.

    Each is (length, first rank, pieces, first sequence, pieces a sequence takes, offset).
    Whatever is left of a gap is less than half of it, so a range of sequences is filled
    up in few steps, and the number of ranges depends on ``capacity`` alone.
    """
    ranges, opened = [], 0
    gaps, free = [], defaultdict(list)  # sizes of gaps in order; for each, ranges of sequences

    def leave(gap: int, sequence: int, sequences: int) -> None:
        if gap and sequences:
            if not free[gap]:
                insort(gaps, gap)
            free[gap].append((sequence, sequences))

    for length in sorted(lengths, reverse=True):
        rank = 0
        while left := lengths[length] - rank:
            if (at := bisect_left(gaps, length)) < len(gaps):
                gap = gaps[at]
                sequence, sequences = free[gap].pop()
                if not free[gap]:
                    gaps.pop(at)
            else:
                gap, sequence, sequences = capacity, opened, -(-left // (capacity // length))
                opened += sequences
            each = gap // length
            pieces = min(left, sequences * each)
            ranges.append((length, rank, pieces, sequence, each, capacity - gap))
            rank += pieces
            full, rest = divmod(pieces, each)
            leave(gap - each * length, sequence, full)
            leave(gap - rest * length, sequence + full, min(rest, 1))
            used = full + min(rest, 1)
            leave(gap, sequence + used, sequences - used)
    return ranges


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """``id, sequence_id, offset`` for every row ``id, length`` of ``pieces``."""
    pieces, lengths = ranked(pieces, "length", "id")
    plan = F.broadcast(pieces.sparkSession.createDataFrame(
        planned(lengths, capacity), "size int, first long, pieces long, sequence long, each int, filled int"))
    nth = F.col("rank") - F.col("first")
    return (pieces.join(plan, (F.col("length") == F.col("size")) & (nth >= 0) & (nth < F.col("pieces")))
            .select("id", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("filled") + nth % F.col("each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in sequences of ``capacity`` tokens.

    A document is its ids followed by ``end_id``. One of more than ``capacity``
    tokens is cut into pieces of ``capacity``, of which the first may be shorter.
    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``, and with ``keep_ids`` the ``ids`` themselves.

    A NULL or empty text is one piece with the end id alone. Repeated rows and
    rows with a NULL id are documents of their own.
    """
    names = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = names.schema["doc"].dataType.simpleString()
    pieces = stored(names.mapInArrow(
        _cut(tokenizer_file(tokenizer), capacity, end_id, keep_ids),
        f"doc {kind}, piece int, start long, length int, ids_crc32 long" + ", ids array<int>" * keep_ids)
        .withColumn("id", F.monotonically_increasing_id()))
    return (pieces.join(place(pieces.select("id", "length"), capacity), "id")
            .select(F.col("doc").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    "sequence_id", F.col("offset").cast("long").alias("offset"), *["ids"] * keep_ids))
