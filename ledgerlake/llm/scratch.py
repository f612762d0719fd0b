"""Cutting lineage through storage that outlives a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import checkpoint_root


#: Rows to a partition. Few rows in many partitions mean as many tasks and tiny shuffle files in every step.
ROWS = 20_000


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """``df``, stored with so many rows, in no more partitions than they need."""
    return df.coalesce(max(1, -(-rows // ROWS)))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder of ``spark.checkpoint.dir``.

    Spark removes the files once nothing refers to them if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    sc = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()
