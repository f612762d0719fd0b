"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, labels: DataFrame, id_col: str, most: int) -> DataFrame:
    """``rows`` joined to at most ``most`` rows of ``labels``, picked by a hash of the id.

    The picked labels are few, so they go to the rows and no text is moved.
    """
    picked = (labels.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
              .orderBy(F.xxhash64(id_col), id_col).limit(most))
    return rows.join(F.broadcast(picked), id_col)
