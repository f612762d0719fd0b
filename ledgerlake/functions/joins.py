"""Join helpers: size-checked broadcast and null-safe key lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default row bound for sides we broadcast on purpose (maps, universes,
# one-row parameters). Beyond it, the join is left to the planner and AQE.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` provably has at most ``max_rows`` rows (one bounded job)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``df`` hinted for broadcast when ``small`` was established by ``is_small``."""
    return F.broadcast(df) if small else df


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    Runs one bounded job (``limit(max_rows + 1).count()``). Larger inputs are
    returned unhinted, so Spark shuffles them or AQE converts the join at
    runtime from measured sizes.
    """
    if df.isStreaming:
        return df
    return broadcast_if(df, is_small(df, max_rows))


def null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Conjunction of ``left.c <=> right.c`` over the columns."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])
