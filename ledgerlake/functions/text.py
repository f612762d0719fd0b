"""Text helpers for tickers, lists and issuer ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def numeric_cik(col: Column) -> Column:
    """Issuer id as a number, so '0000320193' equals '320193'; junk becomes NULL."""
    return F.trim(col).try_cast("bigint")


def padded_cik(col: Column) -> Column:
    """Issuer id as 10 digits with leading zeros; NULL stays NULL.

    ``format_string`` rather than ``lpad``: lpad would cut longer ids.
    """
    return F.when(col.isNotNull(), F.format_string("%010d", col))


def first_list_entry(col: Column) -> Column:
    """Text before the first comma of a comma-joined list, NULL when empty."""
    return F.nullif(F.split_part(col, F.lit(","), F.lit(1)), F.lit(""))


def join_list(col: Column) -> Column:
    """Entries joined with ',' in order; an empty or absent list gives NULL."""
    return F.nullif(F.array_join(F.coalesce(col, F.array().cast("array<string>")), ","),
                    F.lit(""))


def split_requested(col: Column) -> Column:
    """Comma-separated text to a list of entries trimmed of white space, empties dropped."""
    parts = F.transform(F.split(col, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda x: x != "")
