"""Calendar days of instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(instant: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))
