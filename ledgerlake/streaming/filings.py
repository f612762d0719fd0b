"""Watch bronze facts as they land and signal when the latest filing date moves.

The running maximum of ``filed`` is streaming aggregation state, kept in the
query checkpoint. After each micro-batch the current maximum is compared
with the stored cursor; when it differs, ``on_change`` is called (for
example to rebuild the marts) and the new cursor is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import BRONZE_FACTS
from ledgerlake.streaming.common import run_to_completion, stream_table

RESULT_SCHEMA = "latest_filed date, changed boolean"


class FilingWatcher:
    """Streaming detector of new filings; state and cursor live below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, cursor: dt.date | None = None,
                 on_change: Callable[[dt.date], None] | None = None):
        self.spark, self.out_dir = spark, out_dir.rstrip("/")
        self.initial_cursor, self.on_change = cursor, on_change

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/_checkpoint"

    @property
    def cursor_path(self) -> str:
        return f"{self.out_dir}/cursor"

    @property
    def latest_path(self) -> str:
        return f"{self.out_dir}/latest"

    def stored_cursor(self) -> dt.date | None:
        try:
            row = self.spark.read.parquet(self.cursor_path).first()
        except AnalysisException:
            return self.initial_cursor
        return row.cursor if row is not None else self.initial_cursor

    def process(self, running: DataFrame, batch_id: int) -> None:
        latest = running.first()
        value = latest.latest_filed if latest is not None else None
        self.spark.createDataFrame([(value,)], "latest_filed date").write.mode(
            "overwrite").parquet(self.latest_path)
        cursor = self.stored_cursor()
        if value is not None and value != cursor:
            if self.on_change is not None:
                self.on_change(value)
            self.spark.createDataFrame([(value,)], "cursor date").write.mode(
                "overwrite").parquet(self.cursor_path)

    def start_stream(self, source: str, max_files_per_trigger: int | None = None):
        facts = stream_table(self.spark, source, BRONZE_FACTS, max_files_per_trigger)
        running = facts.agg(F.max("filed").alias("latest_filed"))
        return (running.writeStream.outputMode("complete").foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())

    def run(self, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        run_to_completion(self.start_stream(source, max_files_per_trigger))
        return self.result()

    def result(self) -> DataFrame:
        """``latest_filed`` seen so far and whether it differs from the initial cursor."""
        try:
            latest = self.spark.read.parquet(self.latest_path)
        except AnalysisException:
            latest = self.spark.createDataFrame([(None,)], "latest_filed date")
        cursor = F.lit(self.initial_cursor).cast("date")
        changed = F.col("latest_filed").isNotNull() & ~F.col("latest_filed").eqNullSafe(cursor)
        return latest.select("latest_filed", changed.alias("changed"))
