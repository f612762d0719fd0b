"""Streaming ingest: company-facts responses processed once each, as they arrive.

Each micro-batch takes its valid documents of the universe, the newest fetch per
``fact_id`` among them, and what the filing-date cursor of the starting bronze lets
through. It stores these in a log, partition ``batch_id``, and then appends to bronze
the facts whose newest fetch so far differs from what bronze holds. Rejected documents
go to a quarantine partition.

A batch that is run again after a failure rewrites its partitions and finds its facts
in bronze already, so nothing lands twice. The log also remembers facts that a fetch
left unchanged: they outrank an older fetch that arrives later. So responses may arrive
in any order, and bronze ends up as after one batch ingest over all of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.bronze import apply_watermarks, filed_watermarks, scan_bronze
from ledgerlake.operators.ingest import BRONZE_ROW, changed_against, fetched_facts, newest_fetch
from ledgerlake.operators.universe import universe_issuers
from ledgerlake.plans.ingest import landed_rows, next_load_time
from ledgerlake.schemas import BRONZE_FACTS, FACT_COLUMNS
from ledgerlake.sinks.bronze import append_partitioned
from ledgerlake.sources.documents import split_documents
from ledgerlake.streaming.common import (read_batches, run_to_completion, stream_table,
                                         write_batch_partition)

APPENDED_SCHEMA = T.StructType([T.StructField("fact_id", T.StringType())] + BRONZE_FACTS.fields
                               + [T.StructField("fetched_at", T.TimestampType()),
                                  T.StructField("response_id", T.LongType())])


class StreamIngest:
    """A restartable streaming ingest with its state in ``out_dir``.

    ``bronze`` is the bronze facts table the stream starts from, ``universe`` the
    resolved universe of the run. Facts are appended to the table at ``bronze_path``,
    which may be that of ``bronze`` itself; by default they land beside the state.
    """

    def __init__(self, spark: SparkSession, bronze: DataFrame, universe: DataFrame,
                 out_dir: str, bronze_path: str | None = None):
        self.spark, self.out_dir = spark, out_dir.rstrip("/")
        self.bronze_path = bronze_path or f"{self.out_dir}/bronze/company_facts"
        self.issuers = universe_issuers(universe)
        scoped = bronze.join(self.issuers, "cik", "left_semi")
        # The starting state and watermarks are computed once and stored with
        # the stream, so batches (and restarts) read them instead of
        # deduplicating the starting bronze again.
        self.start_current = self._snapshot(
            "start_state", lambda: scan_bronze(scoped).select(*BRONZE_ROW))
        self.start_marks = self._snapshot("start_watermarks", lambda: filed_watermarks(scoped))
        self.start_latest = self._snapshot("start_latest", lambda: bronze.select(
            F.max("loaded_at").alias("loaded_at")))

    def _snapshot(self, name: str, build) -> DataFrame:
        path = f"{self.out_dir}/{name}"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            build().write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

    @property
    def facts_path(self) -> str:
        return f"{self.out_dir}/facts"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/_checkpoint"

    def process(self, responses: DataFrame, batch_id: int) -> None:
        valid, rejected = split_documents(responses, "companyfacts")
        write_batch_partition(rejected, self.quarantine_path, batch_id)
        docs = valid.join(self.issuers, valid["doc.cik"] == self.issuers["cik"], "left_semi")
        winners = newest_fetch(fetched_facts(docs))
        kept = apply_watermarks(winners, self.start_marks)
        write_batch_partition(kept.select(*[f.name for f in APPENDED_SCHEMA]), self.facts_path, batch_id)
        self._land(batch_id)

    def _landed(self) -> DataFrame:
        """The universe's rows of the table that the stream appends to."""
        landed = landed_rows(self.spark, self.bronze_path)
        if landed is None:
            schema = T.StructType(BRONZE_FACTS.fields + [T.StructField("loaded_at", T.TimestampType())])
            return self.spark.createDataFrame([], schema)
        return landed.select(*FACT_COLUMNS, "loaded_at").join(self.issuers, "cik", "left_semi")

    def _land(self, batch_id: int) -> None:
        """Append to bronze what this batch changes, judged by all fetches so far."""
        log = read_batches(self.spark, self.facts_path, APPENDED_SCHEMA, before=batch_id + 1)
        touched = log.where(F.col("batch_id") == batch_id).select("fact_id")
        newest = newest_fetch(log.join(touched, "fact_id", "left_semi"))
        landed = self._landed()
        start = self.start_current.select(*FACT_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at"))
        changed = changed_against(newest, scan_bronze(start.unionByName(landed.select(*start.columns))))
        stamp = F.lit(next_load_time(self.start_latest, landed)).cast("timestamp")
        append_partitioned(changed.select(*FACT_COLUMNS, stamp.alias("loaded_at")), self.bronze_path)

    def start_stream(self, source: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
        schema = self.spark.read.parquet(source).schema
        stream = stream_table(self.spark, source, schema, max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run(self, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        run_to_completion(self.start_stream(source, max_files_per_trigger))
        return self.result()

    def result(self) -> DataFrame:
        """The facts in bronze that the stream has changed or added since its start."""
        return changed_against(scan_bronze(self._landed()), self.start_current).select(*BRONZE_ROW)
