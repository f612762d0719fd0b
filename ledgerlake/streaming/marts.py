"""Keep the annual mart current while bronze facts arrive as a stream of loads.

Per micro-batch: the batch's facts of mapped tags are stored (partition
``batch_id``); the issuers the batch touches are recomputed from all stored
facts of those issuers, through the same resolution and mart operators as
the batch build, and only their rows are written; reading the mart takes
each issuer from the last batch that touched it. An issuer's mart rows depend only on its own facts,
so the maintained mart always equals a full rebuild over the facts seen so
far, including growth of years whose predecessor arrived later and values
replaced by later loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.joins import bounded_broadcast
from ledgerlake.operators.concepts import normalize_concepts
from ledgerlake.operators.marts import MART_COLUMNS, fundamentals_annual
from ledgerlake.operators.resolution import authoritative_facts
from ledgerlake.schemas import BRONZE_FACTS
from ledgerlake.streaming.common import (read_batches, run_to_completion, stream_table,
                                         write_batch_partition)


def write_store_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's facts below ``path`` as partitions ``batch_id``/``bucket``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "bucket").parquet(path))

STORED_SCHEMA = T.StructType(BRONZE_FACTS.fields + [T.StructField("loaded_at", T.TimestampType())])

# The fact store is partitioned by a hash bucket of the issuer, so a batch
# reads only the buckets of the issuers it touches.
STORE_BUCKETS = 64


STORE_SCHEMA = T.StructType(STORED_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])


def issuer_bucket(cik) -> F.Column:
    return F.pmod(F.xxhash64(cik), F.lit(STORE_BUCKETS)).cast("int")


class StreamingMart:
    """Maintain ``fundamentals_annual`` below ``out_dir`` from a stream of bronze facts.

    ``dim`` is the company dimension and ``concept_map`` the tag map (static).
    """

    def __init__(self, spark: SparkSession, dim: DataFrame, concept_map: DataFrame,
                 out_dir: str):
        self.spark, self.dim, self.concept_map = spark, dim, concept_map
        self.out_dir = out_dir.rstrip("/")
        self.tags = bounded_broadcast(concept_map.select("raw_tag", "taxonomy").distinct())

    @property
    def facts_path(self) -> str:
        return f"{self.out_dir}/mapped_facts"

    @property
    def mart_path(self) -> str:
        return f"{self.out_dir}/fundamentals_annual"

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/_checkpoint"

    def _mart_schema(self):
        empty = fundamentals_annual(
            authoritative_facts(normalize_concepts(
                self.spark.createDataFrame([], STORED_SCHEMA), self.concept_map)), self.dim)
        return T.StructType([empty.schema[c] for c in MART_COLUMNS])

    def snapshot(self) -> DataFrame:
        """The mart so far: every issuer's rows from the last batch that touched it."""
        marts = read_batches(self.spark, self.mart_path, self._mart_schema())
        latest = marts.groupBy("cik").agg(F.max("batch_id").alias("batch_id"))
        return (marts.join(latest, ["cik", "batch_id"]).where(F.col("fiscal_year").isNotNull())
                .select(*MART_COLUMNS))

    def process(self, facts: DataFrame, batch_id: int) -> None:
        mapped = facts.select(*STORED_SCHEMA.fieldNames()).join(
            self.tags, ["raw_tag", "taxonomy"], "left_semi")
        write_store_partition(mapped.withColumn("bucket", issuer_bucket(F.col("cik"))),
                              self.facts_path, batch_id)
        stored = read_batches(self.spark, self.facts_path, STORE_SCHEMA, batch_id + 1)
        this_batch = stored.where(F.col("batch_id") == batch_id)
        buckets = [r.bucket for r in this_batch.select("bucket").distinct().collect()]
        touched = bounded_broadcast(this_batch.select("cik").distinct())
        issuer_facts = (stored.where(F.col("bucket").isin(buckets))
                        .join(touched, "cik", "left_semi").drop("batch_id", "bucket"))
        fresh = fundamentals_annual(
            authoritative_facts(normalize_concepts(issuer_facts, self.concept_map)), self.dim)
        # A row without a year for each touched issuer: one that has no company-year left replaces its old rows too.
        rows = fresh.select(*MART_COLUMNS).unionByName(touched, allowMissingColumns=True)
        write_batch_partition(rows, self.mart_path, batch_id)

    def start_stream(self, source: str, max_files_per_trigger: int | None = None):
        stream = stream_table(self.spark, source, STORED_SCHEMA, max_files_per_trigger)
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())

    def run(self, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        run_to_completion(self.start_stream(source, max_files_per_trigger))
        return self.snapshot()
