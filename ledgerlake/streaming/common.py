"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, pattern: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files matching ``pattern`` as a stream of appended rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``, replacing it.

    Re-running a batch after a failure replaces what its first attempt left.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows written by ``write_batch_partition`` (batches below ``before`` if given).

    A missing table reads as empty with ``schema`` plus ``batch_id``.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
