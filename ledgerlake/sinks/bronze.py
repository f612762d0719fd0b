"""Bronze writers: conform, append partitioned, append with schema evolution,
upsert by identity, and full refresh.

Bronze is append-only Parquet; the current state is read with
``operators.bronze.scan_bronze``. Upserts append only rows that differ from
the current state, so rerunning a load appends nothing. No table is ever
overwritten while it is being read.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.functions.text import join_list


class SchemaEvolutionError(ValueError):
    """Raised when a batch would retype a column or add a column of an unsupported type."""


def _missing_required(required: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])


def _conform(rows: DataFrame, schema: T.StructType, required: list[str], also: tuple[str, ...] = (),
             seen: Observation | None = None):
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *also)
    bad = _missing_required(required)
    if seen is not None:
        return typed.observe(seen, F.count_if(bad).alias("unfit")).where(~bad), typed.where(bad)
    return typed.where(~bad), typed.where(bad)


def conform_facts(flat: DataFrame, *also: str, seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows in the bronze facts schema with required fields set, rows lacking them).

    ``also`` names columns to keep at the end, here and in the functions below. ``seen``
    counts the ``unfit`` rows while the fit ones are written.
    """
    return _conform(flat, S.BRONZE_FACTS, S.BRONZE_FACTS_REQUIRED, also, seen)


def conform_submissions(submissions: DataFrame, *also: str,
                        seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Submissions rows (lists joined with ',') in the bronze schema, and the rejects."""
    rows = submissions
    if isinstance(submissions.schema["tickers"].dataType, T.ArrayType):
        rows = submissions.withColumn("tickers", join_list(F.col("tickers"))).withColumn(
            "exchanges", join_list(F.col("exchanges")))
    return _conform(rows, S.BRONZE_SUBMISSIONS, S.BRONZE_SUBMISSIONS_REQUIRED, also, seen)


def conform_tickers(tickers: DataFrame, *also: str, seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Ticker rows (``cik`` from ``cik_str`` when present) in the bronze schema."""
    rows = tickers.withColumnRenamed("cik_str", "cik") if "cik_str" in tickers.columns else tickers
    return _conform(rows, S.BRONZE_TICKERS, S.BRONZE_TICKERS_REQUIRED, also, seen)


def report_rejects(rejects: DataFrame, what: str) -> int:
    """Warn of rows that lack a required field, with their number and a few of them."""
    count = rejects.count()
    if count:
        warnings.warn(f"{what}: {count} rows lack required fields, e.g. {rejects.limit(5).collect()}", stacklevel=2)
    return count


def append_partitioned(batch: DataFrame, path: str, partition_by: str = "fy") -> int:
    """Append ``batch`` to the Parquet table at ``path`` partitioned by ``partition_by``.

    Creates the table on the first non-empty write; an empty batch is a no-op
    returning 0. NULL partition values land in their own partition. Returns
    the number of rows written, counted while writing.
    """
    return _append(batch, path, partition_by)


def read_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned table back with its columns in table order."""
    df = spark.read.parquet(path)
    return df.select(*columns, *[c for c in df.columns if c not in columns])


def append_evolving(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Append ``batch``, adding columns the table lacks; never drop or retype.

    A batch column whose type differs from the table's, or a new column of a
    type other than bigint, int, double, string, date or boolean, raises
    ``SchemaEvolutionError`` before anything is written. Batch rows lacking a
    table column get NULL there. Returns the number of rows appended.
    """
    try:
        current = spark.read.option("mergeSchema", True).parquet(path).schema
    except AnalysisException:
        current = None
    if current is None:
        return _append(batch, path)
    have = {f.name: f.dataType for f in current.fields}
    for f in batch.schema.fields:
        if f.name in have and have[f.name] != f.dataType:
            raise SchemaEvolutionError(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"batch has {f.dataType.simpleString()}")
        if f.name not in have and f.dataType not in S.EVOLVABLE_TYPES:
            raise SchemaEvolutionError(
                f"new column {f.name} has unsupported type {f.dataType.simpleString()}")
    aligned = batch.select(
        *[(F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType))
          .alias(f.name) for f in current.fields],
        *[c for c in batch.columns if c not in have])
    return _append(aligned, path)


def append_rows(batch: DataFrame, path: str) -> int:
    """Append ``batch`` to an unpartitioned table; an empty batch writes nothing."""
    return _append(batch, path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with at least one file stands at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _append(batch: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Append ``batch``; a new table is only made when the batch has a row.

    For a new table the batch is kept while it is looked at and written, so that it is
    computed once.
    """
    new = not table_exists(batch.sparkSession, path)
    if new:
        batch = batch.persist()
    try:
        if new and batch.isEmpty():
            return 0
        obs = Observation("appended")
        writer = batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return int(obs.get["rows"])
    finally:
        if new:
            batch.unpersist()


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``append_evolving``; older rows show NULL in newer columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def replace_table(rows: DataFrame, path: str) -> int:
    """Fully refresh the table at ``path`` with ``rows``; returns the row count.

    ``rows`` must not be read from ``path`` itself.
    """
    obs = Observation("replaced")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


# Default bucket count of a bucketed bronze facts table; choose about one
# bucket per 256 MB of facts at the target size.
FACT_BUCKETS = 64


def append_bucketed_facts(spark: SparkSession, batch: DataFrame, table: str,
                          buckets: int = FACT_BUCKETS, partition_by: str | None = "fy") -> int:
    """Append facts to catalog table ``table``, bucketed by the fact identity.

    Files are hashed on the nine identity columns the same way a shuffle
    would hash them, so the newest-version dedup over this table reads each
    bucket in one task and needs no exchange. Partitioning by ``fy`` is kept
    for pruning; a bucket spans all partitions. Returns the rows appended.
    """
    from ledgerlake.schemas import FACT_IDENTITY

    if not spark.catalog.tableExists(table) and batch.isEmpty():
        return 0
    obs = Observation("appended")
    writer = (batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
              .format("parquet").bucketBy(buckets, *FACT_IDENTITY).sortBy(*FACT_IDENTITY))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(table)
    return int(obs.get["rows"])
