"""A training corpus from raw documents, stage by stage.

Toxic documents go, repeated passages and near-duplicates are left once,
benchmark passages are cut out, and what remains is packed into sequences. Each
stage is a function of (spark, documents, folder of tables); all but the last
return documents with the same columns, further ones and clashing names included.

Documents with a NULL or empty text stay, and so does a clean document that stands
there several times with the same id. Decisions are made by id, so a document without
one is never dropped or cut. An empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.joins import bounded_broadcast
from ledgerlake.llm.contamination import contaminated, find_contamination, without_spans
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.repeated_lines import drop_repeated_lines
from ledgerlake.llm.scratch import stored
from ledgerlake.llm.toxicity import score_toxicity
from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import read_table

#: Documents with at least this score are rejected as toxic.
TOXIC = 0.3
#: Rows of ids (8 bytes) or short span lists that are broadcast; beyond, the join is shuffled.
BROADCAST_ROWS = 1_000_000


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose id isn't among the rejected; rows without an id stay."""
    return docs.join(bounded_broadcast(stored(rejected.select("doc_id")), BROADCAST_ROWS), "doc_id", "left_anti"
                     ).select(*docs.columns)


def _with_text(docs: DataFrame, text: F.Column, changed: F.Column) -> DataFrame:
    """``docs`` with new texts and their lengths; a document left without any text goes."""
    flag = _free_name(docs, "_changed")
    docs = docs.withColumn(flag, changed).withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    docs = docs.where(~F.col(flag) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn("n_chars", F.when(F.col(flag), length).otherwise(F.col("n_chars")))
    return docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scores.where(F.col("score") >= TOXIC))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that held nothing else go."""
    return _with_text(drop_repeated_lines(docs), F.col("text"), F.col("removed_lines") > 0).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, the contaminated ones without their benchmark passages."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    cut = _free_name(docs, "_spans")
    spans = stored(found.where(contaminated(F.col("n_words"), F.col("n_hit"))).select("doc_id", F.col("spans").alias(cut))
                   .dropDuplicates(["doc_id"]))
    joined = docs.join(bounded_broadcast(spans, BROADCAST_ROWS), "doc_id", "left")
    return _with_text(joined, without_spans(F.col("text"), F.col(cut)), F.col(cut).isNotNull()).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
