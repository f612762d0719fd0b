"""The operators applied to a folder of tables; every function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    contamination, divergence, languages, licenses, near_duplicates, packing, personal_data, repeated_lines, secrets,
    similar_vectors, token_counts, toxicity, whitening)
from ledgerlake.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination.find_contamination(read_table(spark, base, "documents"),
                                             read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces, placed in as few sequences of 1024 tokens as best-fit needs."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def token_counts_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counts = token_counts.count_tokens(read_table(spark, base, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def _remainder(id_col: str, divisor: int) -> F.Column:
    """Which of ``divisor`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out from learning."""
    labels = read_table(spark, base, "labels").where(_remainder("doc_id", 4) != 2)
    scores = toxicity.score_toxicity(read_table(spark, base, "documents"), labels)
    return scores.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from learning."""
    docs = read_table(spark, base, "documents")
    found = languages.identify_languages(docs, docs.where(_remainder("doc_id", 5) != 0))
    return found.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def _listed(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where all of them stand."""
    found = secrets.find_secrets(read_table(spark, base, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return similar_vectors.similar_vectors(read_table(spark, base, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents, each repeated passage left in its first place only."""
    return repeated_lines.drop_repeated_lines(read_table(spark, base, "documents"))


def licenses_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """License notices in every document, and where they stand."""
    return licenses.find_licenses(read_table(spark, base, "documents"))


def divergence_of_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.source_divergence(read_table(spark, base, "documents"))


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by strict pattern, and where all of it stands."""
    found = personal_data.find_personal_data(read_table(spark, base, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> F.Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_listed(strict), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the eight strongest directions of all, each scaled to variance one."""
    return whitening.whiten(read_table(spark, base, "embeddings"))
