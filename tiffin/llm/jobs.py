"""Each corpus operator over the tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    decontamination,
    language_id,
    lexical_search,
    licence_scan,
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    shingle_join,
    substring_dedup,
    topk_search,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 10 words found in every document."""
    return decontamination.contamination(
        spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), width=10
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_report(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return quality.quality_report(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language_id.language_report(spark, _table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all embeddings for each one whose id is divisible by 50."""
    return topk_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared 3-word shingles at a similarity of 0.9."""
    groups = shingle_join.near_duplicates(spark, _table(spark, folder, "documents"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of 5 words or 10 letters that repeat earlier ones at a similarity of 0.8."""
    return line_dedup.without_repeated_lines(spark, _table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that strings of 100 bytes repeat from earlier text."""
    return substring_dedup.removal_report(spark, _table(spark, folder, "documents"), length=100)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under the attention model and under word frequencies."""
    return lm_scoring.probability_report(spark, _table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item by its words."""
    return lexical_search.top_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document."""
    return licence_scan.licence_report(_table(spark, folder, "documents"))
