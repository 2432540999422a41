"""Named corpus jobs over a folder of landed tables: ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jamwatch.llm.clustering import cluster_vectors
from jamwatch.llm.decontamination import contamination
from jamwatch.llm.exact_dedup import exact_duplicates
from jamwatch.llm.filter_audit import audit_document_filters
from jamwatch.llm.language_id import language_report
from jamwatch.llm.language_model import language_model_report
from jamwatch.llm.line_dedup import drop_repeated_lines
from jamwatch.llm.ngram_join import similar_documents
from jamwatch.llm.packing import pack_documents
from jamwatch.llm.secrets import secret_report
from jamwatch.llm.sharding import document_shards
from jamwatch.llm.toxicity import toxicity_report


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, with counts per kind and their spans."""
    return secret_report(documents(spark, base))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight shards cut along a Hilbert curve."""
    return document_shards(documents(spark, base), shards=8)


def dedupe_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_duplicates(documents(spark, base))


def check_benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Every document's words that repeat a benchmark item, and whether it is contaminated."""
    return contamination(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token pieces packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, base), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", 2048)


def link_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near copies: 90 percent of their word 3-grams in common."""
    return similar_documents(documents(spark, base), size=3, percent=90).withColumnRenamed("n_grams", "n_shingles")


def remove_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    return drop_repeated_lines(documents(spark, base))


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's predicted language."""
    return language_report(documents(spark, base))


def score_document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score."""
    return toxicity_report(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def cluster_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding's cluster after ten rounds of k-means with eight centroids."""
    return cluster_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), clusters=8, rounds=10)


def audit_filters(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove, by language, at each place of every order."""
    return audit_document_filters(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def score_document_language(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log10 probability under a class-based bigram model of the corpus."""
    return language_model_report(documents(spark, base))
