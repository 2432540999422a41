"""From raw documents to packed training sequences, one stage after the other.

Toxic documents go first, then repeated lines, near copies and documents that
repeat benchmark items; what is left is tokenised and packed.  Every stage is
``(spark, docs, base) -> DataFrame``, where ``base`` is the folder of the landed
tables, and all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamwatch.llm.columns import stored
from jamwatch.llm.decontamination import contamination
from jamwatch.llm.line_dedup import drop_repeated_lines
from jamwatch.llm.ngram_join import similar_documents
from jamwatch.llm.packing import pack_documents
from jamwatch.llm.toxicity import toxicity_report
from jamwatch.operators.joins import sized_broadcast


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` except those whose ids ``rejected`` lists."""
    return docs.join(sized_broadcast(stored(rejected.select("doc_id"), "rejected-documents")), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    report = toxicity_report(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return without(docs, report.where("predicted = 1")).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents in which nothing else is left."""
    cleaned = drop_repeated_lines(docs)
    changed = F.col("dropped_lines") > 0
    return (
        cleaned.where(~changed | F.regexp_like("text", F.lit(r"\S")))
        .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, similar_documents(docs).where("doc_id != component_id")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    report = contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return without(docs, report.where("contaminated")).select(docs.columns)


def pack_rest(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_rest),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in ``base``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
