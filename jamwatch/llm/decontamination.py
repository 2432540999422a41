"""Benchmark decontamination: find every stretch of text that repeats a window of a benchmark item.

Windows of consecutive item words are matched against whole documents as a set
join with full containment.  The words of a window are ordered by rarity in the
corpus, and the rarest one is the prefix that a containing document must share.
Each occurrence of it fixes where the window would start; the start must leave
room for the whole window, and the words there are then compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamwatch.llm.columns import Workspace, lower_ascii

WINDOW_WORDS = 13
#: Largest number of windows sent to the executors at once; more are matched in blocks of this size.
BLOCK_WINDOWS = 500_000


def words(text: Column) -> Column:
    """Letters, digits and non-ASCII characters in runs, A-Z lowered; none for null."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of ``size`` consecutive words of an item; a shorter item is one window."""
    count = F.size("words")
    starts = F.when(count > size, F.sequence(F.lit(1), count - size + 1)).otherwise(F.array(F.lit(1)))
    return (
        benchmark.select("item_id", words(F.col("text")).alias("words"))
        .where(count > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
        .distinct()
    )


def with_rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Each window with its word that is rarest in ``texts`` and that word's place; others cannot match and go.

    ``windows`` is small enough to broadcast.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (
        texts.select(F.explode("words").alias("word"))
        .join(F.broadcast(vocabulary), "word")
        .groupBy("word").agg(F.count("*").alias("n"))
    )
    placed = windows.select("item_id", "window", F.posexplode("window").alias("at", "word"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("rarest"))
        .where("rarest.n > 0")
        .select("item_id", "window", F.size("window").alias("length"),
                F.col("rarest.word").alias("word"), F.col("rarest.at").alias("at"))
    )


def window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: ``doc_id``, ``item_id``, ``start`` (from 1) and ``length`` in words."""
    start = F.col("pos") - F.col("at") + 1
    inside = (start >= 1) & (start + F.col("length") - 1 <= F.size("words"))
    return (
        texts.select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
        .join(F.broadcast(windows), "word")
        .where(inside & F.when(inside, F.slice("words", start, F.col("length")) == F.col("window")))
        .select("doc_id", "item_id", start.alias("start"), "length")
    )


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the (start, length) spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(span["start"], state["end"]))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["hit"] + new).alias("hit"))

    return F.aggregate(F.array_sort(spans), zero, add, lambda state: state["hit"])


def contamination(
    documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, share: float = 0.05
) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items found.

    A document is ``contaminated`` when at least ``share`` of its words, and at
    least one, lie inside windows.  Null and empty texts have no words.  Rows
    that share an id are judged by the windows of all of them.  Items without
    words match nothing; those without an id count as hits but are not listed.
    An empty benchmark leaves every document clean.
    """
    work = Workspace(documents.sparkSession, "contamination")
    texts = work.store(documents.select("doc_id", words(F.col("text")).alias("words")), "document-words")
    windows = work.store(item_windows(benchmark, size), "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    matches = reduce(
        DataFrame.unionByName,
        (window_matches(texts, with_rarest_word(windows.where(block == b), texts)) for b in range(blocks)),
    )
    hits = matches.groupBy(F.col("doc_id").alias("_id")).agg(
        covered_words(F.collect_set(F.struct("start", "length"))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_words = F.col("n_words")
    return work.finish(
        texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
        .join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit >= n_words * share)).alias("contaminated"),
            items.alias("items"),
        )
    )
