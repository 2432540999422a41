"""Exact deduplication with frequent texts split off from the shuffle.

Texts are compared by the SHA-256 digest of their normalised form.  Misra-Gries
summaries, one per partition, find every digest that could hold a large share of
the rows.  An exact count verifies them; the few winners are broadcast and their
copies are resolved where they are read.  All other digests are grouped by an
ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.llm.columns import lower_ascii, stored

#: Counters in a summary.  A digest with more than 2/COUNTERS of all rows is
#: always found, and at most COUNTERS digests are broadcast.
COUNTERS = 1000


def summarise(batches: Iterator[pa.RecordBatch], counters: int = COUNTERS) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of the first column: at most ``counters`` values with lower bounds of their counts."""
    held: Counter = Counter()
    for batch in batches:
        held.update(batch.column(0).to_pylist())
        if len(held) > counters:
            least = sorted(held.values(), reverse=True)[counters]
            held = Counter({value: n - least for value, n in held.items() if n > least})
    yield pa.RecordBatch.from_pydict(
        {"digest": pa.array(held.keys(), pa.string()), "seen": pa.array(held.values(), pa.int64())}
    )


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Exact ``keep_id`` and ``group_size`` of the digests that may hold over 2/``counters`` of the rows.

    At most ``counters`` rows, because the summed lower bounds cannot exceed the
    number of rows.
    """
    rows = digests.count()
    summaries = digests.select("digest").mapInArrow(
        lambda batches: summarise(batches, counters), "digest string, seen long"
    )
    candidates = summaries.groupBy("digest").agg(F.sum("seen").alias("seen")).where(
        (F.col("seen") * counters >= rows) & (F.col("seen") > 1)
    )
    return digests.join(F.broadcast(candidates.select("digest")), "digest").groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when identical after lowering A-Z; a null text counts as
    empty.  The largest id of a group stays.  Rows that repeat an id are each
    returned, and all of them stay if theirs is the largest id.  An empty table
    gives an empty result; other columns are ignored.
    """
    digests = stored(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), 256).alias("digest"),
        ),
        "text-digests",
    )
    frequent = stored(frequent_digests(digests, counters), "frequent-digests")
    # At most `counters` rows, so the broadcast has a fixed bound.
    hot = digests.join(F.broadcast(frequent), "digest").select("doc_id", "digest", "keep_id", "group_size")
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").select(
        "doc_id",
        "digest",
        F.max("doc_id").over(group).alias("keep_id"),
        F.count("*").over(group).alias("group_size"),
    )
    return hot.unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
