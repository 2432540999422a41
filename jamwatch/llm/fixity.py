"""Fixity audit of web archives: locate damaged records by comparing hash trees of two replicas.

A record's leaf is the hash of its bytes.  Leaves are gathered by ranges of the
archive's offsets, ranges by wider ranges, up to one root per archive.  Replicas
with equal roots are equal; elsewhere the audit descends, level by level, only
into the ranges that differ, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.llm.columns import stored

#: Bytes of an archive covered by a node of the lowest level, and children of every higher node.
RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_records(pages: DataFrame, archives: int) -> DataFrame:
    """``pages`` (page_id, url, html) as WARC response records, laid out in ``archives`` files.

    Returns ``archive``, ``offset`` and ``record`` (bytes).  A null page has an
    empty body and a null address is left empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8"))
    rows = pages.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)).cast("int").alias("archive"), "page_id", record.alias("record")
    )
    before = Window.partitionBy("archive").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0).cast("long"))
    return rows.withColumn("offset", offset).select("archive", "offset", "record")


def record_leaves(records: DataFrame) -> DataFrame:
    """The hash of every record: ``archive``, ``offset``, ``digest``."""
    return records.select("archive", "offset", F.sha2("record", 256).alias("digest"))


def _combined(place: str) -> Column:
    """Hash of the children in the order of their places."""
    ordered = F.array_sort(F.collect_list(F.struct(place, F.coalesce("digest", F.lit("")).alias("digest"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[place], x["digest"])), ","), 256)


def tree_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Nodes of the levels above the leaves, lowest first: ``archive``, ``node``, ``digest``.

    A node gathers the children of one range, so no group grows with the archive.
    """
    lowest = leaves.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
    levels = [stored(lowest.groupBy("archive", "node").agg(_combined("offset").alias("digest")), "fixity-nodes")]
    for _ in range(height - 1):
        below = levels[-1].withColumnRenamed("node", "child").withColumn("node", F.floor(F.col("child") / FANOUT))
        levels.append(stored(below.groupBy("archive", "node").agg(_combined("child").alias("digest")), "fixity-nodes"))
    return levels


def differing(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ or exist on one side only, with both digests."""
    key = ["archive", place]
    return (
        left.select(*key, F.col("digest").alias("expected"))
        .join(right.select(*key, F.col("digest").alias("found")), key, "full_outer")
        .where(~F.col("expected").eqNullSafe(F.col("found")))
    )


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``primary`` and ``replica`` that differ: archive, offset, state and both hashes.

    Both have ``archive``, ``offset`` and ``record``.  ``state`` is ``altered``,
    ``missing`` (only in the primary) or ``extra`` (only in the replica).  Equal
    replicas, empty ones included, give an empty result.  A null record has no
    hash and equals only another null one; offsets are unique in an archive.
    """
    sides = [stored(record_leaves(records), "fixity-leaves") for records in (primary, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // RANGE_BYTES
    height = 1
    while last:
        last, height = last // FANOUT, height + 1
    trees = [tree_levels(side, height) for side in sides]

    suspects = differing(trees[0][-1], trees[1][-1], "node")
    for level in range(height - 2, -1, -1):
        within = [
            tree[level].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(
                suspects.select("archive", F.col("node").alias("parent")), ["archive", "parent"], "left_semi")
            for tree in trees
        ]
        suspects = differing(*within, "node")
    within = [
        side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["archive", "node"], "left_semi")
        for side in sides
    ]
    present = [side.withColumn("digest", F.coalesce("digest", F.lit("none"))) for side in within]
    state = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("altered")
    return differing(*present, "offset").select("archive", "offset", state.alias("state"), "expected", "found")
