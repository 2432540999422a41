"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The n-grams have one global order, by hash, which is cut into fragments.  Two
similar sets differ in few n-grams, so with more fragments than that some
fragment is the same in both; equal fragments bring candidates together without
comparing anything else.  The candidates' overlaps are then counted fragment by
fragment and summed per pair, and pairs that reach the threshold are linked.

Groups of near copies are compared in blocks of bounded size, and a block returns
only as many links as connect its documents, never all pairs.  A large group is
first compared side by side, each with the same few pivots, which connects most
of it at a cost in proportion to its size; only what stays apart then meets the
other sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.llm.columns import Workspace
from jamwatch.llm.components import connected_components
from jamwatch.llm.word_hashes import WordHasher, mix, ngram_sets
from jamwatch.operators.joins import sized_broadcast

#: N-grams in one side of a block; a document counts as LEAST_GRAMS at least, so a side holds 1000 at most.
SIDE_GRAMS, LEAST_GRAMS = 800_000, 800
#: Members of a large group that are compared with all of it first.
PIVOTS = 16
#: Distinct n-grams in a fragment of a block.
FRAGMENT_GRAMS = 4096


def size_class(size: int) -> tuple[int, int]:
    """Number and largest size of the class of sets that ``size`` falls in; each is half as large again as the last."""
    number, low = 0, 1
    while (high := max(low + 1, low * 3 // 2)) <= size:
        number, low = number + 1, high
    return number, high - 1


def size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """The class of ``size`` and all others up to that of the largest set with a similarity of ``percent``."""
    classes = [size_class(size)]
    while classes[-1][1] < size * 100 // percent:
        classes.append(size_class(classes[-1][1] + 1))
    return classes


def fragment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with a similarity of ``percent`` or more share one.

    A similar set differs from this one in ``differ`` n-grams at most, hence in
    as many fragments.  So one of the first ``differ`` + 1 filled fragments of
    each is common to both, in any order that both follow; the fullest come
    first, as they are the least likely to be equal by chance.  Fragments are cut by the size class, so a set also
    takes part in the classes of all larger sets that may be similar.
    """
    keys = []
    differ = len(grams) * (100 - percent) // percent
    for number, most in size_classes(len(grams), percent):
        count = most * (100 - percent) * 11 // (percent * 10) + 1
        place = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        content = np.add.reduceat(mix(grams), starts)
        salt = np.uint64(number << 32)
        fullest = np.argsort(-np.diff(starts, append=len(grams)), kind="stable")[:differ + 1]
        keys.append(mix(content + mix(place[starts] + salt))[fullest])
        if len(starts) <= differ:  # too few filled fragments: empty ones count as well
            filled = np.zeros(count, np.uint64)
            filled[place[starts].astype(np.int64)] = content
            keys.append(mix(filled + mix(np.arange(count, dtype=np.uint64) + salt + np.uint64(1 << 63)))[:differ + 1])
    return np.concatenate(keys)


def fragment_table(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, number of n-grams, a hash of the whole set, and its fragment keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            counts, wholes, keys = [], [], []
            for grams in ngram_sets(batch.column(1), size, hasher):
                counts.append(len(grams))
                wholes.append(np.add.reduce(mix(grams ^ np.uint64(_WHOLE))))
                keys.append(fragment_keys(grams, percent).view(np.int64) if len(grams) else _NONE)
            bounds = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(np.array(wholes, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([_NONE, *keys])))],
                names=["doc_id", "n_grams", "whole", "keys"],
            )

    return documents.mapInArrow(rows, "doc_id long, n_grams long, whole long, keys array<long>")


_WHOLE = 0x5851F42D4C957F2D
_NONE = np.zeros(0, np.int64)


def gram_table(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and its n-gram hashes, in order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [grams.view(np.int64) for grams in ngram_sets(part.column(1), size, hasher)]
                bounds = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([_NONE, *sets])))],
                    names=["doc_id", "grams"],
                )

    return documents.mapInArrow(rows, "doc_id long, grams array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs: partial counts per fragment of the order, summed."""
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    shared = np.bincount(column, minlength=len(grams)) > 1  # the others are in no intersection
    column, row = (np.cumsum(shared) - 1)[column[kept := shared[column]]], row[kept]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), FRAGMENT_GRAMS):
        begin, end = np.searchsorted(column, [low, low + FRAGMENT_GRAMS])
        present = np.zeros((len(sets), FRAGMENT_GRAMS), np.float32)
        present[row[begin:end], column[begin:end] - low] = 1
        total += present @ present.T
    return total


def connecting_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (member, first member) that connect the same rows as the symmetric matrix ``linked``."""
    links, open_rows = [], np.ones(len(linked), bool)
    for first in range(len(linked)):
        if open_rows[first]:
            open_rows[first], front = False, np.array([first])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & open_rows)
                open_rows[front] = False
                links += [(member, first) for member in front.tolist()]
    return links


def link_block(block: pa.Table, percent: int) -> pa.Table:
    """Links within one block of documents, as ``a`` and ``b``."""
    ids = block.column("doc_id").to_pylist()
    sets = [own.values.to_numpy().view(np.uint64) for own in block.column("grams")]
    sizes = np.array([len(own) for own in sets], np.int64)
    common = overlaps(sets).astype(np.int64)
    links = connecting_links(100 * common >= percent * (sizes[:, None] + sizes - common))
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})


def with_sides(members: DataFrame) -> DataFrame:
    """``members`` (``doc_id``, ``group``, ``n_grams``) with ``side``, ``large`` and ``pivot``.

    A group of more than SIDE_GRAMS n-grams is ``large`` and cut by set size and
    hash into sides of about that many; others are one side.  About PIVOTS
    members of each large group, chosen by hash, are pivots.
    """
    weight, band = F.greatest("n_grams", F.lit(LEAST_GRAMS)), F.floor(F.log("n_grams") * 4)
    banded = members.withColumn("band", band)
    bands = banded.groupBy("group", "band").agg(F.sum(weight).alias("weight"), F.count("*").alias("own"))
    large = bands.groupBy("group").agg(F.sum("weight").alias("all"), F.sum("own").alias("size")).where(F.col("all") > SIDE_GRAMS)
    cuts = bands.join(large, "group").select("group", "band", "size", F.ceil(F.col("weight") / SIDE_GRAMS).alias("parts"))
    return banded.join(sized_broadcast(cuts), ["group", "band"], "left").select(
        "doc_id", "group", "n_grams", F.col("parts").isNotNull().alias("large"),
        F.coalesce(F.col("band") * 2**32 + F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)).alias("side"),
        F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), "size") < PIVOTS, F.lit(False)).alias("pivot"),
    )


def side_blocks(sided: DataFrame) -> DataFrame:
    """``doc_id`` with its block (group, i, j): each side is one, and has its group's pivots besides."""
    sides = sided.where("large").select("group", "side").distinct()
    pivots = sided.where("pivot").select("doc_id", "group").join(sides, "group")
    every = sided.select("doc_id", "group", "side").union(pivots.select("doc_id", "group", "side")).distinct()
    return every.select("doc_id", "group", F.col("side").alias("i"), F.col("side").alias("j"))


def open_blocks(sided: DataFrame, linked: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Blocks for the pairs of large groups that ``linked`` (``node``, ``component``) leaves undecided.

    Members of a group's largest component need no comparison with each other.
    The rest, cut into sides (i) anew, meets every side (j) of the group whose
    sizes allow a link.
    """
    large = sided.where("large").select("doc_id", "group", "n_grams", "side")
    labelled = work.store(
        large.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id")),
        "group-components",
    )
    main = labelled.groupBy("group", "component").count().groupBy("group").agg(F.max(F.struct("count", "component")).alias("main"))
    apart = labelled.join(sized_broadcast(main), "group").where("component != main.component")
    apart = work.store(with_sides(apart.select("doc_id", "group", "n_grams")).withColumnRenamed("side", "i"), "apart")
    whole = labelled.select("doc_id", "group", "n_grams", F.col("side").alias("j"))
    limits = F.min("n_grams"), F.max("n_grams")
    blocks = (
        apart.groupBy("group", "i").agg(*limits).toDF("group", "i", "least", "most")
        .join(whole.groupBy("group", "j").agg(*limits).toDF("group", "j", "low", "high"), "group")
        .where((F.col("most") * 100 >= F.col("low") * percent) & (F.col("high") * 100 >= F.col("least") * percent))
        .select("group", "i", "j")
    )
    blocks = sized_broadcast(work.store(blocks, "open-pairs"))
    columns = "doc_id", "group", "i", "j"
    return (
        apart.join(blocks, ["group", "i"]).select(*columns)
        .union(whole.join(blocks, ["group", "j"]).select(*columns)).distinct()
    )


def block_links(texts: DataFrame, blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar documents of every block."""
    inside = texts.join(sized_broadcast(blocks.select("doc_id").distinct()), "doc_id", "left_semi")
    return (
        gram_table(inside, size).join(sized_broadcast(blocks), "doc_id")
        .groupBy("group", "i", "j")
        .applyInArrow(lambda block: link_block(block, percent), "a long, b long")
    )


def similar_documents(
    documents: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_grams`` and ``component_id``, the smallest id reachable over links.

    Documents link when the Jaccard similarity of their sets of word
    ``size``-grams is ``percent`` percent or more.  Words are separated by ASCII
    white space and compared after lowering A-Z; a shorter text has its whole
    sequence as one n-gram.  Texts without words, and null ones, are linked with
    nothing.  Rows that repeat an id are one document for the links and are each
    returned.  An empty table gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    work = Workspace(documents.sparkSession, "similar-documents")
    table = work.store(fragment_table(texts, size, percent), "ngram-fragments")
    # Equal sets are one class, which its smallest id stands for.
    filled = table.where("n_grams > 0")
    classes = filled.groupBy("n_grams", "whole").agg(F.min("doc_id").alias("first_id"))
    others = filled.select("doc_id", "n_grams", "whole").join(classes, ["n_grams", "whole"]).where("doc_id != first_id")
    others = sized_broadcast(work.store(others.drop("first_id"), "equal-sets"))
    firsts = filled.join(others, ["doc_id", "n_grams", "whole"], "left_anti")

    same = Window.partitionBy("key")
    meeting = (
        firsts.select("doc_id", F.explode("keys").alias("key"))
        .select("doc_id", F.min("doc_id").over(same).alias("hub"))
        .where("doc_id != hub").distinct()
    )
    groups = connected_components(meeting).toDF("doc_id", "group")
    members = work.store(groups.join(filled.select("doc_id", "n_grams"), "doc_id").distinct(), "ngram-candidates")
    sided = work.store(with_sides(members), "group-sides")
    linked = connected_components(block_links(texts, work.store(side_blocks(sided), "side-blocks"), size, percent))
    if not sided.where("large").isEmpty():
        rest = work.store(open_blocks(sided, linked, percent, work), "open-blocks")
        linked = connected_components(linked.toDF("a", "b").union(block_links(texts, rest, size, percent)))
    linked = linked.toDF("first_id", "linked_id")
    joined = classes.join(linked, "first_id", "left").select(
        "n_grams", "whole", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return work.finish(table.join(joined, ["n_grams", "whole"], "left").select(
        "doc_id", "n_grams", F.coalesce("component_id", "doc_id").alias("component_id")
    ))
