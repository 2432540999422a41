"""How quality filters interact: what each one removes at every place in every order.

A document's failures form a mask with one bit for each filter, and documents
are counted by mask.  A Gray code then visits all subsets of filters, switching
one filter at a time.  Each mask keeps a counter of the active filters it fails;
a mask leaves the survivors when its counter leaves zero and returns when it is
back at zero.  What a filter removes after others is the difference of two visited
subsets, so all orders follow from 2**n states, whatever the number of documents.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What is counted for each mask: documents, good ones and toxic ones.
COUNTS = ("docs", "good", "toxic")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def surviving(cells: np.ndarray, filters: int) -> np.ndarray:
    """Sums of the rows of ``cells`` (by failure mask) that pass each subset of filters, by subset."""
    masks, failing, survivors = np.arange(1 << filters), np.zeros(1 << filters, int), cells.sum(axis=0)
    states = np.zeros_like(cells)
    states[0], active = survivors, 0
    for step in range(1, 1 << filters):
        switched = step & -step  # the bit in which consecutive Gray codes differ
        active ^= switched
        touched = masks & switched != 0
        if active & switched:
            survivors = survivors - cells[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            survivors = survivors + cells[touched & (failing == 0)].sum(axis=0)
        states[active] = survivors
    return states


def order_steps(cells: np.ndarray, names: str) -> Iterator[tuple]:
    """The numbers of ``STEPS``, but for the part, of every order of the filters."""
    states = surviving(cells, len(names))
    masks = np.arange(len(cells))
    fails = [int(cells[masks & 1 << i != 0, 0].sum()) for i in range(len(names))]
    rows, shapley = [], [0] * len(names)
    for order in itertools.permutations(range(len(names))):
        active = 0
        for step, own in enumerate(order, 1):
            before, active = states[active], active | 1 << own
            lost = before - states[active]
            shapley[own] += int(lost[0])
            rows.append((order, step, own, int(states[active][0]), *map(int, lost)))
    for order, step, own, kept, removed, good, toxic in rows:
        yield ("".join(names[i] for i in order), step, kept, removed, fails[own] - removed, int(cells[1 << own, 0]),
               good, toxic, shapley[own])


def filter_interactions(cells: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from counts by failure mask.

    ``cells`` has ``part``, ``mask`` (bit i: fails filter i of ``names``) and the
    columns of ``COUNTS``; equal cells are added.  The cells of a part, at most
    2**n after adding, meet in one task.
    """
    added = cells.groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in COUNTS))

    def audit(key: tuple[str], own: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), len(COUNTS)), np.int64)
        table[own["mask"]] = own[list(COUNTS)]
        return pd.DataFrame([(key[0], *row) for row in order_steps(table, names)],
                            columns=[part.split()[0] for part in STEPS.split(", ")])

    return added.groupBy("part").applyInPandas(audit, STEPS)


def text_failures(text: Column) -> Sequence[Column]:
    """Whether a text has under 100 words, repeats too many, has too many capitals, or holds a mark of code or markup."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    number = F.array_size(words)
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (
        number < 100,
        100 * F.array_size(F.array_distinct(words)) < 80 * number,
        100 * capitals > 10 * F.char_length(text),
        F.regexp_like(text, F.lit(r"[#$%&*|]")),
    )


def document_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language and failure mask, the last bit standing for repeated texts.

    A text is repeated if a document with a smaller id has the same.  Texts are
    compared by SHA-256.  Copies are counted before they meet, so a text that
    many documents share is a few rows by then.  Null texts count as empty, null
    languages as the empty one; rows that repeat an id count each.
    """
    text = F.coalesce("text", F.lit(""))
    mask = F.lit(0)
    for i, fails in enumerate(text_failures(text)):
        mask = mask + F.when(fails, 1 << i).otherwise(0)
    marked = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy("doc_id").agg(
        *(F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(kind) for name, kind in (("quality", "good"), ("toxic", "toxic")))
    )
    kinds = ("digest", "part", "mask", "good", "toxic")
    copies = (
        marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
        .groupBy("doc_id", *kinds).agg(F.count("*").alias("rows"))
        .groupBy(*kinds).agg(
            F.sum("rows").alias("rows"), F.min("doc_id").alias("first"), F.min_by("rows", "doc_id").alias("first_rows"))
    )
    earliest = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(earliest, F.col("first_rows")).otherwise(0)
    repeated = F.struct((F.col("mask") + 16).alias("mask"), (F.col("rows") - F.col("n")).alias("docs"))
    counted = copies.withColumn("n", originals).select(
        "part", "good", "toxic",
        F.inline(F.array(F.struct(F.col("mask"), F.col("n").alias("docs")), repeated)),
    )
    return counted.where("docs > 0").groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.col(kind)).alias(kind) for kind in ("good", "toxic")))


def audit_document_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All orders of five document filters, by language: four on the text alone (A to D) and repeated texts (E)."""
    return filter_interactions(document_cells(documents, labels), string.ascii_uppercase[:5])
