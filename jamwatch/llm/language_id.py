"""Language identification by cross-parsing.

A suffix automaton per language recognises every substring of labelled text in
that language.  A document is parsed greedily into the longest phrases that
each automaton knows; the language that needs the fewest phrases for the text's
length wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled text for each automaton: so many documents, and so many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 100, 300
#: Bytes parsed in a row; longer texts are parsed in several such blocks.
BLOCK = 256
#: Bytes of text parsed at once.
GROUP_BYTES = 1 << 20


def symbols() -> np.ndarray:
    """Symbol of every byte: A-Z as a-z, and one for all that is neither a letter nor part of one."""
    table = np.zeros(256, np.int64)
    letters = np.arange(97, 123)
    table[letters] = table[letters - 32] = np.arange(1, 27)
    table[128:192] = np.arange(27, 91)  # later bytes of a character
    table[192:] = 91 + np.arange(64) % 32  # first bytes
    return table


ALPHABET = 123
PAD = ALPHABET  # an extra symbol that leaves the parse as it is


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] > length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return moves


def parse_table(text: bytes) -> np.ndarray:
    """The automaton of ``text`` as a flat table for ``count_phrases``.

    An entry is twice the next state's row, plus one if a new phrase begins there.
    """
    moves = suffix_automaton(symbols()[np.frombuffer(text, np.uint8)].tolist())
    width = ALPHABET + 1
    start = np.zeros(width, np.int64)
    for symbol, state in moves[0].items():
        start[symbol] = state * width
    table = np.tile((start * 2 + 1).astype(np.int32), (len(moves), 1))
    for state, own in enumerate(moves):
        for symbol, target in own.items():
            table[state, symbol] = target * width * 2
    table[:, PAD] = np.arange(len(moves)) * width * 2
    return table.ravel()


def count_phrases(columns: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases in each of many blocks; ``columns[i]`` has the i-th symbol of every block."""
    state = np.zeros(columns.shape[1], np.int32)
    phrases = np.zeros(columns.shape[1], np.int32)
    for column in columns:
        entry = table[state + column]
        phrases += entry & 1
        state = entry >> 1
    return phrases


def phrase_rates(texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
    """Phrases per byte of every text (rows) in every language (columns)."""
    sizes = np.array([len(text) for text in texts], np.int64)
    blocks = -(-sizes // BLOCK)
    padded = np.full(int(blocks.sum()) * BLOCK, PAD, np.int32)
    first = np.concatenate(([0], np.cumsum(blocks)))
    coded = symbols()
    for at, text in zip(first.tolist(), texts):
        padded[at * BLOCK:at * BLOCK + len(text)] = coded[np.frombuffer(text, np.uint8)]
    columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    counts = np.array([np.concatenate(([0], np.cumsum(count_phrases(columns, table)))) for table in tables])
    return ((counts[:, first[1:]] - counts[:, first[:-1]]) / np.maximum(sizes, 1)).T


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A bounded sample of text per value of ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Rows are taken in the
    order of a hash of their ids; rows without text or language are left out.
    Another hash chooses the place in the text that is learned from, as many
    documents may open with the same header or notice.
    """
    # The hash range holds about four times the sample of the rarest language, whatever the size of the table.
    known = labelled.where("lang is not null and length(text) > 0").withColumn("_order", F.xxhash64("doc_id"))
    places = F.greatest(F.char_length("text") - SAMPLE_CHARS + 1, F.lit(1))
    place = (F.pmod(F.xxhash64("doc_id", F.lit(1)), places) + 1).cast("int")
    pick = F.struct("_order", F.substring("text", place, SAMPLE_CHARS).alias("text"))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = F.create_map(*(x for lang, n in counts.items() for x in (F.lit(lang), F.lit(4 * SAMPLE_DOCUMENTS / n))))
    near = (F.pmod("_order", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000) if counts else F.lit(False)
    sample = known.where(near).groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(pick)), 1, SAMPLE_DOCUMENTS).alias("rows"))
    return {row["lang"]: "\n".join(x["text"] for x in row["rows"]).encode() for row in sorted(sample.collect())}


def identify_languages(documents: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (how far the runner-up is behind, 0 to 1) of whole texts.

    A text without a letter, and a null one, is ``und`` with score 0, as is
    every text if nothing was learned.  On equal phrase counts the first
    language in alphabetical order wins.
    """
    names = sorted(samples)
    tables = documents.sparkSession.sparkContext.broadcast([parse_table(samples[name]) for name in names])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.encode() for text in batch.column(1).to_pylist()]
            ends = np.cumsum([len(text) for text in texts])
            cuts = [0, *(np.flatnonzero(np.diff(ends // GROUP_BYTES)) + 1).tolist(), len(texts)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                rates = phrase_rates(texts[low:high], tables.value)
                best = rates.argmin(axis=1)
                two = np.sort(np.column_stack((rates, np.ones(len(rates)))), axis=1)[:, :2]
                score = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array([names[i] for i in best], pa.string()),
                     pa.array(np.clip(score, 0, 1))],
                    names=["doc_id", "lang_pred", "score"],
                )

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spoken = F.regexp_like("text", F.lit(r"\p{L}")) if names else F.lit(False)
    silent = texts.where(~spoken).select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.where(spoken).mapInArrow(rows, "doc_id long, lang_pred string, score double").union(silent)


def language_report(documents: DataFrame) -> DataFrame:
    """Predicted language of every document; a third of them, by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = learn_languages(documents.where(~held_out))
    return identify_languages(documents, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
