"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are tokenised on the executors and cut into pieces no longer than a
sequence.  Pieces are then placed by best fit, longest first, in synchronous
rounds: one round places all pieces of one length.  Each piece goes to the
smallest gap that holds it; its rank among the equal pieces decides which one,
so no two pieces claim the same place.  Equal pieces are interchangeable, and so
are equal gaps, so the rounds need only the number of pieces of each length: at
most as many numbers as a sequence has tokens.
"""

from __future__ import annotations

import base64
import bisect
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.llm.columns import stored

#: How a byte-level BPE vocabulary of this kind splits a text before merging.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as ``PARTS`` has it; Python's own also has the separators 1C to 1F.
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")
#: Runs of so many blanks are split off first, as the matcher of ``PARTS`` fails within a run of a million.
LONG_BLANKS = 500_000
#: Marks in a text that are one token; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
#: Groups in which the pieces of one length are ranked.
SPREAD = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_encoder(ranks: bytes) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file: a token in base64 and its id on each line.
    ``END_OF_TEXT`` in a text counts as that mark, not as its letters.
    """
    known = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    mixed, blank = (
        tiktoken.Encoding("byte-level", pat_str=parts, mergeable_ranks=known, special_tokens={}) for parts in (PARTS, r"\s+")
    )

    mark = np.array([len(known)], "<u4").tobytes()

    def plain(text: str) -> bytes:
        ids, done = [], 0
        for run in BLANKS.finditer(text) if len(text) >= LONG_BLANKS else ():
            start, end = run.span()
            if end - start >= LONG_BLANKS:
                end -= end < len(text)  # the last blank before other text is not in the run's part
                ids += mixed.encode_ordinary(text[done:start]) + blank.encode_ordinary(text[start:end])
                done = end
        return np.array(ids + mixed.encode_ordinary(text[done:]), "<u4").tobytes()

    return lambda text: mark.join(map(plain, text.split(END_OF_TEXT)))


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most ``capacity`` ids with their starts; only the first may be shorter than the others."""
    total = len(ids) // 4
    start = 0
    end = (total - 1) % capacity + 1
    while start < total:
        yield start, ids[4 * start:4 * end]
        start, end = end, end + capacity


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """The pieces of every document's ids, followed by ``end_id``, with a checksum of the ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks)
        closing = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts = (column.to_pylist() for column in batch.slice(at, 256).columns)
                rows = [
                    (doc_id, number, start, len(own) // 4, zlib.crc32(own))
                    for doc_id, text in zip(ids, texts)
                    for number, (start, own) in enumerate(cut(encode(text) + closing, capacity))
                ]
                names = ("doc_id", "piece", "start", "length", "ids_crc32")
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names=list(names)
                )

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, PIECES)


def best_fit_rounds(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, pieces in each, offset).

    Exactly best fit with the longest pieces first.  ``counts`` has the number
    of pieces by length.
    """
    gaps: list[int] = []  # sizes of open gaps, sorted
    runs: dict[int, list[tuple[int, int]]] = {}  # by gap: (first sequence, sequences) with that gap
    placed, opened = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not runs.setdefault(gap, []):
                bisect.insort(gaps, gap)
            runs[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = runs[gap].pop()
                if not runs[gap]:
                    gaps.pop(at)
            else:
                gap, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = gap // length
            full = min(number, left // each)
            if full:
                placed.append((length, rank, full * each, first, each, capacity - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number and left:  # the last sequence takes what is left
                placed.append((length, rank, left, first + full, left, capacity - gap))
                leave(gap - left * length, first + full, 1)
                left, full = 0, full + 1
            leave(gap, first + full, number - full)
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as best fit needs.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).
    Equal rows get places of their own; an empty table stays empty.
    """
    spark = pieces.sparkSession
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SPREAD)))
    counts = parted.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    rounds = spark.createDataFrame(
        best_fit_rounds(lengths, capacity),
        "length long, _rank long, _pieces long, _first long, _each long, _offset long",
    )
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    # Both broadcast tables are bounded by the sequence length, not by the input.
    ranked = parted.withColumn("_own", own).join(F.broadcast(starts), ["length", "_part"]).withColumn(
        "_at", F.col("_start") + F.col("_own")
    )
    after = F.col("_at") - F.col("_rank")
    return (
        ranked.join(F.broadcast(rounds), "length").where((after >= 0) & (after < F.col("_pieces")))
        .withColumn("sequence_id", F.col("_first") + F.floor(after / F.col("_each")))
        .withColumn("offset", F.col("_offset") + after % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Every document's pieces and their places in sequences of ``capacity`` tokens.

    ``ranks_path`` is a byte-level BPE rank file, read on the driver.  Null and empty texts take one place, the end mark's.
    """
    with open(ranks_path, "rb") as file:
        pieces = token_pieces(documents, file.read(), capacity)
    return pack(stored(pieces, "token-pieces"), capacity)
