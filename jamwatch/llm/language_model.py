"""Class-based bigram language model: word classes from exchange clustering, and the score of every text.

The probability of a word is that of its class after the class before it, times
that of the word in its class.  Words move between classes as long as that makes
the training texts more likely.  Counts cover every word of every training text.
The most frequent words, a fixed number, have classes of their own choice and fit in every task;
all other words share one class, and their counts are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamwatch.llm.columns import Workspace
from jamwatch.llm.word_hashes import WordHasher

#: Words that are clustered; a table of them takes about 2 MB.
FREQUENT = 1 << 17
CLASSES = 48
ROUNDS = 6
#: Parts in which the words are spread over tasks, and learned tokens for each of the tasks that add them up.
BUCKETS = 1024
TASK_TOKENS = 1 << 22
#: Bytes of a pair of words, enough for ten million frequent words.
KEY_BYTES = 6
#: Added to every count of a word, and how many observations a class's own frequency counts for after another class.
ADDED = 0.1
PRIOR = 5.0
#: Hash that stands for the end of a text.
END = 0
ENCODED = "row long, doc_id long, held_out boolean, tokens binary, rare array<long>"


def texts_by_word(documents: DataFrame) -> DataFrame:
    """Row, id, held-out mark and text of every document; null texts are empty."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return documents.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts; every text ends with the word ``END``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, first, words in hasher.groups(batch.column(0)):
                own, n = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(own, np.uint64(END)).view(np.int64)), pa.array(np.append(n, len(first) - 1))],
                    names=["word", "n"])

    return texts.select("text").mapInArrow(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words: sorted hashes with their counts, and the totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    @property
    def end(self) -> int:
        """Number of the end mark."""
        return int(np.searchsorted(self.words, np.uint64(END)))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent ones, or their number for any other."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, len(self.words))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> Vocabulary:
    """The ``most`` most frequent words of those seen twice or more, and always the end mark.

    Words seen once stand for those never seen.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    repeated = counts.where((F.col("n") > 1) | (F.col("word") == END))
    order = [F.desc(F.col("word") == END), F.desc("n"), F.col("word")]
    top = {row["word"] % (1 << 64): row["n"] for row in repeated.orderBy(*order).limit(most).collect()} or {END: 0}
    words = np.array(sorted(top), np.uint64)
    return Vocabulary(words, np.array([top[int(word)] for word in words]), total["tokens"], total["types"])


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text as numbers of frequent words, closed by the end mark, and the hashes of its other words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at, first, words in hasher.groups(batch.column(3)):
                numbers = vocabulary.numbers(words).astype("<i4")
                bounds = list(zip(first[:-1].tolist(), first[1:].tolist()))
                end = np.array([vocabulary.end], "<i4").tobytes()
                other = words.view(np.int64)
                rare = numbers == len(vocabulary.words)
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(at, len(bounds)) for column in batch.columns[:3]),
                     pa.array([numbers[i:k].tobytes() + end for i, k in bounds], pa.binary()),
                     pa.array([other[i:k][rare[i:k]] for i, k in bounds], pa.list_(pa.int64()))],
                    names=["row", "doc_id", "held_out", "tokens", "rare"],
                )

    return texts.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(rows, ENCODED)


def transitions(column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word before, word and row of every token of encoded texts; an end mark stands before each text."""
    texts = column.to_pylist()
    after = np.frombuffer(b"".join(texts), "<i4")
    lengths = np.array([len(text) // 4 for text in texts])
    before = np.roll(after, 1)
    before[np.cumsum(lengths) - lengths] = end
    return before, after, np.repeat(np.arange(len(texts)), lengths)


def packed(bucket: np.ndarray, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Counted keys as one binary value for each of the ``BUCKETS``.

    It begins with the number of bytes that its largest count needs.  Then come
    the first bytes of all keys, the second ones and so on, and likewise the
    counts; this takes less memory than whole numbers and compresses well.
    """
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    n, ends = n[order], np.cumsum(np.bincount(bucket, minlength=BUCKETS)).tolist()
    own, counts = (np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T) for numbers in (keys[order], n))
    rows = []
    for begin, end in zip([0, *ends[:-1]], ends):
        width = (int(n[begin:end].max(initial=1)).bit_length() + 7) // 8
        rows.append(bytes([width]) + own[:KEY_BYTES, begin:end].tobytes() + counts[:width, begin:end].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(rows, pa.binary())],
                                      names=["bucket", "pairs"])


def unpacked(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of some values of :func:`packed`."""
    parts = [np.frombuffer(value, np.uint8, offset=1).reshape(KEY_BYTES + value[0], -1) for value in values]
    pairs = np.zeros((sum(part.shape[1] for part in parts), 16), np.uint8)
    at = 0
    for part in parts:
        own = pairs[at:at + part.shape[1]]
        own[:, :KEY_BYTES], own[:, 8:8 + len(part) - KEY_BYTES] = part[:KEY_BYTES].T, part[KEY_BYTES:].T
        at += len(own)
    return tuple(pairs.view("<i8").T)


def added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def neighbours(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``pairs``: for every ``BUCKETS``-th word, which words stand beside it in the learned texts, and how often.

    A key is word * 2 * size + neighbour, where ``size`` is one more than the
    number of frequent words; a neighbour before the word has ``size`` added.
    Pairs are first added up by both words, so that no frequent word fills a task;
    what then meets by one word is at most one count for every other word.
    """
    size, end = len(vocabulary.words) + 1, vocabulary.end
    tasks = min(BUCKETS, 1 + vocabulary.tokens // TASK_TOKENS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, _ = transitions(batch.column(0), end)
            keys = np.sort(before.astype(np.int64) * size + after)
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, n = keys[starts], np.diff(starts, append=len(keys))
            yield packed(keys % BUCKETS, keys, n)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, waiting = unpacked([]), []
        for batch in batches:
            waiting.append(unpacked(batch.column(1).to_pylist()))
            if sum(len(keys) for keys, _ in waiting) > len(sums[0]):  # so that the sums are not sorted for every batch
                sums, waiting = added_up(*map(np.concatenate, zip(sums, *waiting))), []
        keys, n = added_up(*map(np.concatenate, zip(sums, *waiting)))
        before, after = np.divmod(keys, size)
        for word, beside in ((before, after), (after, before + size)):
            yield packed(word % BUCKETS, word * 2 * size + beside, n)

    schema = "bucket int, pairs binary"
    counted = encoded.where("not held_out").select("tokens").mapInArrow(count, schema)
    merged = counted.repartition(tasks, "bucket").mapInArrow(merge, schema)
    return merged.repartition(tasks, "bucket").groupBy("bucket").agg(F.collect_list("pairs").alias("pairs"))


def class_pairs(beside: DataFrame, classes: np.ndarray, number: int) -> np.ndarray:
    """How often each class follows each other one in the texts that are learned from."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(number * number, np.int64)
        for batch in batches:
            for values in batch.column(0):
                keys, n = unpacked(values.as_py())
                word, other = np.divmod(keys, 2 * len(classes))
                after = other < len(classes)
                pair = classes[word[after]] * number + classes[other[after]]
                seen += np.bincount(pair, n[after], number * number).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(number * number)), pa.array(seen)], names=["pair", "n"])

    table = np.zeros((number, number))
    counted = beside.select("pairs").mapInArrow(pairs, "pair long, n long")
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[divmod(row["pair"], number)] = row["n"]
    return table


def likelihood(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def gains(place: np.ndarray, slot: np.ndarray, n: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Change of the log-likelihood when each word moves to each class, against staying.

    Word ``place``, in ascending order, stands ``n`` times beside the class of
    ``slot``: from 0 the classes that follow it, from their number on those before it.
    ``own`` has the words' classes and ``table`` counts pairs of classes.  All
    other words, and the word itself where it is its own neighbour, count as they stand.
    """
    number = len(table)

    def added(pairs: np.ndarray, at: np.ndarray, count: np.ndarray, mine: np.ndarray) -> np.ndarray:
        """What ``count`` adds to each class in row ``at`` of ``pairs``; in its own class it is part of them already."""
        rows = np.arange(len(count))
        now = likelihood(pairs)
        change = likelihood(pairs[at] + count[:, None]) - now[at]
        change[rows, mine] = now[at, mine] - likelihood(pairs[at, mine] - count)
        return change

    beside = np.concatenate((table, table.T), axis=1).T  # by slot: how often each class stands there
    gain = np.zeros((len(own), number))
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    if len(starts):
        gain[place[starts]] = np.add.reduceat(added(beside, slot, n, own[place]), starts)
    for side, totals in ((slot < number, table.sum(axis=1)), (slot >= number, table.sum(axis=0))):
        gain -= added(totals[None], np.zeros(len(own), int), np.bincount(place[side], n[side], len(own)), own)
    return gain - gain[np.arange(len(own)), own][:, None]


def exchange(beside: DataFrame, classes: np.ndarray, table: np.ndarray, free: int, moving: np.ndarray) -> np.ndarray:
    """Classes after every ``moving`` word has gone to the one of the first ``free`` that makes the texts most likely.

    Empty classes stay empty, as all words would find the same one.
    Words are spread over tasks; a new class comes back for each frequent word at most.
    """
    number = len(table)
    slots = np.concatenate((classes, classes + number))

    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = np.arange(bucket, len(classes), BUCKETS)
                keys, n = unpacked(values.as_py())
                word, other = np.divmod(keys, 2 * len(classes))
                seen = np.bincount(word // BUCKETS * 2 * number + slots[other], n, len(words) * 2 * number)
                seen.reshape(len(words), 2 * number)[~moving[words]] = 0
                found = np.flatnonzero(seen)
                gain = gains(found // (2 * number), found % (2 * number), seen[found], classes[words], table)[:, :free]
                gain[:, table[:free].sum(axis=1) == 0] = -np.inf
                best = gain.argmax(axis=1)
                moved = (gain[np.arange(len(words)), best] > 1e-6) & moving[words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[moved].astype(np.int32)), pa.array(best[moved].astype(np.int32))], names=["word", "class"])

    fresh = classes.copy()
    for row in beside.select("bucket", "pairs").mapInArrow(moves, "word int, class int").collect():
        fresh[row["word"]] = row["class"]
    return fresh


def cluster_words(
    beside: DataFrame, vocabulary: Vocabulary, number: int = CLASSES, rounds: int = ROUNDS
) -> tuple[np.ndarray, np.ndarray]:
    """Class of each frequent word and, last, of all others together; and how often the classes follow each other.

    ``beside`` comes from :func:`neighbours`.
    The end mark and the other words keep classes of their own, the last two.
    All words move at once, which can make the texts less likely than before;
    such a round is taken back, and half as many words move in the next ones.
    """
    free, size = number - 2, len(vocabulary.words)
    classes = np.full(size + 1, number - 1)
    classes[np.argsort(-vocabulary.counts, kind="stable")] = np.arange(size) % free
    classes[vocabulary.end] = number - 2
    best, shares = (-np.inf, classes, np.zeros((number, number))), 1
    for turn in range(rounds + 1):
        table = class_pairs(beside, classes, number)
        value = likelihood(table).sum() - likelihood(table.sum(axis=0)).sum() - likelihood(table.sum(axis=1)).sum()
        if value > best[0]:
            best = value, classes, table
        else:
            shares *= 2
        if turn < rounds:
            _, classes, table = best
            moving = np.arange(size + 1) % shares == turn % shares  # words are in the order of their hashes
            moving[[vocabulary.end, size]] = False
            classes = exchange(beside, classes, table, free, moving)
    return best[1:]


def score_frequent(encoded: DataFrame, vocabulary: Vocabulary, classes: np.ndarray, table: np.ndarray) -> DataFrame:
    """Numbers of tokens and log10 probabilities of every text, but for what its other words add."""
    number, size = len(table), len(vocabulary.words)
    share = (table.sum(axis=0) + ADDED) / (table.sum() + ADDED * number)
    step = np.log10((table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR))
    in_class = np.bincount(classes[:size], vocabulary.counts, number)[classes[:size]]
    inside = np.append(np.log10(np.where(in_class > 0, vocabulary.counts / np.maximum(in_class, 1), 1)), 0)
    alone = np.append(np.log10((vocabulary.counts + ADDED) / (vocabulary.tokens + ADDED * (vocabulary.types + 1))), 0)
    known = np.append(vocabulary.counts > 0, False)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, row = transitions(batch.column(3), vocabulary.end)
            sums = [np.bincount(row, values, batch.num_rows) for values in (
                alone[after], step[classes[before], classes[after]] + inside[after])]
            counts = [np.bincount(row, values, batch.num_rows).astype(np.int64) for values in (None, known[after])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(pa.array, counts), *map(pa.array, sums)],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return encoded.select("row", "doc_id", "held_out", "tokens").mapInArrow(
        scores, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def language_model_report(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of every whole text under the class model and, as a base, under single word counts.

    A tenth of the documents, by a checksum of the id, is never learned from.
    Null and empty texts hold the end mark only; rows that repeat an id each get
    their score; with nothing to learn from, every token is as likely as any.
    """
    work = Workspace(documents.sparkSession, "language-model")
    texts = texts_by_word(documents)
    counts = work.store(word_counts(texts.where("not held_out")), "word-counts")
    vocabulary = frequent_words(counts, frequent)
    encoded = work.store(encode(texts, vocabulary), "encoded-texts")
    classes, table = cluster_words(work.store(neighbours(encoded, vocabulary), "neighbours"), vocabulary)

    other_tokens = vocabulary.tokens - int(vocabulary.counts.sum())
    other_types = vocabulary.types - int((vocabulary.counts > 0).sum())
    n = F.coalesce("n", F.lit(0)) + ADDED
    rare = (
        encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(n / (vocabulary.tokens + ADDED * (vocabulary.types + 1)))).alias("rare_alone"),
            F.sum(F.log10(n / (other_tokens + ADDED * (other_types + 1)))).alias("rare_inside"))
    )
    scored = score_frequent(encoded, vocabulary, classes, table).join(rare, "row", "left").fillna(0)
    return work.finish(scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("rare_alone")).alias("base_score"),
        (F.col("score") + F.col("rare_inside")).alias("score"),
    ))
