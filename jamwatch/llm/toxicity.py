"""Toxicity scores from weak supervision.

Many weak voters, words and word beginnings that labelled toxic documents
favour, each vote on a document.  A generative model looks at the votes alone:
it estimates how often each voter is right and which voters repeat each other,
and gives every sampled document a probability of being toxic.  A linear
classifier learns those probabilities and scores the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamwatch.llm.columns import stored
from jamwatch.llm.word_hashes import WordHasher

#: Labelled documents that the model is fitted on, at most about so many.
SAMPLE_DOCUMENTS = 20_000
VOTERS = 300
#: A word beginning is so many bytes.
BEGINNING = 4
#: Share of toxic documents among the labelled ones that hold a voter, at least; this takes four or more of them.
LEAST_TRUST = 0.9
#: Votes that a voter's record on the labelled sample counts for.
TRUSTED = 20
#: Bytes between words: ASCII other than letters and digits.
GAPS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the voters with their weights, and the score's intercept."""

    voters: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(votes @ self.weights + self.intercept)))


def _features(first: np.ndarray, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning; beginnings get hashes of their own."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.concatenate((row, row)), np.concatenate((words, ~starts))


def document_features(texts: DataFrame) -> DataFrame:
    """``toxic`` and the distinct features of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(GAPS)
        for batch in batches:
            for at, first, *hashes in hasher.groups(batch.column(1), BEGINNING):
                row, feature = _features(first, *hashes)
                own = [np.unique(part) for part in np.split(
                    feature[np.argsort(row, kind="stable")], np.cumsum(2 * np.diff(first))[:-1])]
                bounds = np.cumsum([0, *map(len, own)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(own)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(own).view(np.int64)))],
                    names=["toxic", "features"],
                )

    return texts.mapInArrow(rows, "toxic int, features array<long>")


def label_model(votes: np.ndarray, trust: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of being toxic of every row of the 0/1 matrix ``votes``, estimated from the votes.

    A voter that does not fire abstains, which says nothing, but a document on
    which all abstain is taken for clean.  How often a firing voter is right
    starts at ``trust``, worth ``TRUSTED`` votes, and follows the other voters.
    Voters that fire together more often than the two classes explain share one
    vote on the documents where they do.
    """
    fired = votes.sum(axis=0)
    voted = votes.any(axis=1)
    toxic = np.where(voted, 0.9, 0.01)
    for _ in range(rounds):
        prior = np.clip(toxic.mean(), 1e-4, 0.5)
        hit, false = toxic @ votes / toxic.sum(), (1 - toxic) @ votes / (1 - toxic).sum()
        rest = votes - np.outer(toxic, hit) - np.outer(1 - toxic, false)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        alike = rest.T @ rest / len(rest) / np.outer(spread, spread)
        share = votes / np.maximum(1, votes @ np.where(alike > 0.2, alike, 0))
        right = np.clip((toxic @ votes + TRUSTED * trust) / (fired + TRUSTED), 0.01, 0.99)
        base = np.log(prior / (1 - prior))
        odds = base + share @ (np.log(right / (1 - right)) - base)
        toxic = np.where(voted, 1 / (1 + np.exp(-odds)), 0.01)
    return toxic


def fit_linear(votes: np.ndarray, target: np.ndarray, rounds: int = 25, penalty: float = 0.3) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression on probabilities, by Newton's method."""
    inputs = np.column_stack((votes, np.ones(len(votes))))
    weights = np.zeros(inputs.shape[1])
    ridge = np.diag(np.append(np.full(votes.shape[1], penalty), 1e-6))
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (target - guess) - ridge @ weights
        bend = (inputs * (guess * (1 - guess) + 1e-6)[:, None]).T @ inputs + ridge
        weights += np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) covers.

    A sample of ``SAMPLE_DOCUMENTS`` is used, chosen by a hash of the id; only
    its votes reach the driver.  Rows without a label are left out.  Without
    toxic examples no document scores high.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.join(chosen, "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(document_features(texts).withColumn("row", F.monotonically_increasing_id()), "toxicity-sample")

    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    trust = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)
    chosen_voters = (
        counts.withColumn("trust", trust).where(F.col("trust") >= LEAST_TRUST)
        .orderBy(F.desc(F.col("toxic") * F.col("trust")), "feature").limit(VOTERS)
    )
    records = {row["feature"] % (1 << 64): row["trust"] for row in chosen_voters.collect()}
    voters = np.array(sorted(records), np.uint64)
    if not len(voters):
        return ToxicityModel(voters, np.zeros(0), -5.0)

    column = {int(voter): i for i, voter in enumerate(voters.view(np.int64))}
    known_voters = F.array(*(F.lit(voter) for voter in column))
    fired = sample.select(F.array_intersect("features", known_voters).alias("fired")).collect()
    votes = np.zeros((len(fired), len(voters)))
    for i, row in enumerate(fired):
        votes[i, [column[voter] for voter in row["fired"]]] = 1
    weights = fit_linear(votes, label_model(votes, np.array([records[int(voter)] for voter in voters])))
    return ToxicityModel(voters, weights[:-1], float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty ones get the score of no votes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(GAPS)
        maybe = np.zeros(1 << 16, bool)
        maybe[model.voters >> np.uint64(48)] = True
        for batch in batches:
            for at, first, *hashes in hasher.groups(batch.column(1), BEGINNING):
                row, feature = _features(first, *hashes)
                some = np.flatnonzero(maybe[feature >> np.uint64(48)])
                votes = np.zeros((len(first) - 1, len(model.voters)))
                if len(some):
                    place = np.minimum(np.searchsorted(model.voters, feature[some]), len(model.voters) - 1)
                    real = model.voters[place] == feature[some]
                    votes[row[some[real]], place[real]] = 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(votes)), pa.array(model.score(votes))], names=["doc_id", "score"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, score double")


def toxicity_report(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score of every document; a quarter of them, by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
