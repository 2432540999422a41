"""Clustering, filter audit and language model against brute-force versions and held-out texts."""

import collections
import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jamwatch.llm import language_model
from jamwatch.llm.clustering import cluster_vectors, reassign
from jamwatch.llm.filter_audit import audit_document_filters, surviving
from jamwatch.llm.language_model import language_model_report

VECTORS = "vec_id long, embedding array<float>, cluster string"


def made_up_vectors(size):
    pick = np.random.default_rng(5)
    rows = [(i, [float(x) for x in pick.normal(i % 5, 0.4, size)], "x") for i in range(120)]
    rows += [(120 + i, rows[i][1], None) for i in range(20)]  # equal vectors
    rows += [(140, [0.0] * size, "x"), (140, [0.0] * size, "x"), (141, [-0.0001] * size, "x")]
    unusable = [None, [], [1.0] * (size - 1), [None] * size, [math.nan] * size, [math.inf] * size, [3e38] * size]
    return rows, [(200 + i, vector, "x") for i, vector in enumerate(unusable)]


@pytest.mark.parametrize("clusters", [1, 4, 500])
def test_clusters_equal_plain_k_means(spark, clusters):
    rows, unusable = made_up_vectors(6)
    points = [(i, tuple(math.floor(1024 * float(np.float32(x))) for x in vector)) for i, vector, _ in rows]
    order = sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())
    centroids = [point for _, point in order[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), k) for k, c in enumerate(centroids))

    for _ in range(6):
        groups = collections.defaultdict(list)
        for _, point in points:
            groups[nearest(point)[1]].append(point)
        centroids = [tuple(sum(x) // len(groups[k]) for x in zip(*groups[k])) if groups[k] else c
                     for k, c in enumerate(centroids)]
    expected = sorted((i, *nearest(point)[::-1]) for i, point in points)
    found = cluster_vectors(spark.createDataFrame(rows + unusable, VECTORS).repartition(3), clusters, 6, size=6).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == expected
    for r in found:
        assert r["inertia"] == sum(d for _, _, d in expected)
        assert r["cluster_inertia"] == sum(d for _, k, d in expected if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
    assert cluster_vectors(spark.createDataFrame(unusable, VECTORS), size=6).count() == 0


def test_bounds_spare_distances():
    pick = np.random.default_rng(1)
    points = np.concatenate([pick.normal(5000 * k, 300, (200, 8)) for k in range(4)]).astype(np.int32)
    history = np.stack([np.stack([points[200 * k] + move for k in range(4)]) for move in (0, 60, 30)]).astype(np.int64)
    cluster, distance, computed = np.zeros(800, int), np.zeros((800, 4)), np.zeros((800, 4), np.uint16)
    for rounds in (1, 2, 3):
        cluster = reassign(points, cluster, distance, computed, history[:rounds])
        assert (cluster == np.repeat(np.arange(4), 200)).all()
    assert (computed == 0).all()


def failures(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), text in earlier)


def test_filter_audit(spark, docs, texts, no_docs):
    texts = {**texts, 500: "SHOUTING # " * 60, 501: "a\x0bb c " * 40, 502: "a\x0bb c " * 40}
    langs = {i: (None, "en", "fr")[i % 3] for i in texts}
    labels = [(i, i % 2, None if i % 5 == 0 else int(i % 7 == 0)) for i in texts if i % 4]
    rows, seen = [], set()
    for i in sorted(texts):
        own = texts[i] or ""
        rows.append((langs[i] or "", failures(own, seen), *next(((q, t) for k, q, t in labels if k == i), (0, 0))))
        seen.add(own)
    expected = {}
    for part in ("", "en", "fr"):
        own, shapley = [r for r in rows if r[0] == part], collections.Counter()
        for order in itertools.permutations(range(5)):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                shapley[f] += len(gone)
                expected[part, "".join("ABCDE"[k] for k in order), step] = [
                    len(left), len(gone), sum(r[1][f] for r in own) - len(gone),
                    sum(r[1][f] and sum(r[1]) == 1 for r in own), sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone), f]
        for key, value in expected.items():
            if key[0] == part:
                value[-1] = shapley[value[-1]]
    table = spark.createDataFrame([(i, t, langs[i], 1) for i, t in texts.items()], "doc_id long, text string, lang string, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_document_filters(table.repartition(3), marks).collect()
    assert {tuple(r)[:3]: list(tuple(r)[3:]) for r in found} == expected and len(found) == 3 * 600
    assert audit_document_filters(table.limit(0), marks).count() == 0


def test_rows_that_repeat_an_id_do_not_repeat_a_text(spark):
    table = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (2, "x", "en")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = audit_document_filters(table, marks).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"]) == (2, 1)


def test_subsets_visited_by_gray_code():
    cells = np.random.default_rng(2).integers(0, 9, (16, 2))
    states = surviving(cells, 4)
    assert all((states[s] == cells[[m for m in range(16) if not m & s]].sum(axis=0)).all() for s in range(16))


def made_up_sentences(number):
    """Sentences of invented words in which kinds of words follow each other."""
    pick = np.random.default_rng(9)
    kinds = [[f"{kind}{i}" for i in range(40)] for kind in ("the", "big", "dog", "sees")]
    return [" ".join(kinds[k % 4][pick.integers(40)] for k in range(pick.integers(4, 60))) for _ in range(number)]


@pytest.mark.parametrize("frequent", [30, 1 << 17])
def test_language_model(spark, frequent):
    texts = dict(enumerate(made_up_sentences(400))) | {1000: None, 1001: "", 1002: "unseen É words", 1003: "The0 the0"}

    def split(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]

    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = collections.Counter(word for i, text in texts.items() if not held_out[i] for word in split(text))
    total = sum(counts.values())
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, row int").repartition(3)
    rows = {r["doc_id"]: r for r in language_model_report(docs, frequent).collect()}
    assert set(rows) == set(texts)
    for i, r in rows.items():
        words = split(texts[i])
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert r["base_score"] == pytest.approx(base)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[i], len(words), sum(counts[word] > 0 for word in words), total)
    new = [r for i, r in rows.items() if held_out[i]]
    gain = sum(r["score"] - r["base_score"] for r in new) / sum(r["n_tokens"] for r in new)
    assert gain > (0.4 if frequent > 1000 else 0.0)  # four kinds in turn: log10(4) = 0.6 at best
    assert language_model_report(docs.limit(0)).count() == 0


def test_gains_equal_the_change_of_the_likelihood():
    """For a word that is not its own neighbour and whose neighbours are in other classes."""
    pick = np.random.default_rng(4)
    classes, words = np.array([0, 0, 1, 1, 2, 2, 3]), 7
    pairs = pick.integers(1, 9, (words, words)).astype(float)
    pairs[6, [6, *range(4)]] = pairs[[6, *range(4)], 6] = 0

    def total(own):
        table = np.zeros((5, 5))
        np.add.at(table, (own[:, None], own[None, :]), pairs)
        f = language_model.likelihood
        return table, f(table).sum() - f(table.sum(axis=0)).sum() - f(table.sum(axis=1)).sum()

    table, before = total(classes)
    slots = [(2, pairs[6, 4:6].sum()), (5 + 2, pairs[4:6, 6].sum())]
    gain = language_model.gains(np.zeros(2, int), np.array([s for s, _ in slots]), np.array([n for _, n in slots]),
                                np.array([3]), table)[0]
    for group in (0, 1, 3, 4):
        moved = classes.copy()
        moved[6] = group
        assert gain[group] == pytest.approx(total(moved)[1] - before)


def test_packed_counts_come_back():
    pick = np.random.default_rng(6)
    keys = np.unique(pick.integers(0, 1 << 40, 5000))
    n = pick.integers(1, 300, len(keys))
    n[:3] = 255, 256, 1 << 40
    values = language_model.packed(keys % language_model.BUCKETS, keys, n).column(1).to_pylist()
    found = language_model.added_up(*language_model.unpacked(values))
    assert (found[0] == keys).all() and (found[1] == n).all()
    assert [len(own) for own in language_model.added_up(*language_model.unpacked([]))] == [0, 0]
