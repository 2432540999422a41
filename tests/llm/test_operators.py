"""Corpus operators against brute-force versions on small made-up texts."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jamwatch.llm import line_dedup, ngram_join
from jamwatch.llm.decontamination import contamination
from jamwatch.llm.exact_dedup import exact_duplicates, summarise
from jamwatch.llm.fixity import audit_replicas, warc_records
from jamwatch.llm.line_dedup import drop_repeated_lines
from jamwatch.llm.ngram_join import similar_documents
from jamwatch.llm.packing import best_fit_rounds, pack_documents
from jamwatch.llm.secrets import Rule, scan_versions, secret_report
from jamwatch.llm.sharding import curve_shards, document_shards, hilbert_index


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_exact_duplicates(docs, texts, no_docs):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[lowered(text)].append(i)
    for counters in (3, 1000):  # with few counters, no group counts as frequent
        rows = {r["doc_id"]: r for r in exact_duplicates(docs, counters=counters).collect()}
        for own in groups.values():
            assert all((rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (max(own), len(own), i == max(own))
                       for i in own)
    assert exact_duplicates(no_docs).count() == 0


def test_frequent_values_survive_the_summary():
    import pyarrow as pa

    values = ["a", "b"] * 300 + [str(i) for i in range(900)]
    held = next(summarise(iter([pa.RecordBatch.from_pydict({"v": values[i::7]}) for i in range(7)]), 10)).to_pydict()
    assert {"a", "b"} <= set(held["digest"]) and len(held["digest"]) <= 10


def grams_and_components(texts, size, percent):
    """Number of n-grams and smallest linked id of every text, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents(docs, texts, no_docs, size, percent):
    rows = similar_documents(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_grams"], r["component_id"]) for r in rows} == grams_and_components(texts, size, percent)
    assert similar_documents(no_docs, size, percent).count() == 0


def test_similar_documents_of_distant_sizes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b c"), (3, "x")], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs, 1, 50).collect()} == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("percent", [10, 34, 50, 66, 80])
def test_similar_sets_share_a_key(percent):
    pick = np.random.default_rng(percent)
    for _ in range(500):
        larger = np.unique(pick.integers(0, 2**64, pick.integers(1, 60), np.uint64))
        smaller = np.sort(pick.permutation(larger)[:-(-len(larger) * percent // 100)])
        keys = (set(ngram_join.fragment_keys(own, percent).tolist()) for own in (smaller, larger))
        assert set.intersection(*keys)


def test_large_groups_of_similar_documents(spark, monkeypatch):
    """Chains in which only neighbours are similar, compared in sides of a few documents."""
    monkeypatch.setattr(ngram_join, "SIDE_GRAMS", 500)
    monkeypatch.setattr(ngram_join, "LEAST_GRAMS", 1)
    monkeypatch.setattr(ngram_join, "PIVOTS", 2)
    words, texts = [f"w{i}" for i in range(100)], []
    for i in range(90):  # every text changes a word of the one before, some change many
        for k in range(12 if i % 30 == 29 else 1):
            words[(i * 37 + k * 7) % 100] = f"new{i}x{k}"
        texts.append(" ".join(words))
    rows = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 80).collect()
    expected = grams_and_components(dict(enumerate(texts)), 3, 80)
    assert 1 < len({component for _, component in expected.values()}) < 45
    assert {r["doc_id"]: (r["n_grams"], r["component_id"]) for r in rows} == expected


def test_repeated_lines(docs, texts, no_docs):
    seen, expected = [], {}
    for i, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            if len(line) >= 20:
                repeated = any(abs(len(line) - len(old)) <= 2 and (line == old or len(line) < 2000 and distance(line, old) <= 2)
                               for old in seen)
                seen.append(line)
                if repeated:
                    continue
            kept.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == expected
    assert drop_repeated_lines(no_docs).count() == 0


def test_many_similar_lines_and_clashing_columns(spark):
    """Made-up log lines that share all their segments, in a table with columns named as the operator's own."""
    pick = np.random.default_rng(3)
    lines = [f"INFO request {pick.integers(10**4):04} took {pick.integers(100)} ms on the second host" for _ in range(160)]
    rows = [(0, "\n".join(lines[:80]), 1, "x", 5), (1, "\n".join(lines[80:]), 2, "y", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, dropped string, row int")
    near = [any(abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2 for b in lines[:i]) for i, a in enumerate(lines)]
    found = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert 0 < sum(near) < 160
    for i, (_, _, *others) in enumerate(rows):
        own = slice(80 * i, 80 * i + 80)
        assert found[i]["text"] == "\n".join(line for line, gone in zip(lines[own], near[own]) if not gone)
        assert [found[i][c] for c in ("_id", "dropped", "row")] == others and found[i]["dropped_lines"] == sum(near[own])


def test_variants_of_one_line_are_not_all_compared(spark, monkeypatch):
    """Made-up variants of one line: each is compared with few others, and none within two edits is missed."""
    pick = random.Random(11)
    base = " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(50))
    lines = []
    for i in range(300):
        line = base
        for _ in range(2 if i % 3 else i % 5):
            at = pick.randrange(len(line))
            line = line[:at] + pick.choice(["", "uv", "xyz", "w", "é"]) + line[at + pick.randrange(2):]
        lines.append(line)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    one, other = docs.alias("one"), docs.alias("other")
    near = one.join(other, F.expr("one.doc_id > other.doc_id and levenshtein(one.text, other.text, 2) >= 0"))
    expected = {r["doc_id"] for r in near.select("one.doc_id").distinct().collect()}

    compared, within_edits = spark.sparkContext.accumulator(0), line_dedup.within_edits

    def count(line):
        compared.add(1)
        return True

    counted = F.udf(count, "boolean")
    monkeypatch.setattr(line_dedup, "within_edits", lambda a, b, edits: F.when(counted(a), within_edits(a, b, edits)))
    found = {r["doc_id"] for r in drop_repeated_lines(docs).where("dropped_lines = 1").collect()}
    assert found == expected and 20 < len(found) < 280
    assert compared.value < 10 * len(lines)


def test_text_with_thousands_of_secrets(spark, tmp_path):
    # Made-up digests.
    text = " ".join(f"{i:040x}" for i in range(3000)) + " 12 token=abcdefg"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in secret_report(docs, str(tmp_path / "ledger")).collect()}
    spans = [f"hex:{41 * i}:{41 * i + 40}" for i in range(3000)] + [f"assign:{41 * 3000 + 3}:{len(text)}"]
    assert (rows[1]["n_hex"], rows[1]["n_assign"], rows[1]["n_access"], rows[1]["spans"]) == (3000, 1, 0, ",".join(spans))
    assert rows[1]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert rows[2]["spans"] == "" and rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_contamination(spark, docs, texts, no_docs):
    items = {1: " ".join(texts[5].split()[:20]), 2: "x", 3: None, 4: "", 5: texts[7], 6: texts[7]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    windows = {(i, tuple(w[k:k + 13])) for i, w in ((i, split(t)) for i, t in items.items()) if w
               for k in range(max(1, len(w) - 12))}
    for row in contamination(docs, benchmark).collect():
        words, hit, found = split(texts[row["doc_id"]]), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(str(item))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert contamination(no_docs, benchmark).count() == 0
    assert contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_packing_round_trip(docs, texts, no_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", 256).collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 256 for r in own[1:])
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    filled = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256
    assert pack_documents(no_docs, f"{folder}/byte_bpe_50k.tiktoken", 256).count() == 0


def test_packing_texts_with_end_marks_and_a_million_blanks(spark):
    from tokenizers import Tokenizer

    folder, many = os.environ["TOKENIZER_DIR"], 1_000_000
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = ["<|endoftext|>", "a  <|endoftext|> b<|endoftext|><|endoftext|", " " * many, "\n" * many, f"it's{' ' * many}so\x1c{chr(10) * many}\x1c 1 {' ' * many}\n."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", 2048).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = [r for r in rows if r["doc_id"] == i]
        assert sum(r["length"] for r in own) == len(ids)
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)


def test_rounds_equal_best_fit_piece_by_piece():
    pieces = sorted(np.random.default_rng(3).integers(1, 65, 500).tolist(), reverse=True)
    gaps = []
    for length in pieces:
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 64) - length)
    placed = best_fit_rounds(dict(collections.Counter(pieces)), 64)
    used = {first + k // each for _, _, n, first, each, _ in placed for k in range(n)}
    assert len(used) == len(gaps)


def test_hilbert_curve_visits_neighbours(spark, docs, no_docs):
    cells = spark.range(512).select(*((F.col("id") / 8**i % 8).cast("int").alias(n) for i, n in enumerate("xyz")))
    path = cells.withColumn("at", hilbert_index([F.col(n) for n in "xyz"], 3)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[n] - b[n]) for n in "xyz") == 1 for a, b in zip(path, path[1:]))
    sized = docs.withColumn("size", F.length("text"))
    shards = collections.defaultdict(list)
    for r in curve_shards(sized, ["size", "doc_id"], 7).collect():
        shards[r["shard"]].append(r["slot"])
    counts = [len(own) for own in shards.values()]
    assert len(counts) == 7 and max(counts) - min(counts) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in shards.values())
    assert curve_shards(no_docs, ["doc_id"], 7).count() == 0


def test_sources_that_begin_alike_have_shards_of_their_own(spark):
    rows = [(i, "x", "en", f"https://site{i % 8}.example") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {(r["shard"], r["doc_id"] % 8) for r in document_shards(docs, shards=8).collect()}
    assert len(found) == 8


def test_secret_ledger_scans_only_what_is_new(spark, tmp_path):
    # Made-up credentials.
    rows = [("a", 1, "é token=abc token = abcdef"), ("b", 1, "é token=abc token = abcdef"), ("a", 2, None), ("c", 1, "pin 12")]
    versions = spark.createDataFrame(rows, "path string, version int, text string")
    rule = Rule("assign", r"token ?= ?([a-z]+)", 1, 6)
    ledger = str(tmp_path / "ledger")
    for rules in ([rule], [rule], [rule, Rule("pin", r"pin \d+")]):
        found = {(r["path"], r["version"]): [tuple(f) for f in r["findings"]] for r in
                 scan_versions(versions, ledger, rules).collect()}
        assert found["a", 1] == found["b", 1] == [("assign", 12, 26)] and found["a", 2] == []
    assert found["c", 1] == [("pin", 0, 6)]
    assert spark.read.parquet(ledger).select("rule").distinct().count() == 2
    assert spark.read.parquet(ledger).count() == 6  # three contents, two rules, each pair once


def test_fixity_audit_finds_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * (i * 37 % 5000)) for i in range(700)] + [(700, None, None)],
                                  "page_id long, url string, html string")
    records = warc_records(pages, 2).cache()
    assert audit_replicas(records, records).count() == 0
    lost, changed = (r["offset"] for r in records.where("archive = 1").orderBy("offset").limit(2).collect())
    copy = records.where(f"archive = 0 or offset != {lost}").withColumn(
        "record", F.when(F.expr(f"archive = 1 and offset = {changed}"), F.lit(b"damaged for the test")).otherwise(F.col("record")))
    found = {(r["offset"], r["state"]) for r in audit_replicas(records, copy).collect()}
    assert found == {(lost, "missing"), (changed, "altered")}
    assert hashlib.sha256(b"damaged for the test").hexdigest() in {r["found"] for r in audit_replicas(records, copy).collect()}
