"""Held-out accuracy of the learned operators, and their odd rows."""

from jamwatch.llm import jobs
from jamwatch.llm.language_id import identify_languages, learn_languages
from jamwatch.llm.toxicity import toxicity_report


def test_language_accuracy(spark, sf_small):
    truth = jobs.documents(spark, sf_small).select("doc_id", "lang")
    rows = jobs.identify_document_languages(spark, sf_small).join(truth, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_languages_are_learned_from_behind_a_common_header(spark):
    header, words = "this notice opens every document " * 20, {"aa": "kala meri ", "bb": "stolz wurf "}
    rows = [(i, header + words[lang] * 1000, lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    samples = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, words["aa"] * 9), (2, words["bb"] * 9)], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify_languages(texts, samples).collect()} == {1: "aa", 2: "bb"}


def test_texts_without_letters_have_no_language(docs, texts, no_docs):
    rows = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, {"aa": b"abc abc", "bb": b"xyz xyz"}).collect()}
    assert len(rows) == len(texts)
    assert all((rows[i] == "und") == (not any(map(str.isalpha, text or ""))) for i, text in texts.items())
    assert identify_languages(no_docs, {}).count() == 0


def test_toxicity_on_held_out_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = jobs.score_document_toxicity(spark, sf_small).join(labels, "doc_id").where("held_out").collect()
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    assert sum(clean) <= 0.03 * len(clean) and sum(toxic) >= 0.6 * len(toxic)


def test_toxicity_without_examples(spark, docs, texts):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity_report(docs, none).collect()
    assert len(rows) == len(texts) and not any(r["predicted"] for r in rows)
