"""Quality and language models: held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import language, quality


def test_quality_on_held_out_documents(spark, data_dir):
    scored = quality.document_quality(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    assert len(rows) > 40
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.93
    good, poor = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > p for g in good for p in poor]) >= 0.95


def test_dual_coordinate_descent_separates_separable_rows():
    rows = [np.array([0, 1]), np.array([0, 2]), np.array([3, 1]), np.array([3, 2])]
    y = np.array([1.0, 1.0, -1.0, -1.0])
    w = quality.dual_coordinate_descent(rows, np.ones(4), y, np.full(4, 10.0), passes=50)
    assert all(np.sign(w[r].sum() / np.sqrt(2) + w[-1]) == label for r, label in zip(rows, y, strict=True))


@pytest.mark.parametrize("quality_labels", [[], [1] * 12, [0, 1] * 10, [None] * 4])
def test_quality_scores_every_text(spark, quality_labels):
    texts = [None, "", "é", "word " * 50_000, "fine text here", "fine text here"]
    docs = spark.createDataFrame([(i, texts[i % 6], 2) for i in range(20)] + [(None, "x", 1)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame(list(enumerate(quality_labels)), "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [r[0] for r in docs.select(quality.quality_score(spark, model)).collect()]
    assert len(scores) == 21 and all(0 <= s <= 1 for s in scores)


def test_language_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(documents, "doc_id")
    right, total = found.agg(F.count(F.when(F.col("lang_pred") == F.col("lang"), 1)), F.count("*")).first()
    assert total > 100 and right / total >= 0.97


def test_ngrams_match_a_plain_count(monkeypatch):
    monkeypatch.setattr(language, "_SLICE", 5)
    text = "Été 12 été, tête-à-tête; x"
    plain = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    expected: dict[str, int] = {}
    for n in (1, 2, 3):
        for i in range(len(plain) - n + 1):
            if plain[i : i + n] != " ":
                expected[plain[i : i + n]] = expected.get(plain[i : i + n], 0) + 1
    grams, counts = language.ngram_counts(text)
    read = lambda g: "".join(chr(g >> s & 0x1FFFFF) for s in (42, 21, 0) if g >> s & 0x1FFFFF)
    assert {read(int(g)): int(c) for g, c in zip(grams, counts, strict=True)} == expected


def test_language_of_odd_texts(spark):
    # Made-up words stand in for two languages.
    rows = [(1, "lorem ipsum dolor", "a"), (2, "wxyz zyxw wwxy", "b"), (3, None, "a"), (4, "ipsum", None), (5, "123 !", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("gram", F.lit(1))
    found = language.predicted_language(spark, language.learn_profiles(docs))
    got = {r.doc_id: (r.lang_pred, r.score) for r in docs.select("doc_id", found.alias("f")).select("doc_id", "f.*").collect()}
    assert {i: p for i, (p, _) in got.items()} == {1: "a", 2: "b", 3: "und", 4: "a", 5: "und"}
    assert all(0 <= score <= 1 for _, score in got.values())
    assert language.learn_profiles(docs.where("false")).predict("text") == ("und", 0.0)
