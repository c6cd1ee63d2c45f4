"""The pipeline's stages take effect one after the other, and odd or empty input passes through."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_filters_what_it_should(spark, data_dir, tmp_path):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_one_row_stays_of_repeated_rows(spark):
    text = "a text of some words that occurs in several rows of one table and in no other place at all"
    other = "something else entirely, with words of its own that no other row has and a different end"
    rows = [(5, text), (5, text), (5, other), (7, text), (None, other), (8, "third")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'en' AS lang", "'a' AS source", "1 AS n_chars")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, other), (5, text), (8, "third")]


def test_empty_documents(spark, data_dir):
    tables = f"{data_dir}/odd"
    empty = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0
