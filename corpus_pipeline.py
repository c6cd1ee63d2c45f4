"""From raw documents to training sequences, one written table per stage.

``run`` applies the stages in order. Each reads what the one before it wrote,
so a failed run costs one stage. All stages but the last return the columns of
documents (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import decontaminate, language, packing, quality, simhash
from cohortkit.llm.tokens import read_tokenizer
from cohortkit.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(quality.quality_score(spark, quality.train(docs, labels)) >= quality.KEEP_SCORE)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without letters or close to none of them go."""
    found = language.predicted_language(spark, language.learn_profiles(docs))
    return docs.where((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= language.MIN_CLOSENESS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Of rows that repeat a doc_id, the one with the smallest values stays. Rows without a doc_id all stay.
    """
    repeated = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    kept = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    several = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    if several.isEmpty():
        return kept
    first = kept.join(several, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(several, "doc_id", "left_anti").select(*docs.columns).unionByName(first.select("row.*"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token pieces, packed into sequences."""
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's table."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
