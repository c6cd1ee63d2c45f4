"""Benchmark passages in documents, found by spaced-seed hashing.

A seed hashes five of six consecutive words and ignores one. Two such masks
with different gaps find every passage of 13 words with up to two replaced
words, which runs of five unbroken words do not. Items shorter than that have
masks over their whole length. Seeds of documents join those of the benchmark;
around each hit the words are then compared one by one.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import broadcast_if_small, new_work_dir

# Positions that a seed hashes, of the words that it spans.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 5))
SPAN = 6
# A passage overlaps when this share of so many consecutive words is equal.
WINDOW = 13
MIN_SHARE = 0.8


def word_hashes(text: str) -> F.Column:
    """Hash of each word of a text column: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def whole_masks(length: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of under ``WINDOW`` words: whichever words may be replaced, one mask ignores them.

    Items shorter than a seed must be there word by word.
    """
    replaced = length - math.ceil(MIN_SHARE * length) if length >= SPAN else 0
    parts = replaced + 2
    return [tuple(i for i in range(length) if i % parts not in ignored) for ignored in combinations(range(parts), replaced)]


def seeds(texts: DataFrame, hashes: str, at: str, lengths: list[int]) -> DataFrame:
    """One row per position and mask, with its place ``at`` and its hash ``seed``.

    ``lengths`` are those of the short items, whose masks are hashed too.
    ``whole`` is the length that a mask is for, and 0 for the masks of all items.
    """
    masks = [(0, SPAN, mask) for mask in MASKS] + [(n, n, mask) for n in lengths for mask in whole_masks(n)]
    names = [f"w{i}" for i in range(max(span for _, span, _ in masks))]
    zipped = F.arrays_zip(*[F.slice(hashes, i + 1, F.size(hashes)).alias(n) for i, n in enumerate(names)])
    spans = texts.select("*", F.posexplode(zipped).alias(at, "span"))
    # Spans that reach past the end of the text have nulls there and give no seed.
    masked = [
        F.when(
            F.col("span")[names[span - 1]].isNotNull(),
            F.struct(F.lit(whole).alias("whole"), F.xxhash64(F.lit(whole), F.lit(m), *[F.col("span")[names[i]] for i in mask]).alias("seed")),
        )
        for m, (whole, span, mask) in enumerate(masks)
    ]
    found = spans.select(*texts.columns, at, F.explode(F.array(*masked)).alias("found")).where("found is not null")
    return found.select(*texts.columns, at, "found.whole", "found.seed")


def best_agreement(document: str, item: str, start: str) -> F.Column:
    """Largest share of equal words in any window, with the item's first word at ``start`` of the document.

    One pass over the item: the low bits of a number say which of the last
    words were equal, and the best count so far goes along.
    """
    length = F.size(item)
    missing = F.greatest(-F.col(start), F.lit(0))
    there = F.slice(document, F.greatest(F.col(start), F.lit(0)) + 1, F.greatest(length - missing, F.lit(0)))
    aligned = F.concat(F.array_repeat(F.lit(None).cast("long"), missing), there)
    equal = F.zip_with(aligned, item, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))

    def step(state: F.Column, x: F.Column) -> F.Column:
        last = (F.shiftleft(state["last"], 1) + x).bitwiseAND((1 << WINDOW) - 1)
        return F.struct(last.alias("last"), F.greatest(state["best"], F.bit_count(last)).alias("best"))

    best = F.aggregate(equal, F.struct(F.lit(0).alias("last"), F.lit(0).alias("best")), step, lambda state: state["best"])
    return best / F.least(length, F.lit(WINDOW))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that documents (doc_id, text) hold.

    Returns doc_id, item_id, ``start`` (word of the document where the item
    begins or would begin) and ``agreement`` (share of equal words in the best
    window; of equal ones the first). Items of under six words are found where all
    their words follow each other, so leave out those that are common phrases.
    Null texts and texts without words count as empty and are never found. Rows
    that repeat give one result. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", word_hashes("text").alias("item_words"))
    short = items.where(F.size("item_words").between(1, WINDOW - 1)).select(F.size("item_words")).distinct()
    lengths = sorted(r[0] for r in short.collect())
    own = seeds(items, "item_words", "item_at", lengths).where((F.col("whole") == 0) | (F.col("whole") == F.size("item_words")))
    item_seeds, _ = broadcast_if_small(own.select("item_id", "item_at", "seed").dropDuplicates(["item_id", "seed"]))
    doc_seeds = seeds(documents.select("doc_id", word_hashes("text").alias("doc_words")), "doc_words", "doc_at", lengths)
    start = (F.col("doc_at") - F.col("item_at")).alias("start")
    hits = doc_seeds.select("doc_id", "doc_at", "seed").join(item_seeds, "seed").select("doc_id", "item_id", start).distinct()
    path = f"{new_work_dir(spark, 'decontaminate')}/hits"
    hits.write.parquet(path)

    # Only documents with hits are read in full again, for the comparison word by word.
    candidates, _ = broadcast_if_small(spark.read.parquet(path).withColumnsRenamed({"doc_id": "hit_id", "item_id": "hit_item"}))
    texts = documents.select("doc_id", "text").join(candidates, F.col("doc_id").eqNullSafe(F.col("hit_id")))
    same_item = F.col("item_id").eqNullSafe(F.col("hit_item"))
    compared = texts.join(items.dropDuplicates(["item_id", "item_words"]), same_item).withColumn("doc_words", word_hashes("text"))
    agreement = best_agreement("doc_words", "item_words", "start")
    verified = compared.select("doc_id", "item_id", "start", agreement.alias("agreement"))
    best = F.max(F.struct("agreement", (-F.col("start")).alias("first")))
    found = verified.where(F.col("agreement") >= MIN_SHARE).groupBy("doc_id", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "item_id", (-F.col("best.first")).alias("start"), "best.agreement")


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it is."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
