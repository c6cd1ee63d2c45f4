"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language in order. A
document is profiled the same way, and its distance to a language adds up how
far each of its n-grams is out of place there. The nearest language wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.session import broadcast_if_small

UNKNOWN = "und"
# n-grams in a profile.
PROFILE_SIZE = 300
# Documents per language that profiles are learned from, at most; chosen by a hash.
TRAINING_DOCUMENTS = 2_000
# A document is taken for one of the languages when at least this share of the
# largest possible distance is missing.
MIN_CLOSENESS = 0.1
_SLICE = 1 << 20
_GAP = 32  # stands for everything between two words


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The character n-grams of one to three letters in the whole text, and how often each occurs.

    Case is folded, and a run of non-letters counts as one gap. An n-gram is
    its code points in 21 bits each. Texts without letters have none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(_letters()[points], points, _GAP).astype(np.uint64)
    points = np.concatenate([[_GAP], points, [_GAP]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] != _GAP) | (points[:-1] != _GAP)])]
    grams, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    for start in range(0, len(points) - 2, _SLICE):
        a = points[start : start + _SLICE + 2]
        pairs = a[:-1] << np.uint64(21) | a[1:]
        own = slice(1, _SLICE + 1)
        found = np.concatenate([a[own][a[own] != _GAP], pairs[:_SLICE], pairs[:_SLICE][: len(a) - 2] << np.uint64(21) | a[2:]])
        new, times = np.unique(found, return_counts=True)
        grams, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([counts, times]), minlength=len(grams)).astype(np.int64)
    return grams, counts


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties in the order of their code points."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:size]


@dataclass
class LanguageProfiles:
    """Ranks of n-grams by language; ``size`` stands for n-grams that a language's profile lacks."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness, from 0 (nothing in common) to 1 (in the same order).

        A text without letters, or one to be told with no languages known, is ``und`` with 0.
        """
        own = most_frequent(*ngram_counts(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        there = np.where(self.grams[place] == own, self.ranks[:, place], self.size)
        missing = there == self.size
        distance = np.where(missing, self.size, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(own)))


def _lowest_hashes(labelled: DataFrame, limit: int) -> DataFrame:
    """The documents (doc_id, lang) that may be among the first ``limit`` of their language by hash.

    Documents are counted by language and the first 16 bits of their hash. Only
    those up to the bits at which a language has enough of them go on, so no
    task sorts a whole language.
    """
    bits = F.shiftright(F.xxhash64("doc_id"), 48)
    counted = labelled.groupBy("lang", bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("bits")) - F.col("n")
    ends = counted.withColumn("before", before).where(F.col("before") < limit).groupBy("lang").agg(F.max("bits").alias("last"))
    ends, _ = broadcast_if_small(ends)
    return labelled.join(ends, "lang").where(bits <= F.col("last")).drop("last")


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE, limit: int = TRAINING_DOCUMENTS) -> LanguageProfiles:
    """Profiles of the languages that documents (doc_id, text, lang) are labelled with.

    At most ``limit`` documents of each language are read. Only the finished
    profiles, ``size`` n-grams a language, go to the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = _lowest_hashes(documents.where("lang is not null and doc_id is not null").select("doc_id", "lang").distinct(), limit)
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit).drop("place")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                grams, counts = ngram_counts(text.as_py())
                columns = {"lang": pa.repeat(lang, len(grams)), "gram": pa.array(grams.view(np.int64)), "n": pa.array(counts)}
                yield pa.record_batch(columns)

    chosen, _ = broadcast_if_small(chosen)
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("lang", "text")
    totals = texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = totals.withColumn("place", rank).where(F.col("place") < size).select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], dtype=np.int64)).astype(np.uint64)
    ranks = np.full((len(languages), len(grams)), size)
    for r in rows:
        ranks[languages.index(r.lang), np.searchsorted(grams, np.uint64(r.gram))] = r.place
    return LanguageProfiles(languages, grams, ranks, size)


def predicted_language(spark: SparkSession, profiles: LanguageProfiles, text: str = "text") -> F.Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""
    shipped = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shipped.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of documents that no profile is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, told from its text alone."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    profiles = learn_profiles(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), predicted_language(spark, profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
