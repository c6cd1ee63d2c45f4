"""Document quality by a naive Bayes support vector classifier.

A document is the set of n-grams that it holds: byte trigrams, n-grams of
character shapes (letter case, digits, each punctuation mark), and runs of one
repeated word. Each indicator is scaled by the log ratio of its frequency in
good and in poor documents, and a linear hinge-loss model is fitted to the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled documents that the model is fitted on, at most; chosen by a hash.
TRAINING_DOCUMENTS = 5_000
KEEP_SCORE = 0.3
# n-grams are hashed into two tables of this many places; word runs follow them.
PLACES = 1 << 16
RUNS = (2, 3, 4, 8)
N_FEATURES = 2 * PLACES + len(RUNS)
_SLICE = 1 << 20

# Shape of a byte: 1 lower-case or non-ASCII letter, 2 upper case, 3 digit, else itself.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[[*range(97, 123), *range(128, 256)]] = 1
_SHAPE[65:91] = 2
_SHAPE[48:58] = 3


def _mark(present: np.ndarray, codes: np.ndarray, table: int) -> None:
    present[table * PLACES + ((codes * np.uint32(2654435761)) >> np.uint32(16))] = True


def features(text: str | None) -> np.ndarray:
    """Sorted positions of the n-grams that occur in the whole text."""
    present = np.zeros(N_FEATURES, dtype=bool)
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    for start in range(0, len(data), _SLICE):
        part = data[start : start + _SLICE + 3].astype(np.uint32)
        _mark(present, part[:-2] | part[1:-1] << 8 | part[2:] << 16, 0)
        shape = _SHAPE[part]
        shape = shape[np.concatenate([[True], shape[1:] != shape[:-1]])]
        _mark(present, shape[:-1] << 8 | shape[1:] | 1 << 30, 1)
        _mark(present, shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:] | 2 << 30, 1)
    words = (text or "").split()
    if len(words) > 1:
        keys = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
        changes = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        longest = int(np.diff(changes).max())
        present[2 * PLACES :] = [longest >= run for run in RUNS]
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class QualityModel:
    """Weights of a fitted model; ``score`` is between 0 and 1, higher for good documents."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        length = float(np.sqrt(np.square(self.ratios[found]).sum())) or 1.0
        return float(self.weights[found].sum()) / length + float(self.weights[-1])

    def score(self, text: str | None) -> float:
        at = self.slope * self.margin(features(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, y: np.ndarray, cost: np.ndarray, passes: int = 15) -> np.ndarray:
    """Weights of the linear model that minimises |w|^2 / 2 + sum of cost * hinge loss.

    Row i has the entries ``values[rows[i]]``, scaled to length one, and a
    constant 1 for the intercept, whose weight is the last one.
    """
    w, alpha = np.zeros(len(values) + 1), np.zeros(len(rows))
    scale = [1 / (np.sqrt(np.square(values[r]).sum()) or 1.0) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            entries = values[rows[i]] * scale[i]
            gradient = y[i] * (w[rows[i]] @ entries + w[-1]) - 1
            # The row's squared length is 2: one for its entries, one for the constant.
            new = min(max(alpha[i] - gradient / 2, 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * entries
                w[-1] += step
                alpha[i] = new
    return w


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on feature sets and their labels; a fifth is held back to turn margins into scores.

    With labels of one class only, every document scores the share of good labels.
    """
    nothing = np.zeros(N_FEATURES)
    if len(rows) < 10 or good.all() or not good.any():
        share = float(np.clip(good.mean() if len(good) else 0.5, 1e-6, 1 - 1e-6))
        return QualityModel(nothing, np.zeros(N_FEATURES + 1), 0.0, float(np.log(share / (1 - share))))
    fitted = np.arange(len(rows)) % 5 != 0
    if len(set(good[fitted])) < 2 or len(set(good[~fitted])) < 2:
        fitted[:] = True
    counts = np.ones((2, N_FEATURES))
    for row, label in zip(rows, good, strict=True):
        counts[int(label), row] += 1
    rates = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(rates[1] / rates[0])
    # The rarer class weighs as much in total as the other.
    cost = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    chosen = np.flatnonzero(fitted)
    w = dual_coordinate_descent([rows[i] for i in chosen], ratios, np.where(good[chosen], 1.0, -1.0), cost[chosen])
    model = QualityModel(ratios, np.append(w[:-1] * ratios, w[-1]), 1.0, 0.0)
    # A two-parameter logistic fit, by gradient steps, on the rows held back.
    held = np.arange(len(rows)) if fitted.all() else np.flatnonzero(~fitted)
    margins, target = np.array([model.margin(rows[i]) for i in held]), good[held].astype(float)
    slope, shift = 1.0, 0.0
    for _ in range(3000):
        error = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30))) - target
        slope, shift = slope - 2 * (error @ margins / len(held) + 1e-3 * (slope - 1)), shift - 2 * error.mean()
    model.slope, model.shift = slope, shift
    return model


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``limit`` labelled documents (doc_id, text), whose features go to the driver.

    ``labels`` has doc_id and quality (0 or 1; null rows are left out, the
    smallest label counts where a doc_id has several).
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"], "found": pa.array(found, pa.binary())})

    joined = documents.select("doc_id", "text").join(sample, "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    rows = sorted(joined.mapInArrow(extract, "doc_id long, quality int, found binary").collect(), key=lambda r: (r.doc_id, r.found))
    return fit([np.frombuffer(r.found, dtype=np.int32) for r in rows], np.array([r.quality == 1 for r in rows], dtype=bool))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> F.Column:
    """Score of a text column; a null text counts as empty."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shipped.value.score).astype("float64")

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, learned from the labels that aren't held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    score = quality_score(spark, train(documents, labels))
    scored = documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
