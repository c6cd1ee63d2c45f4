"""Phrases whose words occur together more often than apart, mined per language.

Every word of a text opens a window of four columns: itself and the three
words that follow it in its piece of text, padded with empty words. Only these
longest windows are counted. An occurrence of a shorter phrase is the start of
exactly one window, so Spark's ``ROLLUP`` over the four columns sums the counts
of all shorter phrases from the same rows.

Most windows of a large corpus occur once. Before counting, a window is cut at
the first two or three neighbours that are rare for certain, because no phrase
that holds rare neighbours can be frequent. A table of hashed neighbours tells
which are: it never counts too little, so the cut changes no count of a frequent
phrase. The table's size is bounded. On a corpus far beyond 100 GB it finds few
rare neighbours unless ``min_count`` grows too; results stay the same, with more to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.top_rows import first_rows
from cohortkit.session import new_work_dir

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes when a longer one makes up at least this percentage of its occurrences.
COVERED_PERCENT = 80
TOP_PHRASES = 2_000
# Neighbours are hashed into about a bucket per so many code points, and into so many
# buckets at most. Each task gets one bit of each bucket, up to 128 MB.
POINTS_PER_BUCKET = 12
MAX_BUCKETS = 1 << 30
UNKNOWN = "und"
# Bytes of text that are split into words at once, and that a task counts together.
_SLICE = 1 << 21
_TOGETHER = 1 << 23
# Neighbours that a task counts before it hands them on, and buckets in a range.
_COUNTED = 1 << 23
_RANGE = 1 << 20

_BREAK = b"\xff"  # never part of UTF-8
_UPPER, _ENDS = bytes(range(65, 91)), b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + _BREAK * len(_ENDS) + b" ")


class Words:
    """Words of texts as numbers, with 0 for the end of a piece."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {_BREAK: 0}

    def read(self, texts: Iterator[str | None]) -> np.ndarray:
        """The texts' words in order; a text ends its last piece."""
        read = [np.zeros(1, dtype=np.int32)]
        held: list[bytes] = []
        size = 0
        for text in texts:
            plain = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
            start = 0
            while len(plain) - start > _SLICE:
                cut = plain.find(b" ", start + _SLICE)
                if cut < 0:
                    break
                read += [self._number([*held, plain[start:cut]])]
                held, size, start = [], 0, cut
            held += [plain[start:], _BREAK]
            size += len(plain) - start
            if size > _SLICE:
                read.append(self._number(held))
                held, size = [], 0
        return np.concatenate([*read, self._number(held), np.zeros(MAX_WORDS, dtype=np.int32)])

    def _number(self, parts: list[bytes]) -> np.ndarray:
        words = b"".join(parts).replace(_BREAK, b" " + _BREAK + b" ").split()
        for word in set(words).difference(self.numbers):
            self.numbers[word] = len(self.numbers)
        return np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int32, count=len(words))

    def buckets(self, words: np.ndarray, lang: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of each two and of each three neighbours, -1 where a piece ends between them."""
        seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.numbers), dtype=np.uint64, count=len(self.numbers))[words]
        two = _mixed(hashes[:-1], hashes[1:])
        three = _mixed(two[:-1], hashes[2:])
        inside = (words[:-1] > 0) & (words[1:] > 0)
        place = lambda h, valid: np.where(valid, (h >> np.uint64(33)).astype(np.int32) & np.int32(buckets - 1), np.int32(-1))
        return place(two, inside), place(three, inside[:-1] & inside[1:])


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second >> np.uint64(7)) ^ (second << np.uint64(57))
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """The words of some texts of one language at a time."""
    for batch in batches:
        groups: dict[str, list[str | None]] = {}
        size = 0
        for lang, text in zip(batch["lang"], batch["text"]):
            groups.setdefault(lang.as_py(), []).append(text.as_py())
            size += len(groups[lang.as_py()][-1] or "")
            if size > _TOGETHER:
                yield from _numbered(groups)
                groups, size = {}, 0
        yield from _numbered(groups)


def _numbered(groups: dict[str, list[str | None]]) -> Iterator[tuple[str, Words, np.ndarray]]:
    for lang, texts in groups.items():
        words = Words()
        yield lang, words, words.read(texts)


def frequent_neighbours(texts: DataFrame, min_count: int, buckets: int) -> np.ndarray:
    """One bit per bucket of hashed neighbours: whether they occur ``min_count`` times together.

    ``buckets`` is a power of two. Bits are packed with the lowest first. The
    tasks send their counts as compressed lists, one for each range of buckets.
    """
    width = min(buckets, _RANGE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for lang, words, read in _by_language(batches):
            held += [places[places >= 0] for places in words.buckets(read, lang, buckets)]
            if sum(map(len, held)) > _COUNTED:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(places: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(places), return_counts=True)
        cuts = np.searchsorted(found, np.arange(0, buckets + 1, width))
        rows = [
            (number, b - a, _packed(np.diff(found[a:b], prepend=number * width)), _packed(times[a:b]))
            for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]
        types = [("range", pa.int32()), ("entries", pa.int64()), ("gaps", pa.binary()), ("times", pa.binary())]
        return pa.RecordBatch.from_pylist([dict(zip(("range", "entries", "gaps", "times"), r, strict=True)) for r in rows], schema=pa.schema(types))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
        for number, lists in groupby(rows, key=lambda r: r[0]):
            totals = np.zeros(max(width, 8), dtype=np.int64)
            for _, entries, gaps, times in lists:
                totals[_unpacked(gaps, entries).cumsum()] += _unpacked(times, entries)
            bits = np.packbits(totals >= min_count, bitorder="little").tobytes()
            yield pa.record_batch({"range": pa.array([number], pa.int32()), "bits": pa.array([bits], pa.binary())})

    lists = texts.mapInArrow(count, "range int, entries long, gaps binary, times binary")
    together = lists.repartition("range").sortWithinPartitions("range")
    often = np.zeros(max(buckets // 8, 1), dtype=np.uint8)
    for row in together.mapInArrow(merge, "range int, bits binary").collect():
        start = row["range"] * width // 8
        often[start : start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return often


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<i4").tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, entries: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * entries, codec="zstd"), dtype="<i4")


def count_windows(texts: DataFrame, often: np.ndarray, buckets: int) -> DataFrame:
    """Windows of ``texts`` (lang, text) with their counts in some of the texts: lang, w1 to w4 and n.

    A window ends before neighbours that aren't among the ``often`` ones.
    """
    shipped = texts.sparkSession.sparkContext.broadcast(often)
    columns = [f"w{i}" for i in range(1, MAX_WORDS + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shipped.value
        for lang, words, read in _by_language(batches):
            two, three = ((places >= 0) & (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0) for places in words.buckets(read, lang, buckets))
            starts = np.flatnonzero(read[: 1 - MAX_WORDS])
            window, going = [read[starts]], two[starts]
            for lead in range(1, MAX_WORDS):
                if lead > 1:
                    going = going & three[starts + lead - 2]
                window.append(np.where(going, read[starts + lead], 0))
            counted = pa.table(window, names=columns).group_by(columns).aggregate([([], "count_all")])
            names = pa.array([b"", *list(words.numbers)[1:]], pa.binary()).cast(pa.string())
            found = {c: names.take(counted[c].combine_chunks()) for c in columns}
            yield pa.record_batch({"lang": pa.repeat(lang, len(counted)), **found, "n": counted["count_all"].combine_chunks()})

    return texts.mapInArrow(count, f"lang string, {', '.join(f'{c} string' for c in columns)}, n long")


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT, max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """How often each phrase of up to four words occurs, for those with ``min_count`` occurrences.

    Columns are lang, phrase, words and f. The row with 0 words and an empty
    phrase has the number of all words of the language.
    """
    columns = [f"w{i}" for i in range(1, MAX_WORDS + 1)]
    points = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = min(max_buckets, 1 << (points // POINTS_PER_BUCKET).bit_length())
    windows = count_windows(texts, frequent_neighbours(texts, min_count, buckets), buckets)
    # A column that is rolled up is null, a padded one empty.
    rolled = windows.rollup("lang", *columns).agg(F.sum("n").alias("f"))
    words = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    padded = F.exists(F.array(*columns), lambda w: F.coalesce(w == "", F.lit(False)))
    sums = rolled.where(F.col("lang").isNotNull() & ~padded).select("lang", F.concat_ws(" ", *columns).alias("phrase"), words.alias("words"), "f")
    return sums.where((F.col("f") >= min_count) | (F.col("words") == 0))


def collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
    covered_percent: int = COVERED_PERCENT,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """The strongest phrases of each language in documents (text, lang).

    A phrase has two to four words of one piece of text and occurs at least
    ``min_count`` times. Its score is the smallest, over the places where it can
    be cut in two, of 2,000,000 times its count over the sum of its parts'
    counts; of equal cuts the first counts. Phrases that mostly occur inside a longer one go.

    Returns lang, rank, phrase, a (its count), l and r (its parts' counts), n
    (words of the language) and score. Ranks follow the score, then the count,
    then the phrase in byte order, so they don't tie. A null lang is ``und``, a
    null or empty text has no words, repeated rows count as often as they
    occur, and without documents there are no phrases. Other columns don't matter.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'collocations')}/phrases"
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    phrase_counts(texts, min_count, max_buckets).write.parquet(path)
    counted = spark.read.parquet(path)
    phrases = counted.where("words > 0").select("lang", "phrase", "f")
    candidates = counted.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("own"))

    part = lambda start, length: F.array_join(F.slice("own", start, length), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words")).alias("rest"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(own, i, k), ' '))))")
    around = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {covered_percent}")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    ranked = first_rows(kept, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    totals = counted.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("place").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
