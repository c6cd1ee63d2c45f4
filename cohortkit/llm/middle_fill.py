"""Documents rearranged so that a model learns to fill in their middle.

A document is cut into prefix, middle and suffix, and its middle moves to the
end behind a mark. No task holds a rearranged document whole: the parts are cut
into pieces of bounded length, each with its place in the output. One exchange
brings a document's pieces together and sorts them within their partition, so
that readers, such as the digests here, take them as a stream. Sorting the
same partitions by the place in the original text restores the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Per cent of documents that are rearranged, and of these that open with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
# Code points in a piece, and in the rows that a task hands on together.
PIECE = 1 << 12
_BATCH = 1 << 22
SEED = 1

# Where the parts stand in the original text; a digest of the output follows them.
_ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_DIGEST = 3

_PIECES = "key long, copy long, doc_id string, form string, place int, text string"
_RESTORED = "key long, copy long, doc_id string, form string, part int, place int, text string"
_DIGESTS = "doc_id string, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def parts(doc_id: str, text: str, seed: int = SEED) -> tuple[str, list[tuple[str, int, int]]]:
    """Form of a document, and its parts in output order as (mark, start, end).

    Cuts and form come from the SHA-256 of seed and doc_id. Empty texts and
    those that hold a mark stay ``plain``, others become ``psm`` or ``spm``.
    """
    drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not n or h3 % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", [("", 0, n)]
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = (PREFIX, 0, first), (MIDDLE, first, second), (SUFFIX, second, n)
    return ("spm", [suffix, prefix, middle]) if h4 % 100 < SUFFIX_FIRST else ("psm", [prefix, suffix, middle])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; ``text`` is the column whose length counts."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[text]) + 64
        if size > _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _stream(rows: DataFrame, read: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, text: str) -> DataFrame:
    """Pass each partition's rows, one after the other, through ``read``."""
    types = to_arrow_schema(T.StructType.fromDDL(schema))
    place = types.names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
        return _in_batches(read(values), types, place)

    return rows.mapInArrow(run, schema)


def rearranged(documents: DataFrame, seed: int = SEED, piece: int = PIECE) -> DataFrame:
    """Pieces of the rearranged documents (doc_id, text), each document's together and in output order.

    Joined in order of ``place``, a document's ``text`` pieces are its output. A
    mark stands only at the start of a piece. Null texts and null doc_ids count
    as empty. Rows that are equal are told apart by ``copy``. Other columns of
    documents don't matter.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, copy, doc_id, text in rows:
            form, own = parts(doc_id or "", text, seed)
            place = 0
            for mark, start, end in own:
                # Of a part without text, the mark remains.
                for at in range(start, max(end, start + 1), piece):
                    yield key, copy, doc_id, form, place, mark * (at == start) + text[at : min(at + piece, end)]
                    place += 1

    rows = documents.select(
        F.xxhash64("doc_id", "text").alias("key"),
        F.monotonically_increasing_id().alias("copy"),
        F.col("doc_id").cast("string").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # A row's partition doesn't depend on its copy number, so a task that runs again can't tear a document apart.
    return _stream(rows, cut, _PIECES, "text").repartition("key").sortWithinPartitions("key", "copy", "place")


def restored(output: DataFrame) -> DataFrame:
    """Pieces of the original texts, read back from what ``rearranged`` returned.

    In order of ``part`` and ``place``, a document's ``text`` pieces are its
    original. One more piece, in part 3, holds the SHA-256 of its output.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document, pieces in groupby(rows, key=lambda r: r[:4]):
            digest, part, place = hashlib.sha256(), 0, 0
            for *_, place, text in pieces:
                digest.update(text.encode())
                mark = text[: len(PREFIX)]
                if document[3] != "plain" and mark in _ORIGINAL:
                    part, text = _ORIGINAL[mark], text[len(mark) :]
                yield *document, part, place, text
            yield *document, _DIGEST, place + 1, digest.hexdigest()

    return _stream(output, read, _RESTORED, "text").sortWithinPartitions("key", "copy", "part", "place")


def text_digests(originals: DataFrame) -> DataFrame:
    """Per document of ``restored`` pieces: length, form, the lengths of prefix and middle, and both digests."""

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, doc_id, form), pieces in groupby(rows, key=lambda r: r[:4]):
            digest, chars, output = hashlib.sha256(), [0, 0, 0], ""
            for *_, part, _, text in pieces:
                if part == _DIGEST:
                    output = text
                else:
                    digest.update(text.encode())
                    chars[part] += len(text)
            own = (None, None) if form == "plain" else chars[:2]
            yield doc_id, sum(chars), form, *own, output, digest.hexdigest()

    return _stream(originals, read, _DIGESTS, "output_sha256")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text restored from it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digests = text_digests(restored(rearranged(documents)))
    return digests.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
