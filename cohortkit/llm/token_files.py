"""Token ids stored as directly addressable codes, any token readable on its own.

An id is split into 8-bit chunks, lowest first. Level k of a block holds the
k-th chunk of every id that has one, and a bitmap with a set bit where the id
goes on in the next level. A rank directory counts the set bits before every
512th position, so the place of an id in the next level is one lookup and a
short popcount away, and frequent small ids take one byte.

A token file set is a Parquet table with one row per block of about a million
tokens, documents in ascending ``doc_id`` order, written by Spark's committers
to any store Spark can reach. The block itself is the ``payload``; all numbers
in it are little-endian:

    n_docs, n_tokens, n_levels                            3 x uint64
    document ids, then token positions where they start   n_docs x int64, (n_docs + 1) x uint64
    per level: number of chunks                           uint64
               chunks, bitmap, rank directory             uint8[n], uint8[ceil(n/8)], uint32[ceil(n/512)]
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tokens import read_tokenizer, word_encoder
from cohortkit.session import new_work_dir

BLOCK_TOKENS = 1 << 20
RANK_STEP = 512
# A null doc_id sorts first and is stored as the smallest 64-bit integer.
NULL_ID = -(1 << 63)

BLOCK_SCHEMA = "shard int, block int, n_tokens long, payload binary"
DIGEST_SCHEMA = "shard int, block int, doc_id long, position long, n_tokens long, ids_crc32 long"


def encode_block(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One block holding these documents' ids."""
    starts = np.cumsum([0] + [len(ids) for ids in documents], dtype="<u8")
    rest = np.concatenate(documents) if documents else np.empty(0, dtype="<u4")
    levels = []
    while len(rest):
        goes_on = rest > 0xFF
        bitmap = np.packbits(goes_on, bitorder="little")
        ranks = np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_STEP), dtype="<u4"), dtype="<u4")
        before = np.concatenate([[0], ranks[:-1]]).astype("<u4")
        levels += [np.array([len(rest)], dtype="<u8"), rest.astype(np.uint8), bitmap, before]
        rest = rest[goes_on] >> 8
    head = np.array([len(documents), starts[-1], len(levels) // 4], dtype="<u8")
    keys = np.array([NULL_ID if i is None else i for i in doc_ids], dtype="<i8")
    return b"".join(part.tobytes() for part in [head, keys, starts, *levels])


class TokenBlock:
    """Reads one block. Opening it copies and decodes nothing."""

    def __init__(self, payload: bytes):
        self._payload, self._at = payload, 0
        n_docs, self.n_tokens, n_levels = (int(x) for x in self._take("<u8", 3))
        self.doc_ids = self._take("<i8", n_docs)
        self.starts = self._take("<u8", n_docs + 1)
        self._levels = []
        for _ in range(n_levels):
            n = int(self._take("<u8", 1)[0])
            self._levels.append((self._take("u1", n), self._take("u1", -(-n // 8)), self._take("<u4", -(-n // RANK_STEP))))

    def _take(self, kind: str, count: int) -> np.ndarray:
        part = np.frombuffer(self._payload, dtype=kind, count=count, offset=self._at)
        self._at += part.nbytes
        return part

    @staticmethod
    def _rank(bitmap: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Set bits before position ``i``."""
        if i // RANK_STEP >= len(ranks):  # just past the last chunk, at a full step
            return int(ranks[-1]) + int(np.bitwise_count(bitmap[(len(ranks) - 1) * RANK_STEP // 8 :]).sum())
        step = i // RANK_STEP
        whole = np.bitwise_count(bitmap[step * RANK_STEP // 8 : i // 8]).sum()
        part = (int(bitmap[i // 8]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else 0
        return int(ranks[step]) + int(whole) + part

    def token(self, i: int) -> int:
        """The i-th id of the block, touching only its own chunks."""
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self._levels):
            value |= int(chunks[i]) << 8 * level
            if not int(bitmap[i // 8]) >> i % 8 & 1:
                break
            i = self._rank(bitmap, ranks, i)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``; a range of ids is a range of chunks in every level."""
        value, at = np.zeros(stop - start, dtype="<u4"), np.arange(stop - start)
        for level, (chunks, bitmap, ranks) in enumerate(self._levels):
            if start == stop:
                break
            value[at] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8 : -(-stop // 8)], bitorder="little")
            goes_on = np.flatnonzero(bits[start % 8 : start % 8 + stop - start])
            start = self._rank(bitmap, ranks, start)
            stop, at = start + len(goes_on), at[goes_on]
        return value


def write_token_files(documents: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Tokenize documents (doc_id, text) and write them as blocks under ``path``.

    Null and empty texts have the end id alone. Repeated doc_ids stay separate
    documents next to each other. Other columns are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = word_encoder(shipped.value), TaskContext.get().partitionId(), 0
        keys, held, n_tokens = [], [], 0

        def finished() -> pa.RecordBatch:
            row = {"shard": shard, "block": block, "n_tokens": n_tokens, "payload": encode_block(keys, held)}
            return pa.RecordBatch.from_pylist([row], schema=types)

        types = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                keys.append(doc_id.as_py())
                held.append(encoder.ids(text.as_py(), end_id))
                n_tokens += len(held[-1])
                if n_tokens >= BLOCK_TOKENS:
                    yield finished()
                    keys, held, n_tokens, block = [], [], 0, block + 1
        if held:
            yield finished()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    blocks = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCK_SCHEMA)
    blocks.write.parquet(path)


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: per document its start among all ids, its length and the CRC-32 of its ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, number, payload in zip(batch["shard"], batch["block"], batch["payload"], strict=True):
                block = TokenBlock(payload.as_py())
                ids, starts = block.tokens(0, block.n_tokens), block.starts.astype(np.int64)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                n = len(crcs)
                yield pa.record_batch({
                    "shard": pa.repeat(shard, n),
                    "block": pa.repeat(number, n),
                    "doc_id": pa.array(block.doc_ids, mask=block.doc_ids == NULL_ID),
                    "position": pa.array(starts[:-1]),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids_crc32": pa.array(crcs, pa.int64()),
                })

    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # Running totals in two steps: over the shards, then over the blocks in each.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before_shard = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col("shard_tokens")
    before_block = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = files.select("shard", "block", before_block.alias("in_shard")).join(
        shards.select("shard", before_shard.alias("shard_start")), "shard"
    )
    documents = files.select("shard", "block", "payload").mapInArrow(digest, DIGEST_SCHEMA)
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("in_shard") + F.col("position")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as word-level token files, then return what the files hold."""
    path = f"{new_work_dir(spark, 'token_files')}/tokens"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(documents, read_tokenizer("word_bpe_49k.json"), 2, path)
    return document_digests(spark, path)
