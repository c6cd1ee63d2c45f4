"""Pack documents into fixed-length token sequences with best-fit decreasing.

Pieces are dealt, in order of length, into groups that each fit in one task. A
group is packed by best-fit decreasing, and dual-feasible functions give a lower bound on the
number of sequences it needs. A group that meets its bound is proven optimal
and keeps its sequences. The others give up their emptiest sequences; those
pieces are dealt out anew, mixed across groups, and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tokens import read_tokenizer, word_encoder
from cohortkit.session import new_work_dir

CAPACITY = 2048
# Pieces that one task packs together.
GROUP_PIECES = 20_000
# Times that groups above their bound exchange pieces.
EXCHANGES = 3
# Sequences given up for each sequence above the bound.
RELEASED_PER_GAP = 32

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_TYPES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
PACKED_SCHEMA = f"{PIECE_SCHEMA}, bin long, offset long, released boolean"


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of ``n`` ids: a shorter first one, then full ones."""
    first = n % capacity
    return ([first] if first else []) + [capacity] * (n // capacity)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least, by dual-feasible functions.

    Two families are used. The first counts pieces over ``capacity - t`` as
    whole sequences and ignores those under ``t``. The second rounds each
    length down to a multiple of ``capacity / (k + 1)`` and rescales it. For
    both, the values of pieces that fit together never sum to more than one
    sequence, so the total over all pieces is a bound.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1, dtype=np.int64)
    mass = np.concatenate([[0], np.cumsum(counts * sizes)])
    number = np.concatenate([[0], np.cumsum(counts)])
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    middle = mass[capacity - t + 1] - mass[t]
    best = int((large * capacity + middle + capacity - 1).max() // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * k, capacity * (scaled // capacity))
        best = max(best, -int(-(counts * value).sum() // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the free space left in each sequence.

    Pieces go in order of falling length, each into the fullest sequence that
    still holds it. ``spaces`` has bit s set while some sequence has s free
    places, so the fullest fitting one is the lowest set bit from the length on.
    """
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free: list[int] = []
    spaces = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = chosen, capacity - space
        left = free[chosen] = space - length
        if not by_space[left]:
            spaces |= 1 << left
        by_space[left].append(chosen)
    return bins, offsets, np.array(free, dtype=np.int64)


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize documents (doc_id, text) and cut those longer than ``capacity``.

    A null or empty text has just the end id. Other columns are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids, start = encoder.ids(text.as_py(), end_id), 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
                    start += length
            columns = list(zip(*rows, strict=True)) or [()] * len(PIECE_TYPES)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES.values(), strict=True)], list(PIECE_TYPES))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def _pack_group(capacity: int, last: bool):
    def pack(pieces: pa.Table) -> pa.Table:
        # A fixed order makes a repeated task give the same sequences.
        pieces = pieces.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = pieces["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        gap = len(free) - lower_bound(lengths, capacity)
        released = np.zeros(len(free), dtype=bool)
        if gap and not last:
            released[np.argsort(-free, kind="stable")[: gap * RELEASED_PER_GAP]] = True
        numbered = (pieces["pack_group"][0].as_py() << 24) + bins
        packed = pieces.drop_columns("pack_group").append_column("bin", pa.array(numbered))
        return packed.append_column("offset", pa.array(offsets)).append_column("released", pa.array(released[bins]))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and a gapless ``offset`` within that sequence.

    ``pieces`` has the columns of ``token_pieces``. Repeated rows are packed
    as separate pieces. Each round is written under the checkpoint folder, so
    a lost executor costs one task, not the rounds before.
    """
    spark = pieces.sparkSession
    work = new_work_dir(spark, "packing")
    pieces.write.parquet(f"{work}/pieces")
    todo, kept = spark.read.parquet(f"{work}/pieces"), []
    for exchange in range(EXCHANGES + 1):
        groups = -(-todo.count() // group_pieces)
        last = exchange == EXCHANGES or groups <= 1
        # Dealing out pieces in order of length gives every group the same mix.
        order = ["length", "piece", "doc_id", "start", "ids_crc32"]
        ordered = todo.repartitionByRange(*order).sortWithinPartitions(*order)
        dealt = F.monotonically_increasing_id() % F.lit(max(groups, 1))
        packed = ordered.withColumn("pack_group", dealt).groupBy("pack_group")
        packed.applyInArrow(_pack_group(capacity, last), PACKED_SCHEMA).write.parquet(f"{work}/round={exchange}")
        packed = spark.read.parquet(f"{work}/round={exchange}")
        round_start = F.lit(exchange).cast("long") * F.lit(1 << 58)
        kept.append(packed.where("not released").withColumn("sequence_id", round_start + F.col("bin")))
        todo = packed.where("released").select(*pieces.columns)
        if last:
            break
    result = kept[0]
    for more in kept[1:]:
        result = result.unionByName(more)
    return result.select(*pieces.columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents (doc_id, text); one row per piece."""
    return pack_pieces(token_pieces(documents, tokenizer_json, capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 byte-level tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(documents, read_tokenizer("byte_bpe_50k.json"))
