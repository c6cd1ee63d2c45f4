"""Near duplicates by SimHash: 64-bit fingerprints compared bit-sliced.

Exact copies collapse to one fingerprint before anything is compared. Two
fingerprints within the radius agree in at least one choice of whole bit
ranges, which decides the keys that they meet under. There, fingerprints lie
in bit planes: one machine word holds the same bit of 64 of them. A query
adds the differing bits of 64 distances at once with carry-save counters, and
drops a word as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.blocks import comparison_blocks
from cohortkit.llm.components import merge_links, smallest_reachable
from cohortkit.session import new_work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# (fingerprint, word) pairs whose distances are counted together.
_SLAB = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as an unsigned integer; 0 for a text without words.

    Only A-Z are lower-cased, and words end at ASCII white space. A bit is set
    where more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    bounds = zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    total, ones = len(words) - span, np.zeros(64, dtype=np.int64)
    while len(part := [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in itertools.islice(bounds, 4096)]):
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) per document, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(values.view(np.int64))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def agreement_masks(n: int, max_bits: int) -> list[int]:
    """Bit masks such that fingerprints at most ``max_bits`` apart agree under at least one.

    The 64 bits are cut into ``max_bits + k`` ranges, of which any such pair
    has k untouched. k grows with the number of fingerprints, so that few
    unrelated ones meet: k = 1 up to about half a million.
    """
    k = 1
    while k < 8 and 64 * k / (max_bits + k) < math.log2(max(n, 2)) - 6:
        k += 1
    cuts = [round(i * 64 / (max_bits + k)) for i in range(max_bits + k + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [sum(chosen) for chosen in itertools.combinations(ranges, k)]


def near_fingerprints(values: np.ndarray, blocks: np.ndarray, max_bits: int) -> np.ndarray:
    """Position of the smallest linked fingerprint for each of ``values``, within its block.

    ``blocks`` is sorted. Links are followed inside a block, so the result
    joins all that the block's distances connect.
    """
    first = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]]))
    sizes = np.diff(np.append(first, len(values)))
    words = -(-sizes // 64)
    word_start = np.cumsum(words) - words
    # Each block starts at a word of its own; lanes past its end stay empty.
    lane = np.arange(len(values)) - np.repeat(first, sizes) + np.repeat(word_start * 64, sizes)
    lanes, member = np.zeros(words.sum() * 64, dtype=np.uint64), np.full(words.sum() * 64, -1)
    lanes[lane], member[lane] = values, np.arange(len(values))
    pack = lambda bits: np.packbits(bits, bitorder="little").view(np.uint64)
    planes = [pack((lanes >> np.uint64(k)) & np.uint64(1) != 0) for k in range(64)]
    empty = pack(member < 0)

    root = np.arange(len(values))
    words_of = np.repeat(words, sizes)
    ends = np.cumsum(words_of)
    total = int(ends[-1]) if len(ends) else 0
    counters = max(1, max_bits.bit_length())
    # Counters start so that they overflow at the first bit beyond the radius.
    preset = (1 << counters) - 1 - max_bits
    for begin in range(0, total, _SLAB):
        item = np.arange(begin, min(begin + _SLAB, total))
        row = np.searchsorted(ends, item, side="right")
        word = np.repeat(word_start, sizes)[row] + item - (ends[row] - words_of[row])
        count = [np.full(len(item), _ALL if preset >> c & 1 else 0, dtype=np.uint64) for c in range(counters)]
        beyond = empty[word]
        for k in range(64):
            differs = planes[k][word] ^ (np.uint64(0) - ((values[row] >> np.uint64(k)) & np.uint64(1)))
            for c in range(counters):
                carry = count[c] & differs
                count[c] ^= differs
                differs = carry
            beyond = beyond | differs
            if k % 8 == 7:
                near = beyond != _ALL
                row, word, beyond, count = row[near], word[near], beyond[near], [c[near] for c in count]
        hit, bit = np.nonzero(np.unpackbits((~beyond).view(np.uint8), bitorder="little").reshape(-1, 64))
        merge_links(root, row[hit], member[word[hit] * 64 + bit])
    return root


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row per ``fingerprint``. The links are a spanning set,
    not all pairs: their components are those of the full comparison.
    """
    masks = agreement_masks(distinct.count(), max_bits)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits")) for i, m in enumerate(masks)]))
    keyed = distinct.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")

    def compare(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("block", "ascending"), ("fingerprint", "ascending")])
        values = pool["fingerprint"].to_numpy()
        root = near_fingerprints(values.view(np.uint64), pool["block"].to_numpy(), max_bits)
        linked = root != np.arange(len(root))
        return pa.table({"a": values[linked], "b": values[root[linked]]})

    blocks = comparison_blocks(keyed, ["mask", "bits"], "fingerprint").select("pool", "block", "fingerprint")
    return blocks.groupBy("pool").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document (doc_id, text): ``fingerprint`` in hex and ``component_id``.

    ``component_id`` is the smallest doc_id reachable through fingerprints at
    most ``max_bits`` apart. Texts without words (null, empty, blank) share
    fingerprint zero and are compared like any other. A null doc_id is kept
    and never names a component, unless a component has no other id.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'simhash')}/fingerprints"
    fingerprints(documents, shingle_words).write.parquet(path)
    hashed = spark.read.parquet(path)
    copies = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    reachable = smallest_reachable(fingerprint_links(copies.select("fingerprint"), max_bits))
    grouped = copies.join(reachable, copies["fingerprint"] == reachable["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_fingerprint = grouped.join(named, "component").select("fingerprint", "component_id")
    return hashed.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
