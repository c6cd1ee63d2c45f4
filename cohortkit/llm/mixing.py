"""Sources of documents mixed to target weights and dealt out to shards.

The documents of a source fall into blocks by a hash, and the blocks are put in
a random order for each pass over the source. A source's quota is the number of
blocks, from the front of that order, that reach its target. A splitting tree
deals the quotas out: the shards are halved again and again, and a multivariate
hypergeometric draw decides how many of each source's blocks go to which half.
So every shard is a fair sample of the whole mix, the shards' blocks are
disjoint, and their numbers add up exactly. Within a shard, documents are put
in random order.

Only the blocks' sizes and places pass through the driver: at most ``BLOCKS``
rows a source, whatever its number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.session import broadcast_if_small, new_work_dir

WEIGHTS = (5, 2, 1)
# Words of the mix relative to those of all sources, and of a source relative to its own, at most.
TOTAL_SHARE = 1.5
MAX_PASSES = 2
BLOCKS = 1024
SHARDS = 64
SEED = 7


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: float = MAX_PASSES) -> list[float]:
    """Words to take from each source: shares of ``total`` by weight, none above ``max_passes`` times its size.

    What a full source can't take is shared out among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] >= max_passes * sizes[i] * weight}
        for i in full or open_:
            targets[i] = float(max_passes * sizes[i]) if full else left * weights[i] / weight
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to ``quotas``.

    The shards are halved recursively. A half gets its share of all blocks,
    drawn from the sources without replacement.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    share, odd = divmod(int(quotas.sum()) * left, shards)
    share += int(rng.integers(shards) < odd)
    drawn = rng.multivariate_hypergeometric(quotas, share, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def plan_draws(blocks: dict[str | None, dict[int, int]], targets: dict[str | None, float], shards: int, seed: int = SEED) -> list[tuple]:
    """(source, block, pass, shard, words): where each drawn block goes and how many of its words are taken.

    ``blocks`` has the words of each source's blocks. Only the last block of a
    source may be taken in part.
    """
    rng = np.random.default_rng(seed)
    order: list[list[tuple]] = []
    for source, words in blocks.items():
        left, turn, drawn = round(targets[source]), 0, []
        numbers = np.array(sorted(b for b, n in words.items() if n), dtype=np.int64)
        while left > 0:
            for block in rng.permutation(numbers).tolist():
                taken = min(left, words[block])
                drawn.append((source, block, turn, taken))
                left -= taken
                if not left:
                    break
            turn += 1
        order.append(drawn)
    places = split_quotas(np.array([len(d) for d in order], dtype=np.int64), shards, rng)
    ends = places.cumsum(axis=0)
    return [
        (source, block, turn, int(np.searchsorted(ends[:, s], i, side="right")), taken)
        for s, drawn in enumerate(order)
        for i, (source, block, turn, taken) in enumerate(drawn)
    ]


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_passes: float = MAX_PASSES,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Every document (doc_id, source, text) with its place in the mix.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (words that
    the mix should take from the source) and ``draws``: an array with one entry
    for each time that the document is taken, of ``turn`` (the pass over the
    source, from 0), ``shard`` and ``words``, the number of words taken from its start.

    Weights go to the sources in code point order, null last, and repeat. The
    list of sources must fit on the driver. A source gives its target to the
    word, but for rounding among equal rows, and all documents but one a pass
    are taken whole. Null and empty texts have no words and are never drawn.
    Rows that are equal in doc_id and text are taken alike. The result depends
    on the rows alone, not on their order or partitions.
    """
    spark = documents.sparkSession
    sized = documents.select("doc_id", "source", "text").withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    )
    sized = sized.withColumn("key", F.xxhash64("doc_id", "text", F.lit(seed))).drop("text")
    path = f"{new_work_dir(spark, 'mixing')}/sizes"
    sized.withColumn("block", F.pmod("key", F.lit(BLOCKS)).cast("int")).write.parquet(path)
    sized = spark.read.parquet(path)

    blocks: dict[str | None, dict[int, int]] = {}
    for row in sized.groupBy("source", "block").agg(F.sum("size").alias("words")).collect():
        blocks.setdefault(row["source"], {})[row["block"]] = row["words"]
    sources = sorted(blocks, key=lambda s: (s is None, s or ""))
    blocks = {s: blocks[s] for s in sources}
    sizes = [sum(blocks[s].values()) for s in sources]
    own = [weights[i % len(weights)] for i in range(len(sources))]
    targets = source_targets(sizes, own, total_share * sum(sizes), max_passes)
    draws = plan_draws(blocks, dict(zip(sources, targets, strict=True)), shards, seed)

    # Documents of a block that is taken in part go in order of their hash, until its words are reached.
    cut = [(s, b, turn, taken) for s, b, turn, _, taken in draws if taken < blocks[s][b]]
    cuts = spark.createDataFrame(cut, "cut_source string, cut_block int, turn int, taken long")
    here = F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block"))
    alike = sized.join(F.broadcast(cuts), here).groupBy("cut_source", "turn", "taken", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("words").over(Window.partitionBy("cut_source", "turn").orderBy("key")) - F.col("words")
    last = alike.withColumn("left", F.col("taken") - before).where("left > 0 AND left <= words")
    ends = {(r["cut_source"], r["turn"]): (r["key"], r["left"] // r["rows"]) for r in last.collect()}

    rows = []
    for source, block, turn, shard, taken in draws:
        key, words = ends[source, turn] if taken < blocks[source][block] else (None, None)
        rows.append((source, block, turn, shard, key, words))
    plan = spark.createDataFrame(rows, "to_source string, to_block int, turn int, shard int, last_key long, last_words long")
    plan = plan.groupBy("to_source", "to_block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard", "last_key", "last_words"))).alias("plan"))
    plan, _ = broadcast_if_small(plan)
    facts = spark.createDataFrame(list(zip(sources, sizes, targets, strict=True)), "of_source string, source_size long, target double")
    facts, _ = broadcast_if_small(facts)

    whole = lambda d: d["last_key"].isNull() | (F.col("key") < d["last_key"])
    words = lambda d: F.when(whole(d), F.col("size")).when(F.col("key") == d["last_key"], F.least("size", d["last_words"])).otherwise(0)
    taken = F.transform(F.coalesce("plan", F.array()), lambda d: F.struct(d["turn"], d["shard"], words(d).alias("words")))
    placed = sized.join(facts, F.col("source").eqNullSafe(F.col("of_source")))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("to_source")) & (F.col("block") == F.col("to_block")), "left")
    return placed.select("doc_id", "source", "key", "size", "source_size", "target", F.filter(taken, lambda d: d["words"] > 0).alias("draws"))


def mixed_shards(documents: DataFrame, mixed: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: ``shard``, ``doc_id``, ``turn`` and ``text``, each shard together and in random order.

    ``mixed`` is what ``mix_sources`` returned for ``documents`` with this ``seed``. Rows that are
    equal in doc_id and text appear as often as they were drawn.
    """
    draws = mixed.where(F.size("draws") > 0).select("key", "size", "draws").distinct()
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"))
    taken = texts.join(draws, "key").select("doc_id", "text", "key", "size", F.explode("draws").alias("d"))
    # Possessive repeats, so that a long text needs no deep stack.
    start = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("d.words").cast("string"), F.lit("}+"))
    text = F.when(F.col("d.words") == F.col("size"), F.col("text")).otherwise(F.regexp_substr("text", start))
    rows = taken.select("d.shard", "doc_id", "d.turn", text.alias("text"), F.xxhash64("key", "d.turn", F.lit("order")).alias("place"))
    return rows.repartition("shard").sortWithinPartitions("shard", "place").drop("place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
