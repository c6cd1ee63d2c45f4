"""Near-duplicate embeddings through a pivot-permutation index.

A set of reference vectors, the pivots, describes every vector by the order of
its nearest ones. Each pivot has a list of the vectors that have it near the
front of their order. Vectors that share two pivots or more are candidates, and
their exact cosine decides. The number of pivots grows with the square root of
the table, so that a vector meets about as many candidates in a table of any
size. The index is approximate: a pair is missed when its vectors share fewer
than two of their nearest pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.blocks import comparison_blocks
from cohortkit.llm.components import merge_links, smallest_reachable
from cohortkit.session import new_work_dir

MIN_COSINE = 0.93
# Nearest pivots that describe a vector.
NEAREST = 8
# Pivots: this many for each square root of the largest label's vectors, within these bounds.
PIVOTS_PER_ROOT = 2.5
MIN_PIVOTS, MAX_PIVOTS = 128, 8192
# Vectors that the driver gathers to choose the pivots from: so many a pivot, and at least so many.
CANDIDATES_PER_PIVOT, MIN_CANDIDATES = 4, 2048
# Rows of one pivot's list that go to one task together, and rows compared at once.
LIST_ROWS = 8192
TILE_ROWS = 1024


def usable(vector: str) -> F.Column:
    """True for a vector without null or non-finite components that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision; zero rows stay zero."""
    # Scaled by the largest component first, so that no square overflows.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def far_apart(candidates: np.ndarray, pivots: int, min_cosine: float = MIN_COSINE) -> np.ndarray:
    """Positions of up to ``pivots`` rows of length one, each the farthest from those before it.

    Many pivots in one group of near copies would give its members different
    nearest ones, so the choice ends where every candidate links to a pivot.
    """
    chosen: list[int] = []
    closest = np.full(len(candidates), -np.inf)
    while len(chosen) < min(pivots, len(candidates)):
        farthest = int(np.argmin(closest))
        if closest[farthest] >= min_cosine:
            break
        chosen.append(farthest)
        closest = np.maximum(closest, candidates @ candidates[farthest])
    # Vectors meet where they share two pivots, so a lone one counts twice.
    return np.array(chosen * 2 if len(chosen) == 1 else chosen, dtype=int)


class PivotIndex:
    """Pivots as directions from the middle of the candidates that they were chosen from.

    Embeddings often share a common part, which would make the same few pivots
    the nearest ones of every vector. Measured from the middle, it cancels out.
    """

    def __init__(self, candidates: np.ndarray, pivots: int, min_cosine: float = MIN_COSINE):
        candidates = to_unit(candidates)
        self.middle = candidates.mean(axis=0) if len(candidates) else np.zeros(candidates.shape[1])
        self.pivots = to_unit(candidates[far_apart(candidates, pivots, min_cosine)] - self.middle)

    def nearest(self, vectors: np.ndarray, count: int = NEAREST) -> np.ndarray:
        """Numbers of the ``count`` nearest pivots of each row, nearest first."""
        width = min(vectors.shape[1], len(self.middle))
        parts = [np.zeros((0, min(count, len(self.pivots))), dtype=np.int32)]
        for at in range(0, len(vectors), TILE_ROWS):
            away = to_unit(vectors[at : at + TILE_ROWS])[:, :width] - self.middle[:width]
            order = np.argsort(-(away @ self.pivots[:, :width].T), axis=1, kind="stable")
            parts.append(order[:, :count].astype(np.int32))
        return np.concatenate(parts)


def build_index(vectors: DataFrame, pivots: int | None = None, min_cosine: float = MIN_COSINE) -> PivotIndex:
    """Choose pivots from a bounded sample of ``vectors`` (label, embedding), taken in the order of a hash of their values."""
    if pivots is None:
        largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        pivots = min(max(MIN_PIVOTS, int(PIVOTS_PER_ROOT * largest**0.5)), MAX_PIVOTS)
    order = F.xxhash64("embedding", F.lit("pivot"))
    sample = max(MIN_CANDIDATES, CANDIDATES_PER_PIVOT * pivots)
    rows = vectors.select("embedding").orderBy(order, "embedding").limit(sample).collect()
    candidates = np.zeros((len(rows), max((len(r[0]) for r in rows), default=1)))
    for i, r in enumerate(rows):
        candidates[i, : len(r[0])] = r[0]
    return PivotIndex(candidates, pivots, min_cosine)


def _describe(index: PivotIndex, nearest: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            orders = np.zeros((len(widths), min(nearest, len(index.pivots))), dtype=np.int32)
            for width in np.unique(widths):
                same = np.flatnonzero(widths == width)
                values = batch["embedding"].take(pa.array(same)).flatten().to_numpy(zero_copy_only=False)
                orders[same] = index.nearest(values.reshape(len(same), width).astype(np.float64), nearest)
            column = pa.array(list(orders), pa.list_(pa.int32()))
            yield pa.record_batch({**{c: batch[c] for c in batch.schema.names}, "pivots": column})

    return describe


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of two or more equal values."""
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    several = np.diff(cuts) > 1
    return zip(cuts[:-1][several].tolist(), cuts[1:][several].tolist(), strict=True)


def _share_none(orders: np.ndarray, left: np.ndarray, right: np.ndarray, first: int, second: int) -> np.ndarray:
    """True for the pairs of rows that share no pivot below ``second`` but ``first``."""
    rows = np.concatenate([left, right])
    row, place = np.nonzero((orders[rows] < second) & (orders[rows] != first))
    names, column = np.unique(orders[rows][row, place], return_inverse=True)
    has = np.zeros((len(rows), len(names)), dtype=np.float32)
    has[row, column] = 1
    return has[: len(left)] @ has[len(left) :].T == 0


def _compare_lists(min_cosine: float):
    def compare(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("block", "ascending"), ("vector_id", "ascending")])
        ids, copies = pool["vector_id"].to_numpy(), pool["copies"].to_numpy()
        blocks, sides, here = pool["block"].to_numpy(), pool["side"].to_numpy(), pool["pivot"].to_numpy()
        orders = np.stack(pool["pivots"].to_numpy())
        root, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for a, b in _runs(blocks):
            units = to_unit(np.stack(pool["embedding"].slice(a, b - a).to_numpy()).astype(np.float64))
            # Within the list of a pivot, rows meet under each further pivot that they share.
            row, place = np.nonzero(orders[a:b] > here[a])
            further = orders[a:b][row, place]
            by_pivot = np.argsort(further, kind="stable")
            row, further = row[by_pivot], further[by_pivot]
            for c, d in _runs(further):
                members = row[c:d]
                split = sides[a + members]
                left, right = (members[split == 0], members[split == 1]) if sides[a:b].any() else (members, members)
                for i in range(0, len(left), TILE_ROWS):
                    for j in range(0, len(right), TILE_ROWS):
                        x, y = left[i : i + TILE_ROWS], right[j : j + TILE_ROWS]
                        near = (units[x] @ units[y].T >= min_cosine) & (x[:, None] != y[None, :])
                        if not near.any():
                            continue
                        # A pair counts only under the first two pivots that it shares.
                        near &= _share_none(orders[a:b], x, y, here[a], further[c])
                        links[a + x] += near @ copies[a + y]
                        if left is not right:
                            links[a + y] += copies[a + x] @ near
                        p, q = np.nonzero(near)
                        merge_links(root, a + x[p], a + y[q])
        found = links > 0
        return pa.table({"a": ids[found], "b": ids[root[found]], "n_links": links[found]})

    return compare


def linked_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    pivots: int | None = None,
    nearest: int = NEAREST,
) -> DataFrame:
    """Per vector (vec_id, embedding, label): its links, its component and whether it is kept.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``. Null, zero and non-finite vectors, those without a label
    or vec_id, and those of different lengths link with nothing. Equal vectors
    are compared once and count as often as they occur. ``component_id`` is
    the smallest vec_id reachable, and one vector of each component is kept.
    The number of ``pivots`` follows the table's size where none is given.
    """
    spark = embeddings.sparkSession
    work = new_work_dir(spark, "vector_links")
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    comparable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    same = comparable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vector_id"), F.count(F.lit(1)).alias("copies"))
    same.write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")

    index = build_index(distinct, pivots, min_cosine)
    wide = distinct.withColumn("width", F.size("embedding"))
    with_pivots = T.StructType([*wide.schema.fields, T.StructField("pivots", T.ArrayType(T.IntegerType()))])
    wide.mapInArrow(_describe(index, nearest), with_pivots).write.parquet(f"{work}/described")
    # The last pivot of a vector has no further one to meet under.
    but_last = F.slice(F.array_sort("pivots"), 1, F.size("pivots") - 1)
    lists = spark.read.parquet(f"{work}/described").withColumn("pivot", F.explode(but_last))
    blocks = comparison_blocks(lists, ["label", "width", "pivot"], "vector_id", LIST_ROWS)
    blocks.groupBy("pool").applyInArrow(_compare_lists(min_cosine), "a long, b long, n_links long").write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")

    direct = links.groupBy("a").agg(F.sum("n_links").alias("to_others"))
    reachable = smallest_reachable(links.select("a", "b"))
    classes = (
        distinct.join(direct, distinct["vector_id"] == direct["a"], "left")
        .join(reachable, distinct["vector_id"] == reachable["node"], "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("to_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vector_id").alias("component_id"),
        )
    )
    found = comparable.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(F.col("vec_id").isNull() | F.col("label").isNull() | ~usable("embedding"))
    result = found.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
