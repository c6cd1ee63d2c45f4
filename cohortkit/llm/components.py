"""Connected components of link tables, in tasks and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import new_work_dir


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees that the links a[i] - b[i] connect, in place.

    ``root[i]`` is the smallest position known to be reachable from i. A task
    that has compared a block of rows sends one link per row to its root in
    place of every pair it found.
    """
    while len(a):
        ra, rb = root[a], root[b]
        differ = ra != rb
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(ra, rb)[differ], np.minimum(ra, rb)[differ])
        while (root[root] != root).any():
            root[:] = root[root]


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a long, b long): the smallest node reachable.

    Alternates two rewritings of the links until nothing changes: every node's
    larger neighbours are tied to its smallest one, then its smaller
    neighbours are. The number of steps grows with the logarithm of the longest
    chain. Each step is written under the checkpoint folder. Links with a null
    end and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")

    def written(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.where("u > v").distinct().write.parquet(f"{work}/{name}")
        stored = spark.read.parquet(f"{work}/{name}")
        return stored, tuple(stored.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges, seen = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a != b"), "start")
    step = 0
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges, _ = written(both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")), f"large-{step}")
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, now = written(tied.unionByName(smallest.withColumnRenamed("m", "v")), f"small-{step}")
        if now == seen:
            break
        seen, step = now, step + 1
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
