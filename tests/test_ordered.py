"""The segmented look-back equals a plain window over the whole key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.operators.ordered import last_before


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_last_before_equals_plain_window(spark, width):
    rng = random.Random(width)
    rows = []
    for i in range(3000):
        # One hot key holds most rows; a NULL key is a key too.
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        value = rng.choice([None, None, rng.randint(0, 99)])
        rows.append((key, rng.randint(0, 5000), i, value))
    df = spark.createDataFrame(rows, "k string, t int, id int, v int").repartition(5)

    got = last_before(df, ["k"], ["t", "id"], (F.col("t") / F.lit(width)).cast("int"), F.col("v"), "prev")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
