"""Keyed hash draws and text labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.functions import int_between, keyed_hash, keyed_sample_predicate, pick, sample_threshold, threshold_label
from cohortkit.plans.cohort import STATUS_VALUES, VACCINE_VALUES


def test_keyed_hash_known_answers(spark):
    df = spark.createDataFrame([("Ava",)], "userName string")
    row = df.select(
        keyed_hash("status", "userName").alias("status"),
        keyed_hash("med", "userName").alias("med"),
        keyed_hash("medCount", "userName").alias("medCount"),
        keyed_hash("age", "userName").alias("age"),
        pick(STATUS_VALUES, "status", "userName").alias("s"),
        pick(VACCINE_VALUES, "med", "userName").alias("m"),
        int_between(0, 2, "medCount", "userName").alias("d"),
        int_between(5, 85, "age", "userName").alias("a"),
    ).first()
    assert (row.status, row.med, row.medCount, row.age) == (373766073, 1441455424, 2468640750, 2855596515)
    assert (row.s, row.m, row.d, row.a) == ("Dead", "Covishield", 0, 83)


def test_null_key_hashes_as_marker_text(spark):
    df = spark.createDataFrame([(None,), ("<null>",)], "k string")
    values = [r.h for r in df.select(keyed_hash("status", "k").alias("h")).collect()]
    assert values[0] == values[1]
    assert 0 <= values[0] < 2**32


def test_hash_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    one = {r.k: r.h for r in df.coalesce(1).select("k", keyed_hash("x", "k").alias("h")).collect()}
    many = {r.k: r.h for r in df.repartition(7).select("k", keyed_hash("x", "k").alias("h")).collect()}
    assert one == many


def test_draws_are_near_uniform_and_independent(spark):
    df = spark.range(30000).select(F.col("id").cast("string").alias("k"))
    drawn = df.select(
        pick(STATUS_VALUES, "status", "k").alias("s"), int_between(0, 2, "medCount", "k").alias("d")
    )
    counts = {(r.s, r.d): r["count"] for r in drawn.groupBy("s", "d").count().collect()}
    assert len(counts) == 9
    for n in counts.values():
        assert abs(n - 30000 / 9) < 0.1 * 30000 / 9


def test_sample_threshold_and_share(spark):
    assert sample_threshold(0.2) == 858993459
    df = spark.range(20000)
    kept = df.where(keyed_sample_predicate(0.2, "id")).count()
    assert abs(kept - 4000) < 300


def test_threshold_label_reads_text_strictly(spark):
    values = ["1", "2", "0042", " 7 ", "+3", "0", "0000", None, "x", "1.5", "#0042", "-3", "99999999999", ""]
    df = spark.createDataFrame([(v,) for v in values], "code string")
    got = [r.v for r in df.select(threshold_label(F.col("code")).alias("v")).collect()]
    vaccinated = {"1", "2", "0042", " 7 ", "+3"}
    assert got == ["Vaccinated" if v in vaccinated else "Not Vaccinated" for v in values]
