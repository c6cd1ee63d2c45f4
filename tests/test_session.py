"""Size checks that guard every broadcast, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.session import broadcast_if_small, fits_in_broadcast, new_work_dir, scale_settings


def test_row_and_byte_bounds(spark):
    small = spark.range(10).select(F.col("id"), F.lit("x" * 100).alias("s"))
    assert fits_in_broadcast(small, max_rows=10, max_bytes=10_000)
    assert not fits_in_broadcast(small, max_rows=9, max_bytes=10_000)
    assert not fits_in_broadcast(small, max_rows=10, max_bytes=500)
    _, hinted = broadcast_if_small(small, max_rows=5)
    assert not hinted


def test_work_dirs_are_new_each_time(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))


def test_scale_settings_turn_on_adaptive_execution():
    conf = scale_settings(8000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 24000


def test_command_line_saves_a_job_result(spark, data_dir, tmp_path):
    from cohortkit import cli
    from cohortkit.plans import cohort

    out = f"{tmp_path}/report"
    cli.main(["country_report", f"{data_dir}/sf0.001", out])
    saved = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert saved == {tuple(r) for r in cohort.country_report(spark, f"{data_dir}/sf0.001").collect()}
    assert len(cli.jobs()) >= 40


def test_pairing_past_the_broadcast_bound_gives_the_same_rows(spark):
    from cohortkit.operators.relational import cross_with_small

    large = spark.range(300).select(F.col("id").alias("a"))
    small = spark.range(40).select(F.col("id").alias("b"))
    cond = (F.col("a") + F.col("b")) % 7 == 0
    hinted = cross_with_small(large, small, cond)
    fallback = cross_with_small(large, small, cond, max_small_rows=5)
    assert sorted(map(tuple, hinted.collect())) == sorted(map(tuple, fallback.collect()))
    assert fallback.count() == sum(1 for a in range(300) for b in range(40) if (a + b) % 7 == 0)


def test_nested_values_count_towards_the_broadcast_bound(spark):
    df = spark.range(3).select(F.array_repeat(F.lit("x" * 100), 50).alias("texts"))
    assert fits_in_broadcast(df, max_bytes=20_000)
    assert not fits_in_broadcast(df, max_bytes=10_000)
