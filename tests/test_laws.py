"""Laws that tie the jobs' results to one another."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.plans import cohort, reports


def test_cohort_is_about_a_fifth_of_all_pairs(spark, data_dir):
    stages = {r.stage: r.rows for r in cohort.stage_row_counts(spark, f"{data_dir}/sf0.01").collect()}
    share = stages["cohort_rows"] / (stages["distinct_users"] * stages["location_rows"])
    assert abs(share - 0.2) < 0.005
    assert stages["report_rows"] <= stages["location_rows"]


def test_crosstab_pairs_sum_to_the_cohort(spark, data_dir):
    t = f"{data_dir}/odd"
    total = cohort.status_vaccine_crosstab(spark, t).agg(F.sum("pairs")).first()[0]
    assert total == cohort.build_cohort(spark, t).count()


def test_change_log_accounts_for_every_key(spark, data_dir):
    t = f"{data_dir}/odd"
    drops = spark.read.parquet(f"{t}/report_drops.parquet")
    store = spark.read.parquet(f"{t}/country_store.parquet")
    log = reports.change_log(store, drops)
    keys = drops.where(F.col("country").isNotNull()).groupBy("drop_id").agg(F.count_distinct("country").alias("k"))
    checked = log.join(keys, "drop_id", "left").select(
        (F.col("inserted") + F.col("updated") + F.col("unchanged")).alias("sum"), F.coalesce("k", F.lit(0)).alias("k")
    )
    assert checked.where(F.col("sum") != F.col("k")).count() == 0
    inserted = log.agg(F.sum("inserted")).first()[0]
    loaded = reports.merge_drops(reports.store_from_table(store), drops)
    assert inserted == loaded.join(store, "country", "left_anti").count()
