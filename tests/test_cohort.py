"""Cohort cleaning, crossing and the country report on hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import fixtures
from cohortkit.functions import dose_label
from cohortkit.plans import cohort


def test_cleaning_and_crossing(spark):
    locs = fixtures.locations(spark, [("North", "Aland"), ("North", "Borea"), ("South", "Cusp"), (None, "World")])
    names = fixtures.names(
        spark,
        [("FEMALE", "Ava"), ("MALE", "Ava"), ("FEMALE", "AVA"), ("MALE", "Ben"), ("MALE", None), ("FEMALE", None)],
    )
    assert cohort.usable_locations(locs).count() == 3
    users = {r.userName: r.gender for r in cohort.distinct_users(names).collect()}
    assert users == {"Ava": "FEMALE", "AVA": "FEMALE", "Ben": "MALE", None: "FEMALE"}
    pairs = cohort.all_pairs(locs, names)
    assert pairs.count() == 12
    assert pairs.where(F.col("country") == "World").count() == 0


def test_repeated_location_rows_pair_separately(spark):
    locs = fixtures.locations(spark, [("North", "Aland"), ("North", "Aland"), ("South", "Aland")])
    names = fixtures.names(spark, [("F", f"n{i}") for i in range(200)])
    sampled = cohort.cohort_of(locs, names)
    per_row = sampled.groupBy("continent").count().collect()
    counts = {r.continent: r["count"] for r in per_row}
    # The sample is keyed on (country, name), so every copy of a row keeps the same names.
    assert counts["North"] == 2 * counts["South"]
    report = cohort.report_of(sampled).first()
    assert report.continent == "North"


def _cohort_rows(spark, rows):
    df = spark.createDataFrame(rows, "continent string, country string, status string, medCount int")
    return df.withColumn("vaccineStatus", dose_label(F.col("medCount")))


def test_report_counts_and_null_country(spark):
    c = _cohort_rows(
        spark,
        [
            ("North", "Aland", "Dead", 0),
            ("North", "Aland", "Affected", 1),
            ("North", "Aland", "Affected", 2),
            ("South", "Cusp", "Recovered", 0),
            ("South", None, "Dead", 1),
        ],
    )
    got = {tuple(r) for r in cohort.report_of(c).collect()}
    assert got == {
        ("North", "Aland", 2, 1, None, 1, 2),
        ("South", "Cusp", None, None, 1, 1, None),
        ("South", None, None, 1, None, None, 1),
    }


def test_empty_cohort_gives_no_rows_and_fixed_columns(spark):
    c = _cohort_rows(spark, [])
    report = cohort.report_of(c)
    assert report.columns == ["continent", "country", "Affected", "Dead", "Recovered", "Not Vaccinated", "Vaccinated"]
    assert report.count() == 0


def test_report_does_not_depend_on_partitioning(spark, data_dir):
    t = f"{data_dir}/odd"
    locs = spark.read.parquet(f"{t}/locations.parquet")
    names = spark.read.parquet(f"{t}/baby_names.parquet")
    a = {tuple(r) for r in cohort.report_of(cohort.cohort_of(locs, names.coalesce(1))).collect()}
    b = {tuple(r) for r in cohort.report_of(cohort.cohort_of(locs, names.repartition(13))).collect()}
    assert a == b


def test_report_totals_agree(spark, data_dir):
    t = f"{data_dir}/odd"
    report = cohort.country_report(spark, t)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    bad = report.where(z("Affected") + z("Dead") + z("Recovered") != z("Not Vaccinated") + z("Vaccinated"))
    assert bad.count() == 0


def test_vaccine_and_dose_reports_agree_with_country_report(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    main = {r.country: r for r in cohort.country_report(spark, t).collect()}
    vaccines = cohort.vaccine_pivot_report(spark, t).collect()
    doses = {r.country: r for r in cohort.dose_count_report(spark, t).collect()}
    for v in vaccines:
        m = main[v.country]
        total = sum(x or 0 for x in (v.Covaxin, v.Covishield, v.Sputnik))
        assert total == sum(x or 0 for x in (m.Affected, m.Dead, m.Recovered))
        d = doses[v.country]
        assert (d["0"] or 0) == (m["Not Vaccinated"] or 0)
        assert (d["1"] or 0) + (d["2"] or 0) == (m["Vaccinated"] or 0)


def test_flagship_plan_shape(spark, data_dir):
    df = cohort.country_report(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One pairing, with the location list broadcast, and no Python in the plan.
    assert plan.count("BroadcastNestedLoopJoin") == 1
    assert "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The names scan reads only the two columns the cohort needs.
    names_scan = [line for line in plan.splitlines() if "baby_names" in line]
    assert names_scan and all("record_id" not in line and "source_file" not in line for line in names_scan)
    # The stage that pairs names with locations counts with a hash aggregate, not a sort.
    pairing_stage = plan.split("BroadcastNestedLoopJoin")[0].split("Exchange")[-1]
    assert "HashAggregate" in pairing_stage and "SortAggregate" not in pairing_stage


def test_enriched_users_attributes_are_repeatable(spark, data_dir):
    t = f"{data_dir}/odd"
    a = {tuple(r) for r in cohort.enrich_users(spark, t).collect()}
    b = {tuple(r) for r in cohort.enrich_users(spark, t).collect()}
    assert a == b
    assert all(5 <= r[6] <= 85 for r in a)


def test_pivot_count_has_the_listed_columns(spark):
    from cohortkit.operators.crosstab import pivot_count

    df = spark.createDataFrame(
        [(1, "F"), (1, "F"), (1, "M"), (2, "M"), (3, None), (None, "F")], "y int, g string"
    )
    listed = {tuple(r) for r in pivot_count(df, ["y"], "g", ["F", "M"]).collect()}
    assert listed == {(1, 2, 1), (2, None, 1), (3, None, None), (None, 1, None)}
    found = pivot_count(df, ["y"], "g", [None, "F", "M"], zero_as_null=False)
    assert found.columns == ["y", "null", "F", "M"]
    assert {tuple(r) for r in found.collect()} == {(1, 0, 2, 1), (2, 0, 0, 1), (3, 1, 0, 0), (None, 0, 1, 0)}
