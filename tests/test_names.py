"""Names jobs that have no exact SQL statement, checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

import fixtures
from cohortkit.operators.relational import keep_first_by, slice_rows
from cohortkit.plans import names
from oracle import duckdb_rows


def test_approx_distinct_users_within_five_percent(spark, data_dir):
    for tables in ("odd", "sf0.01"):
        t = f"{data_dir}/{tables}"
        got = {r.year_of_birth: r.names_estimate for r in names.approx_distinct_users(spark, t).collect()}
        _, exact = duckdb_rows(
            "SELECT year_of_birth, count(DISTINCT first_name) FROM baby_names GROUP BY year_of_birth", t
        )
        assert set(got) == {y for y, _ in exact}
        for year, n in exact:
            assert abs(got[year] - n) <= 0.05 * n


def test_keep_first_by_collapses_a_hot_key(spark):
    rows = [("MALE", "BABY")] * 500 + [(None, "BABY"), ("FEMALE", "BABY"), ("F", "Ava"), (None, None)]
    df = fixtures.names(spark, rows).repartition(7)
    kept = {r.first_name: (r.gender, r.record_id) for r in keep_first_by(df, ["first_name"], ["gender", "record_id"]).collect()}
    assert kept == {"BABY": ("FEMALE", 502), "Ava": ("F", 503), None: (None, 504)}


def test_slice_of_a_short_table(spark):
    df = spark.range(8)
    assert [r.id for r in slice_rows(df, ["id"], 5, 20).collect()] == [5, 6, 7]
    assert slice_rows(df, [F.col("id").desc()], 0, 2).collect()[0].id == 7


def test_keep_first_by_with_awkward_column_names(spark):
    df = spark.createDataFrame(
        [("Ava", "b", 2), ("Ava", "a", 3), ("Ben", None, 1)], "`Child's First Name` string, `g.x` string, n int"
    )
    kept = keep_first_by(df, ["Child's First Name"], ["g.x", "n"])
    assert kept.columns == ["Child's First Name", "g.x", "n"]
    assert sorted(map(tuple, kept.collect()), key=str) == [("Ava", "a", 3), ("Ben", None, 1)]


def test_late_names_files_from_hand_made_files(spark, tmp_path):
    import datetime

    from cohortkit.sources.tables import NAMES_SCHEMA

    def row(i, path, landed):
        return (i, 2023, "F", "X", "Ava", path, landed)

    rows = [
        row(1, "inbound/names/names_20240110_aa.csv", datetime.datetime(2024, 1, 10, 23, 59)),
        row(2, "inbound/names/names_20240110_bb.csv", datetime.datetime(2024, 2, 9, 8, 0)),
        row(3, "inbound/names/names_20240110_bb.csv", datetime.datetime(2024, 2, 9, 8, 0)),
        row(4, "inbound/names/odd_name.csv", datetime.datetime(2024, 3, 1)),
        row(5, "inbound/names/names_20241399_cc.csv", datetime.datetime(2024, 3, 1)),
    ]
    d = str(tmp_path)
    spark.createDataFrame(rows, NAMES_SCHEMA).write.parquet(f"{d}/baby_names.parquet")
    got = [tuple(r) for r in names.late_names_files(spark, d).collect()]
    assert got == [
        ("inbound/names/names_20240110_bb.csv", datetime.date(2024, 1, 10), datetime.datetime(2024, 2, 9, 8, 0), 30, 2)
    ]


def test_names_fold_letter_by_letter(spark):
    # A final sigma would make these two differ if whole words were lower-cased.
    rows = spark.createDataFrame([("ΑΣ",), ("ασ",), (" Ασ ",)], "first_name string")
    assert {r[0] for r in rows.select(names.fold_name(F.col("first_name"))).collect()} == {"ασ"}


def _below_record_exchange(df):
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange hashpartitioning(record_id", 1)[-1]


def test_dedup_by_key_holds_no_whole_input_split(spark, data_dir):
    below = _below_record_exchange(names.dedup_by_key(spark, f"{data_dir}/odd"))
    assert "Aggregate" not in below and "Sort" not in below
