"""Bucketed stores, rejects of several loads, and hand-made cases of store and name jobs.

Countries and names are made up for the tests.
"""

from __future__ import annotations

import datetime
import itertools
import threading
from concurrent.futures import ThreadPoolExecutor

import fixtures
import pytest

from cohortkit.plans import cohort, history, names, reports, run, spellings
from cohortkit.session import new_work_dir
from cohortkit.sources.attempts import read_attempts
from cohortkit.sources.bucketed_store import BucketedStore
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import COUNTRY_STORE_SCHEMA
from cohortkit.streaming.report import add_names, current_report, unseen_names

OLD = datetime.datetime(2023, 12, 1)


def initial_store(spark, countries):
    rows = [(c, "North", 1, 1, 1, 1, 1, OLD) for c in countries]
    return spark.createDataFrame(rows, COUNTRY_STORE_SCHEMA)


def bucketed(spark, countries, buckets=16):
    store = BucketedStore(spark, new_work_dir(spark, "bucketed_test"), "country", buckets)
    store.upsert(reports.store_from_table(initial_store(spark, countries)), lambda current, rows: rows)
    return store


def test_changing_one_key_rewrites_one_bucket(spark):
    store = bucketed(spark, [f"Land {i}" for i in range(60)])
    before = store.folders(1)
    assert store.upsert(fixtures.drops(spark, [("Land 7", 99, 2)]), reports.merge_drops) == 2
    after = store.folders(2)
    assert len(before) > 10 and sum(before[b] != after[b] for b in after) == 1
    assert store.read().where("affected = 99").count() == 1
    assert store.read().count() == 60 and store.read(1).where("affected = 99").count() == 0


@pytest.mark.parametrize("countries", [["Land 1", "Land 2"], ["Land 1", "Land 1"]])
def test_simultaneous_changes_of_buckets_are_both_kept(spark, countries):
    store = bucketed(spark, ["Land 1", "Land 2"])
    both_read = threading.Barrier(2, timeout=60)

    def load(i):
        waited = []

        def merge(current, changes):
            if not waited:  # both writers start from version 1
                waited.append(both_read.wait())
            return reports.merge_drops(current, changes)

        drops = fixtures.drops(spark, [(countries[i], 70 + i, 2 + i)])
        return BucketedStore(spark, store.root, "country").upsert(drops, merge)

    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(load, [0, 1])) == [2, 3]
    found = {r["country"]: r["affected"] for r in store.read().collect()}
    assert found == ({"Land 1": 70, "Land 2": 71} if countries[1] == "Land 2" else {"Land 1": 71, "Land 2": 1})


def test_merges_must_keep_to_the_changed_buckets(spark):
    store = bucketed(spark, ["Land 1"])
    other = reports.store_from_table(initial_store(spark, [f"Land {i}" for i in range(30)]))
    with pytest.raises(ValueError, match="outside"):
        store.upsert(fixtures.drops(spark, [("Land 1", 1, 2)]), lambda current, changes: other)
    assert store.latest_version() == 1


def test_rejects_of_every_load_are_kept_once(spark):
    work = new_work_dir(spark, "rejects_test")
    store = KeyedStore(spark, f"{work}/store")
    store.create(reports.store_from_table(initial_store(spark, ["Aland"])))
    loads = [[(None, 1, 2), (None, 2, 2), ("Aland", 1, 2)], [("Aland", 5, 3)], [(None, 3, 4)], [(None, 3, 4)]]
    for rows in loads:
        reports.upsert_into_store(store, fixtures.drops(spark, rows), f"{work}/rejects")
    assert sorted(r["affected"] for r in read_attempts(spark, f"{work}/rejects").collect()) == [1, 2, 3]


def test_report_follows_the_names_that_land(spark):
    places = fixtures.locations(spark, [("North", "Aland"), ("North", "Borea"), ("South", "Borea"), ("South", None), (None, "World")])
    batches = [[("F", f"n{i}") for i in range(40)], [("M", f"n{i}") for i in range(30, 70)] + [(None, None), ("F", "")], [("F", "n1")]]
    state, seen = new_work_dir(spark, "report_test"), []
    assert current_report(spark, state).count() == 0
    for number, batch in enumerate(batches):
        for _ in range(2):  # a batch may run again
            add_names(fixtures.names(spark, batch), places, state, f"batch-{number}")
        seen += batch
        whole = cohort.report_of(cohort.cohort_of(places, fixtures.names(spark, seen)))
        assert set(current_report(spark, state).collect()) == set(whole.collect())
    assert spark.read.parquet(f"{state}/names/step=batch-1").count() == 32
    with pytest.raises(ValueError, match="locations changed"):
        add_names(fixtures.names(spark, []), fixtures.locations(spark, [("North", "Cusp")]), state, "batch-9")


def test_names_counted_before_are_joined_without_collecting_them(spark):
    path = f"{new_work_dir(spark, 'seen_test')}/names"
    spark.createDataFrame([("Ava",), (None,)], "userName string").write.parquet(path)
    new = unseen_names(fixtures.names(spark, [("F", "Ava"), ("F", None), ("F", ""), ("M", "Ben"), ("M", "Ben")]), spark.read.parquet(path))
    assert sorted(r.userName for r in new.collect()) == ["", "Ben"]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()


def test_history_joins_equal_states(spark, tmp_path):
    initial_store(spark, ["Aland"]).write.parquet(f"{tmp_path}/country_store.parquet")
    fixtures.drops(spark, [("Aland", 1, 2), ("Aland", 5, 3), ("Aland", 5, 4), ("Aland", 1, 6), ("Borea", 2, 3), (None, 9, 9)]).write.parquet(
        f"{tmp_path}/report_drops.parquet"
    )
    found = [(r["country"], r["version"], r["affected"], r["valid_to"] and r["valid_to"].day) for r in reports.store_history(spark, str(tmp_path)).collect()]
    assert sorted(found) == [("Aland", 1, 1, 3), ("Aland", 2, 5, 6), ("Aland", 3, 1, None), ("Borea", 1, 2, None)]


def test_repair_brings_spellings_under_one_key_and_is_final(spark):
    rows = fixtures.drops(spark, [("Aland", 1, 2), ("aland ", 2, 5), ("Éire", 3, 4), ("éire", 4, 4), (" ", 5, 3), ("Eire", 6, 3)])
    loaded = reports.merge_drops(reports.store_from_table(initial_store(spark, ["ALAND"])), rows)
    once = history.repaired_items(loaded)
    assert {(r["country"], r["affected"], r["spellings"]) for r in once.collect()} == {("aland", 2, 3), ("éire", 4, 2), ("", 5, 1), ("Eire", 6, 1)}
    again = history.repaired_items(once.select(*loaded.columns))
    assert {r["spellings"] for r in again.collect()} == {1}
    assert set(again.select(*loaded.columns).collect()) == set(once.select(*loaded.columns).collect())


def test_misspelt_names_match_all_pairs(spark):
    spelled = {"".join(p): 3 ** (hash_like % 7) for hash_like, p in enumerate(itertools.product("aéb", "ab", ["", "a", "😀"]), 5)} | {"": 900, "a": 30, "b": 1}

    def neighbours(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    expected = set()
    for name, n in spelled.items():
        better = [(-m, other) for other, m in spelled.items() if neighbours(name, other) and m >= 10 * n]
        if better:
            expected.add((name, n, min(better)[1], -min(better)[0]))
    found = spellings.misspelt(spark.createDataFrame(list(spelled.items()), "userName string, children long"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 5


def test_misspelt_names_are_not_broadcast(spark):
    path = f"{new_work_dir(spark, 'misspelt_test')}/children"
    spark.createDataFrame([("ava", 30), ("avb", 1)], "userName string, children long").write.parquet(path)
    found = spellings.misspelt(spark.read.parquet(path))
    assert [tuple(r) for r in found.collect()] == [("avb", 1, "ava", 30)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_estimates_of_rolling_names_are_close(spark, data_dir, tables):
    from oracle import duckdb_rows

    _, exact = duckdb_rows(spellings.ROLLING_DISTINCT_NAMES_SQL, f"{data_dir}/{tables}")
    found = {r["month"]: r["names_estimate"] for r in spellings.rolling_distinct_names(spark, f"{data_dir}/{tables}").collect()}
    assert found.keys() == {month for month, _ in exact}
    assert all(abs(found[month] - n) <= 0.05 * n for month, n in exact)


def test_report_from_csv_files_reaches_the_store(spark, tmp_path):
    places = fixtures.locations(spark, [("North", "Aland"), ("South", "Borea, East"), (None, "World")])
    children = fixtures.names(spark, [("F", f"n{i}") for i in range(50)] + [("M", None)])
    for name, df in (("locations", places), ("names", children)):
        df.write.option("header", "true").csv(f"{tmp_path}/{name}")
    at = "2024-05-01 00:00:00"
    stored = run.report_from_csv(
        spark, f"{tmp_path}/locations", f"{tmp_path}/names", initial_store(spark, ["Aland", "Cusp"]), f"{tmp_path}/work", "20240501", at
    )
    report = cohort.report_of(cohort.cohort_of(places, children)).collect()
    expected = {(r["country"], r["Affected"], r["Vaccinated"], at) for r in report} | {("Cusp", 1, 1, str(OLD))}
    assert {(r["country"], r["affected"], r["vaccinated"], str(r["updated_at"])) for r in stored.collect()} == expected


def test_nameless_rows_are_set_aside(spark, tmp_path):
    fixtures.names(spark, [("f ", " Ann"), ("M", None), ("M", " "), ("M", "")]).write.parquet(f"{tmp_path}/baby_names.parquet")
    for _ in range(2):
        kept = names.names_clean(spark, str(tmp_path), f"{tmp_path}/work").collect()
    assert [(r["gender"], r["userName"]) for r in kept] == [("FEMALE", "ann")]
    assert read_attempts(spark, f"{tmp_path}/work/quarantine").count() == 3
