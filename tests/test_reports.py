"""The keyed upsert, its change log and the versioned store."""

from __future__ import annotations

import datetime
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import fixtures
from cohortkit.plans import notices, reports, run
from cohortkit.session import new_work_dir
from cohortkit.sources.attempts import read_attempts
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import COUNTRY_STORE_SCHEMA


def _target(spark):
    at = datetime.datetime(2023, 12, 1)
    rows = [("Aland", "North", 1, 1, 1, 1, 1, at), ("Borea", "North", 2, 1, 1, 1, 1, at)]
    return reports.store_from_table(spark.createDataFrame(rows, COUNTRY_STORE_SCHEMA))


def _values(df):
    return {r.country: (r.affected, r.updated_at.day if r.updated_at.year == 2024 else 0) for r in df.collect()}


def test_upsert_rule(spark):
    batch = fixtures.drops(spark, [("Borea", 20, 2), ("Borea", None, 3), ("Cusp", 3, 2)])
    merged = reports.merge_drops(_target(spark), batch)
    assert _values(merged) == {"Aland": (1, 0), "Borea": (None, 3), "Cusp": (3, 2)}
    again = reports.merge_drops(merged, batch)
    assert _values(again) == _values(merged)


def test_upsert_order_and_batching_do_not_matter(spark):
    rows = [("Borea", 20, 2), ("Borea", None, 3), ("Cusp", 3, 2), ("Cusp", 9, 1), ("Dune", 4, 5)]
    whole = reports.merge_drops(_target(spark), fixtures.drops(spark, rows))
    late_first = reports.merge_drops(_target(spark), fixtures.drops(spark, rows[2:]))
    late_first = reports.merge_drops(late_first, fixtures.drops(spark, rows[:2]))
    assert _values(whole) == _values(late_first)
    assert _values(whole)["Cusp"] == (3, 2)


def test_null_country_is_rejected_and_blank_is_a_key(spark):
    batch = fixtures.drops(spark, [(None, 5, 2), ("", 6, 2), ("Aland ", 7, 2)])
    loadable, rejected = reports.split_rejects(batch)
    assert rejected.count() == 1
    merged = _values(reports.merge_drops(_target(spark), loadable))
    assert merged[""] == (6, 2) and merged["Aland "] == (7, 2) and merged["Aland"] == (1, 0)


def test_store_versions_and_unpublished_writes(spark):
    store = KeyedStore(spark, new_work_dir(spark, "store_test"))
    assert store.read() is None
    assert store.commit(_target(spark)) == 1
    # A writer that dies before it publishes leaves data that nobody reads.
    spark.range(1).write.parquet(f"{store.root}/data/dead")
    reports.upsert_into_store(store, fixtures.drops(spark, [("Cusp", 3, 2)]))
    assert store.versions() == [1, 2]
    assert store.read(1).count() == 2 and store.read().count() == 3


def test_simultaneous_upserts_keep_both_changes(spark):
    root = new_work_dir(spark, "race_test")
    KeyedStore(spark, root).create(_target(spark))
    both_read = threading.Barrier(2, timeout=60)

    def load(country):
        waited = []

        def merge(current):
            if not waited:  # both writers start from version 1
                waited.append(both_read.wait())
            return reports.merge_drops(current, fixtures.drops(spark, [(country, 7, 2)]))

        return KeyedStore(spark, root).update(merge)

    with ThreadPoolExecutor(2) as pool:
        versions = sorted(pool.map(load, ["Cusp", "Dune"]))
    assert versions == [2, 3]
    assert sorted(r.country for r in KeyedStore(spark, root).read().collect()) == ["Aland", "Borea", "Cusp", "Dune"]


@pytest.mark.parametrize("job", [reports.keyed_upsert, reports.upsert_change_log, notices.marker_triggered_load, run.orchestrated_run])
def test_loads_run_twice_in_one_folder(spark, data_dir, job):
    t, work = f"{data_dir}/sf0.001", new_work_dir(spark, "twice_test")
    results, stores = [], []
    for _ in range(2):
        results.append(sorted(map(str, job(spark, t, work_dir=work).collect())))
        stores.append({tuple(r) for r in reports.public_view(KeyedStore(spark, f"{work}/store").read()).collect()})
    assert results[0] == results[1] and stores[0] == stores[1]
    # Rejected rows are read once, however often they were loaded.
    if job is reports.keyed_upsert:
        nameless = spark.read.parquet(f"{t}/report_drops.parquet").where("country is null").count()
        assert read_attempts(spark, f"{work}/rejects").count() == nameless


def test_run_goes_on_after_a_failure_between_steps(spark, data_dir, monkeypatch):
    t, work = f"{data_dir}/sf0.001", new_work_dir(spark, "resume_test")

    def fail(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(run, "upsert_into_store", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            run.orchestrated_run(spark, t, work_dir=work)
    resumed = {tuple(r) for r in run.orchestrated_run(spark, t, work_dir=work).collect()}
    assert resumed == {tuple(r) for r in run.orchestrated_run(spark, t).collect()}


def test_change_log_classifies_keys(spark):
    at = datetime.datetime(2023, 12, 1)
    target = spark.createDataFrame(
        [("Aland", "North", 1, 1, 1, 1, 1, at), ("Borea", "North", 2, 1, 1, 1, 1, at)], COUNTRY_STORE_SCHEMA
    )
    drops = fixtures.drops(
        spark,
        [("Aland", 1, 2), ("Borea", 5, 2), ("Cusp", 3, 2), (None, 1, 2), ("Cusp", 3, 4), ("Aland", 9, 4), (None, 1, 6)],
    )
    log = {r.drop_id: (r.inserted, r.updated, r.unchanged) for r in reports.change_log(target, drops).collect()}
    assert log == {2: (1, 1, 1), 4: (0, 1, 1), 6: (0, 0, 0)}


def test_keyed_upsert_replay_changes_nothing(spark, data_dir):
    t = f"{data_dir}/odd"
    work = new_work_dir(spark, "replay_test")
    first = {tuple(r) for r in reports.keyed_upsert(spark, t, work_dir=work).collect()}
    store = KeyedStore(spark, f"{work}/store")
    reports.upsert_into_store(store, spark.read.parquet(f"{t}/report_drops.parquet"))
    assert store.versions() == [1, 2, 3]
    assert {tuple(r) for r in reports.public_view(store.read()).collect()} == first


def test_derive_column_replaces_an_existing_column(spark, data_dir, tmp_path):
    drops = spark.read.parquet(f"{data_dir}/odd/report_drops.parquet").withColumn("cases", F.lit(-1).cast("bigint"))
    drops.write.parquet(f"{tmp_path}/report_drops.parquet")
    out = reports.derive_column(spark, str(tmp_path))
    assert out.columns.count("cases") == 1
    assert out.where(F.col("cases") == -1).count() == 0


def test_orchestrated_run_records_its_counts(spark, data_dir):
    work = new_work_dir(spark, "run_test")
    store = run.orchestrated_run(spark, f"{data_dir}/sf0.001", work_dir=work)
    summary = spark.read.parquet(f"{work}/runs").first()
    report = spark.read.parquet(f"{work}/reports")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    assert summary.report_rows == report.count()
    assert summary.cohort_rows == report.agg(F.sum(z("Affected") + z("Dead") + z("Recovered"))).first()[0]
    assert store.count() >= report.where(F.col("country").isNotNull()).count()


def test_marker_load_upserts_exactly_the_announced_reports(spark, data_dir):
    t = f"{data_dir}/odd"
    work = new_work_dir(spark, "marker_test")
    matches = notices.marker_triggered_load(spark, t, work_dir=work)
    store = KeyedStore(spark, f"{work}/store")
    announced = matches.where(F.col("report_path").isNotNull()).select(F.col("report_path").alias("file_name"))
    drops = spark.read.parquet(f"{t}/report_drops.parquet").join(announced.distinct(), "file_name", "left_semi")
    initial = reports.store_from_table(spark.read.parquet(f"{t}/country_store.parquet"))
    expected = {tuple(r) for r in reports.public_view(reports.merge_drops(initial, drops)).collect()}
    assert {tuple(r) for r in reports.public_view(store.read()).collect()} == expected
    consumed = read_attempts(spark, f"{work}/consumed")
    assert consumed.count() == matches.join(drops.select(F.col("file_name").alias("report_path")), "report_path", "left_semi").count()


def test_markers_wait_for_their_reports_and_are_consumed_once(spark):
    work = new_work_dir(spark, "pending_test")
    store = KeyedStore(spark, f"{work}/store")
    store.create(_target(spark))
    at = datetime.datetime(2024, 1, 5)
    path = "outbound/reports/country_report_{}.csv"
    matches = spark.createDataFrame(
        [(1, "a", at, path.format(2)), (2, "b", at, path.format(3)), (3, "c", at, None)],
        "event_id long, run_date string, marker_at timestamp_ntz, report_path string",
    )
    arrived = [fixtures.drops(spark, [("Cusp", 3, 2)]), fixtures.drops(spark, [("Cusp", 3, 2), ("Dune", 4, 3)])]
    runs = [notices.load_marked_reports(matches, d, store, f"{work}/consumed", f"{work}/rejects") for d in (*arrived, arrived[1])]
    assert [[r.event_id for r in consumed.collect()] for consumed in runs] == [[1], [2], []]
    assert store.versions() == [1, 2, 3]
    assert {"Cusp", "Dune"} <= {r.country for r in store.read().collect()}
