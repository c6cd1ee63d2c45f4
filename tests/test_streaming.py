"""Streams over files written by the tests: restarts, late files, replays."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

import fixtures
from cohortkit.plans import reports
from cohortkit.session import new_work_dir
from cohortkit.sources import files
from cohortkit.sources.attempts import read_attempts
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import COUNTRY_STORE_SCHEMA, INBOUND_FILES_SCHEMA, NAMES_SCHEMA
from cohortkit.streaming.first_seen import _append_batch, compact_first_seen, first_seen, read_first_seen, start_first_seen
from cohortkit.streaming.ingest import ingest_available, read_ingested, start_ingest, start_manifest
from cohortkit.streaming.upsert import _apply_batch, start_triggered_upsert


def _names_file(spark, day, names):
    at = datetime.datetime(2024, 1, day, 9)
    rows = [(day * 1000 + i, 2023, "F", "X", n, f"inbound/names/names_202401{day:02d}_aa.csv", at) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, NAMES_SCHEMA)


def test_ingest_takes_each_file_once_across_restarts(spark):
    work = new_work_dir(spark, "ingest_test")
    args = (f"{work}/landing", NAMES_SCHEMA, f"{work}/table", f"{work}/ckpt")
    _names_file(spark, 2, ["Ava", "Ava", None]).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    ingest_available(spark, *args)
    ingest_available(spark, *args)  # restart, nothing new
    assert read_ingested(spark, f"{work}/table").count() == 3
    # A file for an earlier date that lands late is taken in when it lands.
    _names_file(spark, 1, ["Ben", " Ava"]).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    ingest_available(spark, *args)
    table = read_ingested(spark, f"{work}/table")
    assert sorted((r.first_name or "") for r in table.collect()) == ["", " Ava", "Ava", "Ava", "Ben"]


def test_first_seen_stream_equals_batch(spark):
    work = new_work_dir(spark, "first_seen_test")
    files = [_names_file(spark, 3, ["Ava", "Ben"]), _names_file(spark, 1, ["Ava", None]), _names_file(spark, 2, ["Ava"])]
    for i, f in enumerate(files):
        f.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        start_first_seen(spark, f"{work}/landing", NAMES_SCHEMA, f"{work}/log", f"{work}/ckpt").awaitTermination()
        if i == 1:
            # Compacting between batches changes nothing a reader sees.
            before = {tuple(r) for r in read_first_seen(spark, f"{work}/log").collect()}
            assert compact_first_seen(spark, f"{work}/log") is not None
            assert {tuple(r) for r in read_first_seen(spark, f"{work}/log").collect()} == before
    streamed = {tuple(r) for r in read_first_seen(spark, f"{work}/log").collect()}
    everything = files[0].unionByName(files[1]).unionByName(files[2])
    assert streamed == {tuple(r) for r in first_seen(everything).collect()}
    ava = [r for r in streamed if r[0] == "Ava"][0]
    assert ava[1].day == 1 and ava[3] == 3


def test_a_batch_logs_its_own_sightings_and_counts_once(spark):
    log = f"{new_work_dir(spark, 'first_seen_log_test')}/log"
    append = _append_batch(log)
    append(_names_file(spark, 2, ["Ava", "Ava", None]), 0)
    for _ in range(2):  # a batch may run again
        append(_names_file(spark, 1, ["Ava", "Ben"]), 1)
    logged = spark.read.parquet(f"{log}/batch=000000000001/*")
    assert {(r["userName"], r["rows"]) for r in logged.collect()} == {("Ava", 1), ("Ben", 1)}
    for _ in range(2):
        got = {(r["userName"], r["first_landed_at"].day, r["rows"]) for r in read_first_seen(spark, log).collect()}
        assert got == {("Ava", 1, 3), ("Ben", 1, 1), (None, 2, 1)}
        compact_first_seen(spark, log)


def test_first_seen_stream_keeps_no_state_store(spark):
    work = new_work_dir(spark, "first_seen_state_test")
    _names_file(spark, 1, ["Ava"]).write.parquet(f"{work}/landing")
    start_first_seen(spark, f"{work}/landing", NAMES_SCHEMA, f"{work}/log", f"{work}/ckpt").awaitTermination()
    assert read_first_seen(spark, f"{work}/log").count() == 1
    assert not files.child_names(spark, f"{work}/ckpt/state")


def test_triggered_upsert_equals_batch_load_with_late_and_replayed_drops(spark):
    work = new_work_dir(spark, "triggered_test")
    at = datetime.datetime(2023, 12, 1)
    target = spark.createDataFrame([("Aland", "North", 1, 1, 1, 1, 1, at)], "country string, continent string, "
                                   "affected long, dead long, recovered long, not_vaccinated long, vaccinated long, "
                                   "loaded_at timestamp_ntz")
    store = KeyedStore(spark, f"{work}/store")
    store.commit(reports.store_from_table(target))
    arrivals = [
        [("Aland", 5, 3), ("Borea", 2, 3)],
        [("Aland", 9, 2), (None, 1, 2)],  # an older drop arriving late
        [("Aland", 5, 3), ("Borea", 2, 3)],  # a replayed delivery
    ]
    for rows in arrivals:
        fixtures.drops(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        start_triggered_upsert(spark, f"{work}/landing", store, f"{work}/rejects", f"{work}/ckpt").awaitTermination()
    streamed = {tuple(r) for r in reports.public_view(store.read()).collect()}
    everything = fixtures.drops(spark, [r for rows in arrivals for r in rows])
    batch = {tuple(r) for r in reports.public_view(reports.merge_drops(reports.store_from_table(target), everything)).collect()}
    assert streamed == batch
    assert {r[0]: r[2] for r in streamed} == {"Aland": 5, "Borea": 2}
    rejects = read_attempts(spark, f"{work}/rejects")
    assert rejects.where(F.col("country").isNull()).count() == 1


def test_replayed_batch_rejects_are_read_once(spark):
    work = new_work_dir(spark, "replayed_batch_test")
    store = KeyedStore(spark, f"{work}/store")
    store.commit(reports.merge_drops(reports.store_from_table(spark.createDataFrame([], COUNTRY_STORE_SCHEMA)), fixtures.drops(spark, [("Aland", 1, 1)])))
    apply = _apply_batch(store, f"{work}/rejects")
    for _ in range(2):
        apply(fixtures.drops(spark, [(None, 1, 2), (None, 2, 2), ("Borea", 3, 2)]), 0)
    assert read_attempts(spark, f"{work}/rejects").count() == 2
    assert store.read().count() == 2


@pytest.mark.parametrize("start", ["ingest", "first_seen", "manifest", "upsert"])
def test_streams_take_in_files_with_old_modification_times(spark, start):
    work = new_work_dir(spark, "old_file_test")
    landing, ckpt = f"{work}/landing", f"{work}/ckpt"
    store = KeyedStore(spark, f"{work}/store")
    at = datetime.datetime(2024, 1, 1)

    def land(day, age_days):
        if start == "upsert":
            rows = fixtures.drops(spark, [(f"Place {day}", 1, day)])
        elif start == "manifest":
            rows = spark.createDataFrame([(day, "path", "names", 1, at, "20240101")], INBOUND_FILES_SCHEMA)
        else:
            rows = _names_file(spark, day, [f"Name {day}"])
        rows.coalesce(1).write.parquet(f"{landing}/{day}")
        folder = f"{landing}/{day}".removeprefix("file:")
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (time.time() - age_days * 86400,) * 2)

    def run():
        if start == "ingest":
            ingest_available(spark, f"{landing}/*", NAMES_SCHEMA, f"{work}/table", ckpt)
            return read_ingested(spark, f"{work}/table").count()
        if start == "first_seen":
            start_first_seen(spark, f"{landing}/*", NAMES_SCHEMA, f"{work}/log", ckpt).awaitTermination()
            return read_first_seen(spark, f"{work}/log").count()
        if start == "manifest":
            start_manifest(spark, f"{landing}/*", INBOUND_FILES_SCHEMA, "event_id", f"{work}/table", ckpt).awaitTermination()
            return read_ingested(spark, f"{work}/table").count()
        store.create(reports.store_from_table(spark.createDataFrame([], COUNTRY_STORE_SCHEMA)))
        start_triggered_upsert(spark, f"{landing}/*", store, f"{work}/rejects", ckpt).awaitTermination()
        return store.read().count()

    land(1, 0)
    assert run() == 1
    land(2, 30)
    assert run() == 2


def test_manifest_stream_drops_copies_across_batches_and_restarts(spark):
    work = new_work_dir(spark, "manifest_test")
    at = datetime.datetime(2024, 3, 1, 8)

    def notice(i, kind):
        return (i, f"outbound/reports/{kind}_{i}", kind, 10, at, "20240301")

    deliveries = [
        [notice(1, "report"), notice(2, "ready"), notice(2, "ready")],
        [notice(3, "ready"), notice(1, "report")],  # a copy in a later batch
        [notice(2, "ready")],  # and one after a restart
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, INBOUND_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        start_manifest(
            spark, f"{work}/landing", INBOUND_FILES_SCHEMA, "event_id", f"{work}/out", f"{work}/ckpt"
        ).awaitTermination()
    got = sorted(r.event_id for r in read_ingested(spark, f"{work}/out").collect())
    assert got == [1, 2, 3]


def test_many_small_files_are_looked_up_in_few_tasks(spark):
    work = new_work_dir(spark, "listing_test")
    _names_file(spark, 1, ["Ava"] * 100).repartition(100, "record_id").write.option("maxRecordsPerFile", 1).parquet(f"{work}/landing")
    query = start_ingest(spark, f"{work}/landing", NAMES_SCHEMA, f"{work}/table", f"{work}/ckpt")
    query.awaitTermination()
    assert read_ingested(spark, f"{work}/table").count() == 100
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < 100


def test_ingest_keeps_polling_with_a_processing_time_trigger(spark):
    work = new_work_dir(spark, "polling_test")
    _names_file(spark, 1, ["Ava"]).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    query = start_ingest(
        spark, f"{work}/landing", NAMES_SCHEMA, f"{work}/table", f"{work}/ckpt", run_once=False, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        _names_file(spark, 2, ["Ben", "Cy"]).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_ingested(spark, f"{work}/table").count() == 3
