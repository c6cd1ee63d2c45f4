"""Rows meet the versions of their key that a comparison with every version finds."""

from __future__ import annotations

import datetime
import random

import pytest

from cohortkit.operators.intervals import join_valid

START = datetime.datetime(2023, 12, 30)


def _at(hours):
    return None if hours is None else START + datetime.timedelta(hours=hours)


@pytest.mark.parametrize("days", [1, 7, 1000])
def test_join_valid_equals_all_comparisons(spark, days):
    rng = random.Random(days)
    history = []
    for key in ("busy", "quiet", None):
        cuts = sorted(rng.sample(range(0, 2000), 60 if key == "busy" else 3))
        history += [(key, i, _at(a), _at(b)) for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], None]))]
    history += [("quiet", 90, _at(500), _at(500)), ("quiet", 91, _at(700), _at(600)), ("quiet", 92, None, None)]
    # Times at the very start and end of versions are among the rows, as are repeated rows.
    times = [None, -50, 3000, *[rng.randint(0, 2100) for _ in range(300)]]
    rows = [(rng.choice(["busy", "busy", "quiet", "unknown", None]), _at(t)) for t in times]
    rows += [(k, t) for k, _, t, _ in history] + rows[:5]

    want = []
    for key, t in rows:
        versions = [v for k, v, a, b in history if k is not None and k == key and a and t and a <= t and (b is None or t < b)]
        want += [(key, t, v) for v in versions or [None]]
    got = join_valid(
        spark.createDataFrame(rows, "k string, t timestamp_ntz").repartition(5),
        "t",
        spark.createDataFrame(history, "k string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz"),
        ["k"],
        days=days,
    )
    assert sorted(map(str, want)) == sorted(str((r.k, r.t, r.version_then and r.version_then.version)) for r in got.collect())


def test_join_valid_without_times_or_versions(spark):
    rows = spark.createDataFrame([("a", None), ("b", None)], "k string, t timestamp_ntz")
    history = spark.createDataFrame([("a", 1, START, None)], "k string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert [r.version_then for r in join_valid(rows, "t", history, ["k"]).collect()] == [None, None]
    assert join_valid(rows.limit(0), "t", history.limit(0), ["k"]).count() == 0
