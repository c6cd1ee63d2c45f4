"""Small hand-made tables in the shapes of the job's inputs.

Names, places and file paths here are made up for the tests.
"""

from __future__ import annotations

import datetime

from cohortkit.sources.tables import LOCATIONS_SCHEMA, NAMES_SCHEMA, REPORT_DROPS_SCHEMA

T0 = datetime.datetime(2024, 1, 1, 12, 0, 0, 123456)


def locations(spark, pairs):
    """Location rows from (continent, location) pairs."""
    rows = [(None, c, loc, 1000, "Covaxin", T0) for c, loc in pairs]
    return spark.createDataFrame(rows, LOCATIONS_SCHEMA)


def names(spark, pairs):
    """Names rows from (gender, first_name) pairs, one record id each."""
    rows = [(i + 1, 2023, g, "X", n, "inbound/names/names_20240101_ab.csv", T0) for i, (g, n) in enumerate(pairs)]
    return spark.createDataFrame(rows, NAMES_SCHEMA)


def drops(spark, rows):
    """Report drop rows from (country, affected, day) triples; the day orders the drops."""
    out = []
    for country, affected, day in rows:
        at = datetime.datetime(2024, 1, day)
        out.append((day, at, at, f"outbound/reports/country_report_{day}.csv", "North", country, affected, 1, 1, 1, 1))
    return spark.createDataFrame(out, REPORT_DROPS_SCHEMA)
