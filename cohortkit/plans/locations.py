"""Jobs over the locations list: cleaning, quarantine and duplicate checks.

The list is small and fixed, but the jobs are written as ordinary DataFrame
plans so that they behave the same on a larger list; where a location table
meets a growing one, it is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.cohort import usable_locations
from cohortkit.session import new_work_dir
from cohortkit.sources.attempts import write_batch
from cohortkit.sources.tables import Tables


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with ``location`` renamed to ``country``; nothing else changes."""
    return Tables(spark, tables_dir).locations.withColumnsRenamed({"location": "country"})


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rows that have a continent; only NULL is removed."""
    return Tables(spark, tables_dir).locations.where(F.col("continent").isNotNull())


def split_locations(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows as continent/country, rows without a continent with all columns)."""
    return usable_locations(locations), locations.where(F.col("continent").isNull())


def locations_clean(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Usable locations; rows without a continent are written to a quarantine table.

    The quarantine goes to ``quarantine_dir``, by default a new folder under
    the session's checkpoint folder. It keeps the rows of every run there, those
    of equal runs once; read it with ``sources.attempts.read_attempts``.
    """
    usable, rejected = split_locations(Tables(spark, tables_dir).locations)
    target = quarantine_dir or new_work_dir(spark, "locations_quarantine")
    write_batch(rejected, target)
    return usable


def country_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable country: its smallest continent and how many rows it had."""
    usable = usable_locations(Tables(spark, tables_dir).locations)
    return usable.groupBy("country").agg(F.min("continent").alias("continent"), F.count(F.lit(1)).alias("rows"))


def duplicate_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries on two or more usable rows, which the report counts more than once."""
    usable = usable_locations(Tables(spark, tables_dir).locations)
    per_country = usable.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("continent").alias("continents")
    )
    return per_country.where(F.col("rows") >= 2)


def right_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored country with the location rows that name it, if any."""
    t = Tables(spark, tables_dir)
    locs = t.locations.where(F.col("continent").isNotNull()).select(
        "iso_code", F.col("continent").alias("location_continent"), "location"
    )
    store = t.country_store.select("country", "loaded_at")
    joined = locs.join(store, locs["location"] == store["country"], "right")
    return joined.select("country", "loaded_at", "iso_code", "location_continent")


def store_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which countries the location list and the keyed store each know.

    One row per exact country found in either: whether usable location rows
    name it (and how many), and whether the store holds an item for it. A
    stored country with no location row is never refreshed by a report; a
    location country missing from the store is added by the next load. Both
    sides are reduced to one row per country before the full outer join.
    """
    t = Tables(spark, tables_dir)
    located = usable_locations(t.locations).groupBy("country").agg(F.count(F.lit(1)).alias("location_rows"))
    stored = t.country_store.select(F.col("country").alias("stored_country")).distinct()
    both = located.join(stored, located["country"] == stored["stored_country"], "full_outer")
    return both.select(
        F.coalesce("country", "stored_country").alias("country"),
        F.col("location_rows").isNotNull().alias("in_locations"),
        F.col("stored_country").isNotNull().alias("in_store"),
        F.coalesce("location_rows", F.lit(0)).alias("location_rows"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what these jobs return
# ---------------------------------------------------------------------------

RENAME_COLUMNS_SQL = (
    "SELECT iso_code, continent, location AS country, population, vaccines, updated_at FROM locations"
)

FILTER_NOT_NULL_SQL = "SELECT * FROM locations WHERE continent IS NOT NULL"

LOCATIONS_CLEAN_SQL = "SELECT continent, location AS country FROM locations WHERE continent IS NOT NULL"

COUNTRY_DEDUP_SQL = """
SELECT location AS country, min(continent) AS continent, count(*) AS rows
FROM locations WHERE continent IS NOT NULL GROUP BY location
"""

DUPLICATE_LOCATIONS_SQL = """
SELECT location AS country, count(*) AS rows, count(DISTINCT continent) AS continents
FROM locations WHERE continent IS NOT NULL GROUP BY location HAVING count(*) >= 2
"""

RIGHT_OUTER_JOIN_SQL = """
SELECT s.country, s.loaded_at, l.iso_code, l.continent AS location_continent
FROM (SELECT * FROM locations WHERE continent IS NOT NULL) l
RIGHT JOIN country_store s ON l.location = s.country
"""

STORE_COVERAGE_SQL = """
WITH l AS (SELECT location AS country, count(*) AS location_rows FROM locations WHERE continent IS NOT NULL GROUP BY location),
s AS (SELECT DISTINCT country FROM country_store)
SELECT coalesce(l.country, s.country) AS country, l.location_rows IS NOT NULL AS in_locations,
  s.country IS NOT NULL AS in_store, coalesce(l.location_rows, 0) AS location_rows
FROM l FULL OUTER JOIN s ON l.country = s.country
"""
