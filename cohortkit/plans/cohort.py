"""The cohort and the per-country reports counted from it.

A cohort pairs every usable location row (one with a continent) with every
distinct first name, gives each name repeatable health attributes, and keeps
a keyed 20% sample of the pairs. Reports count the sampled pairs per country.

Plan shape, which is what makes this scale:

* Names are reduced to one row per distinct value with a partial (map-side)
  aggregation, so a placeholder name that fills a large share of the file is
  collapsed where it lies instead of travelling to one reducer.
* The distinct names are hash-spread over the cluster and paired with the
  location list as a broadcast: the location table is fixed-size, and its row
  count is checked before it is broadcast. The sample test is the join
  condition, so unsampled pairs are dropped inside the join and never leave
  the task.
* Reports aggregate partially in the same stage as the pairing; only one row
  per (task, country) crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.keyed_hash import DEFAULT_SEED, hash_below, int_between, key_part, keyed_hash, pick
from cohortkit.functions.labels import NOT_VACCINATED, VACCINATED, dose_label
from cohortkit.operators.crosstab import category_counts
from cohortkit.operators.relational import cross_with_small, distinct_count
from cohortkit.session import fits_in_broadcast
from cohortkit.sources.tables import Tables

# Health statuses, in hash-index order.
STATUS_VALUES = ["Dead", "Recovered", "Affected"]
# Vaccine names, in hash-index order.
VACCINE_VALUES = ["Covaxin", "Covishield", "Sputnik"]
# Dose counts range over 0..2 and ages over 5..85, both inclusive.
DOSE_RANGE = (0, 2)
AGE_RANGE = (5, 85)
# Share of (location, name) pairs kept in the cohort.
COHORT_FRACTION = 0.2

# Members of a country's panel.
PANEL_SIZE = 100

# Report columns: one per status, then one per vaccination label.
REPORT_STATUS_COLUMNS = ["Affected", "Dead", "Recovered"]
REPORT_VACCINATION_COLUMNS = [NOT_VACCINATED, VACCINATED]

COHORT_COLUMNS = ["continent", "country", "gender", "userName", "status", "med", "medCount", "vaccineStatus"]


# ---------------------------------------------------------------------------
# DataFrame-level steps
# ---------------------------------------------------------------------------


def usable_locations(locations: DataFrame) -> DataFrame:
    """Location rows that have a continent, as (continent, country); repeats stay."""
    return locations.where(F.col("continent").isNotNull()).select(
        "continent", F.col("location").alias("country")
    )


def distinct_names(names: DataFrame) -> DataFrame:
    """One row per distinct exact first name as ``userName`` (NULL and '' included)."""
    return names.select(F.col("first_name").alias("userName")).distinct()


def distinct_users(names: DataFrame) -> DataFrame:
    """One row per distinct exact first name, with the smallest non-NULL gender of its rows."""
    return names.groupBy(F.col("first_name").alias("userName")).agg(F.min("gender").alias("gender"))


def name_hashes(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The four attribute hashes of every user, one salt per attribute."""
    return users.select(
        "userName",
        *[keyed_hash(salt, "userName", seed=seed).alias(f"h_{salt}") for salt in ("status", "med", "medCount", "age")],
    )


def with_status(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return users.withColumn("status", pick(STATUS_VALUES, "status", "userName", seed=seed))


def with_vaccine(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return users.withColumn("med", pick(VACCINE_VALUES, "med", "userName", seed=seed))


def with_dose_count(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return users.withColumn("medCount", int_between(*DOSE_RANGE, "medCount", "userName", seed=seed))


def with_age(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return users.withColumn("age", int_between(*AGE_RANGE, "age", "userName", seed=seed))


def with_attributes(users: DataFrame, seed: int = DEFAULT_SEED, with_ages: bool = False) -> DataFrame:
    """``users`` plus every seeded attribute of ``userName``.

    Each attribute has its own salt, so the attributes are independent of one
    another; ``med`` is set even for users with no dose.
    """
    users = with_dose_count(with_vaccine(with_status(users, seed), seed), seed)
    users = users.withColumn("vaccineStatus", dose_label(F.col("medCount")))
    if with_ages:
        users = with_age(users, seed)
    return users


def enriched_users(names: DataFrame, seed: int = DEFAULT_SEED, with_ages: bool = False) -> DataFrame:
    """The user table: distinct names, kept gender and every seeded attribute."""
    return with_attributes(distinct_users(names), seed, with_ages)


def pairing_partitions(spark: SparkSession) -> int:
    """How many tasks share the pairing work: at least one per core."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread ``df`` over :func:`pairing_partitions` tasks by ``key``.

    The distinct names are small in bytes, so adaptive execution would
    otherwise coalesce them into very few partitions right before a step
    that multiplies every row by the number of locations. The partitioning
    expression is a hash of the key rather than the key itself, so the
    optimizer cannot fold it into the aggregation's own exchange, and an
    explicit partition count is never coalesced.
    """
    return df.repartition(pairing_partitions(df.sparkSession), F.xxhash64(F.col(key)))


def cohort_of(
    locations: DataFrame,
    names: DataFrame,
    fraction: float = COHORT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The sampled cohort: one row per kept (usable location row, user) pair.

    A pair is kept when ``h('sample', country, userName)`` falls below the
    fraction. The hashed text is assembled from a prefix computed once per
    location row and a suffix computed once per user, so each pair costs
    one concatenation and one digest.
    """
    # Everything per user is computed before the spread's exchange, where it
    # is materialised once per user. Computed after it, in the pairing stage,
    # generated code would evaluate it inside the pair loop, once per pair.
    suffix = key_part("userName").cast("binary")
    users = spread(enriched_users(names, seed).withColumn("__suffix", suffix), "userName")
    locs = usable_locations(locations).withColumn(
        "__prefix", F.concat(F.lit(f"{seed}|sample"), key_part("country")).cast("binary")
    )
    keep = hash_below(F.concat(F.col("__prefix"), F.col("__suffix")), fraction)
    return cross_with_small(users, locs, condition=keep).select(*COHORT_COLUMNS)


def all_pairs(locations: DataFrame, names: DataFrame) -> DataFrame:
    """Every (usable location row, distinct name) pair, before sampling."""
    users = spread(distinct_names(names), "userName")
    return cross_with_small(users, usable_locations(locations)).select("continent", "country", "userName")


def _per_country(cohort: DataFrame, columns: dict) -> DataFrame:
    """Counts per country for each named condition, with the smallest continent.

    Counted first per (country, continent), where every aggregation buffer
    is a fixed-width count and Spark uses its hash aggregate, then merged per
    country over the few resulting rows. Taking ``min(continent)`` in the
    first pass would force a sort of every cohort row.
    """
    names = list(columns)
    fine = category_counts(cohort, ["country", "continent"], columns, zero_as_null=False)
    merged = fine.groupBy("country").agg(
        F.min("continent").alias("continent"),
        *[F.nullif(F.sum(c), F.lit(0)).alias(c) for c in names],
    )
    return merged.select("continent", "country", *names)


def report_of(cohort: DataFrame) -> DataFrame:
    """Per-country status and vaccination counts of a cohort.

    One row per country value, a NULL country being one group; continent is
    the smallest among its rows; an empty cell is NULL. One aggregation
    replaces the two pivots and the re-join of the continent.
    """
    columns = {s: F.col("status") == s for s in REPORT_STATUS_COLUMNS}
    columns.update({v: F.col("vaccineStatus") == v for v in REPORT_VACCINATION_COLUMNS})
    return _per_country(cohort, columns)


def vaccine_report_of(cohort: DataFrame) -> DataFrame:
    """Per-country counts by vaccine name, one column per vaccine."""
    return _per_country(cohort, {v: F.col("med") == v for v in VACCINE_VALUES})


def dose_report_of(cohort: DataFrame) -> DataFrame:
    """Per-country counts by dose count, one column per count."""
    doses = range(DOSE_RANGE[0], DOSE_RANGE[1] + 1)
    return _per_country(cohort, {str(d): F.col("medCount") == d for d in doses})


def with_group_counts(cohort: DataFrame, countries_bounded: bool = False) -> DataFrame:
    """Each cohort row plus its country's counts per vaccine, counted over the whole cohort.

    The per-country totals are aggregated (partially, then finally) and
    joined back NULL-safely, so NULL-country rows get their group's counts.
    With ``countries_bounded`` the caller vouches that the cohort has a
    bounded number of countries, and the totals are broadcast so the detail
    rows are never shuffled; otherwise Spark picks the join.
    """
    columns = {v: F.col("med") == v for v in VACCINE_VALUES}
    totals = category_counts(cohort, ["country"], columns).withColumnRenamed("country", "__country")
    if countries_bounded:
        totals = F.broadcast(totals)
    joined = cohort.join(totals, cohort["country"].eqNullSafe(totals["__country"]), "left")
    return joined.select(*COHORT_COLUMNS, *VACCINE_VALUES)


def status_vaccine_counts(cohort: DataFrame) -> DataFrame:
    """Cohort pairs per (status, vaccineStatus) combination present."""
    return cohort.groupBy("status", "vaccineStatus").agg(F.count(F.lit(1)).alias("pairs"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def keyed_hash_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct first name with its four attribute hashes."""
    return name_hashes(distinct_names(Tables(spark, tables_dir).baby_names))


def assign_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct first name with its seeded health status."""
    return with_status(distinct_names(Tables(spark, tables_dir).baby_names)).select("userName", "status")


def assign_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct first name with its seeded vaccine name."""
    return with_vaccine(distinct_names(Tables(spark, tables_dir).baby_names)).select("userName", "med")


def assign_dose_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct first name with its seeded dose count."""
    return with_dose_count(distinct_names(Tables(spark, tables_dir).baby_names)).select("userName", "medCount")


def assign_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct first name with its seeded age."""
    return with_age(distinct_names(Tables(spark, tables_dir).baby_names)).select("userName", "age")


def enrich_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table with gender, status, vaccine, dose count, label and age."""
    users = enriched_users(Tables(spark, tables_dir).baby_names, with_ages=True)
    return users.select("userName", "gender", "status", "med", "medCount", "vaccineStatus", "age")


def cross_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable location row paired with every distinct name, unsampled."""
    t = Tables(spark, tables_dir)
    return all_pairs(t.locations, t.baby_names)


def build_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed 20% sample of (location row, enriched user) pairs."""
    t = Tables(spark, tables_dir)
    return cohort_of(t.locations, t.baby_names)


def country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published report: per country, its continent and status and vaccination counts."""
    t = Tables(spark, tables_dir)
    return report_of(cohort_of(t.locations, t.baby_names))


def vaccine_pivot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the sampled cohort counted by vaccine name."""
    t = Tables(spark, tables_dir)
    return vaccine_report_of(cohort_of(t.locations, t.baby_names))


def dose_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the sampled cohort counted by dose count."""
    t = Tables(spark, tables_dir)
    return dose_report_of(cohort_of(t.locations, t.baby_names))


def status_vaccine_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort pairs by status and vaccination together, to check their independence."""
    t = Tables(spark, tables_dir)
    return status_vaccine_counts(cohort_of(t.locations, t.baby_names))


def attach_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows with their country's per-vaccine totals beside them.

    A cohort has at most one country per usable location row, so once the
    location list's size is checked the totals are known to be small enough
    to broadcast, without counting them (which would cost a cohort pass).
    """
    t = Tables(spark, tables_dir)
    bounded = fits_in_broadcast(usable_locations(t.locations))
    return with_group_counts(cohort_of(t.locations, t.baby_names), countries_bounded=bounded)


def panel_of(locations: DataFrame, names: DataFrame, size: int = PANEL_SIZE) -> DataFrame:
    """The ``size`` cohort members of each country with the smallest sampling hashes, with their ``place``.

    The hash depends on country and name alone, so the panel doesn't change with
    partitioning or repeated rows, and a smaller panel is the start of a larger
    one. Each country is listed once first, so no pair occurs twice. Every task
    keeps its own first members of a country, and only those are shuffled.
    """
    once = locations.where(F.col("continent").isNotNull()).groupBy("location").agg(F.min("continent").alias("continent"))
    cohort = cohort_of(once, names).withColumn("drawn", keyed_hash("sample", "country", "userName"))
    place = F.row_number().over(Window.partitionBy("country").orderBy("drawn", F.asc_nulls_first("userName")))
    chosen = cohort.withColumn("place", place).where(F.col("place") <= size)
    return chosen.select("country", "place", "userName", "gender", "status", "med", "medCount", "vaccineStatus")


def country_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable panel of equally many cohort members from every country."""
    t = Tables(spark, tables_dir)
    return panel_of(t.locations, t.baby_names)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of the report: names, users, locations, cohort, report.

    Three one-row aggregations, each turned into its stage rows with
    ``explode``, so that no aggregation (in particular the cohort) runs twice.
    """
    t = Tables(spark, tables_dir)

    def stages(df: DataFrame, named: dict) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(k).alias("stage"), v.cast("bigint").alias("rows")) for k, v in named.items()])
        return df.select(F.explode(rows).alias("s")).select("s.stage", "s.rows")

    names_stats = stages(
        t.baby_names,
        {"names_rows": F.count(F.lit(1)), "distinct_users": distinct_count("first_name")},
    )
    location_stats = stages(usable_locations(t.locations), {"location_rows": F.count(F.lit(1))})
    report = report_of(cohort_of(t.locations, t.baby_names))
    status_total = sum(F.coalesce(F.col(c), F.lit(0)) for c in REPORT_STATUS_COLUMNS)
    report_stats = stages(
        report,
        {"cohort_rows": F.coalesce(F.sum(status_total), F.lit(0)), "report_rows": F.count(F.lit(1))},
    )
    return names_stats.unionByName(location_stats).unionByName(report_stats)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the cohort jobs return
# ---------------------------------------------------------------------------

# h(salt, userName) as DuckDB SQL, for the statements below.
_H = "('0x' || substr(md5('42|{salt}|' || coalesce({key}, '<null>')), 1, 8))::BIGINT"

USERS_SQL = f"""
SELECT first_name AS userName, min(gender) AS gender,
  {_H.format(salt='status', key='first_name')} AS h_status,
  {_H.format(salt='med', key='first_name')} AS h_med,
  {_H.format(salt='medCount', key='first_name')} AS h_medCount,
  {_H.format(salt='age', key='first_name')} AS h_age
FROM baby_names GROUP BY first_name
"""

KEYED_HASH_SQL = f"SELECT userName, h_status, h_med, h_medCount, h_age FROM ({USERS_SQL})"

ASSIGN_STATUS_SQL = f"""
SELECT userName, ['Dead', 'Recovered', 'Affected'][h_status % 3 + 1] AS status FROM ({USERS_SQL})
"""

ASSIGN_VACCINE_SQL = f"""
SELECT userName, ['Covaxin', 'Covishield', 'Sputnik'][h_med % 3 + 1] AS med FROM ({USERS_SQL})
"""

ASSIGN_DOSE_COUNT_SQL = f"SELECT userName, CAST(h_medCount % 3 AS INTEGER) AS medCount FROM ({USERS_SQL})"

ASSIGN_AGE_SQL = f"SELECT userName, CAST(5 + h_age % 81 AS INTEGER) AS age FROM ({USERS_SQL})"

ENRICH_USERS_SQL = f"""
SELECT userName, gender,
  ['Dead', 'Recovered', 'Affected'][h_status % 3 + 1] AS status,
  ['Covaxin', 'Covishield', 'Sputnik'][h_med % 3 + 1] AS med,
  CAST(h_medCount % 3 AS INTEGER) AS medCount,
  CASE WHEN h_medCount % 3 > 0 THEN 'Vaccinated' ELSE 'Not Vaccinated' END AS vaccineStatus,
  CAST(5 + h_age % 81 AS INTEGER) AS age
FROM ({USERS_SQL})
"""

CROSS_JOIN_SQL = """
SELECT l.continent, l.location AS country, u.userName
FROM (SELECT continent, location FROM locations WHERE continent IS NOT NULL) l
CROSS JOIN (SELECT DISTINCT first_name AS userName FROM baby_names) u
"""

BUILD_COHORT_SQL = f"""
SELECT l.continent, l.location AS country, u.gender, u.userName, u.status, u.med, u.medCount, u.vaccineStatus
FROM (SELECT continent, location FROM locations WHERE continent IS NOT NULL) l
CROSS JOIN ({ENRICH_USERS_SQL}) u
WHERE ('0x' || substr(md5('42|sample|' || coalesce(l.location, '<null>') || '|'
       || coalesce(u.userName, '<null>')), 1, 8))::BIGINT < 858993459
"""

COUNTRY_PANEL_SQL = f"""
WITH c AS (
  SELECT DISTINCT country, userName, gender, status, med, medCount, vaccineStatus,
    ('0x' || substr(md5('42|sample|' || coalesce(country, '<null>') || '|' || coalesce(userName, '<null>')), 1, 8))::BIGINT AS h
  FROM ({BUILD_COHORT_SQL})
)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY h, userName NULLS FIRST) AS INTEGER) AS place,
  userName, gender, status, med, medCount, vaccineStatus
FROM c QUALIFY place <= 100
"""

COUNTRY_REPORT_SQL = f"""
SELECT min(continent) AS continent, country,
  nullif(count(*) FILTER (WHERE status = 'Affected'), 0) AS "Affected",
  nullif(count(*) FILTER (WHERE status = 'Dead'), 0) AS "Dead",
  nullif(count(*) FILTER (WHERE status = 'Recovered'), 0) AS "Recovered",
  nullif(count(*) FILTER (WHERE vaccineStatus = 'Not Vaccinated'), 0) AS "Not Vaccinated",
  nullif(count(*) FILTER (WHERE vaccineStatus = 'Vaccinated'), 0) AS "Vaccinated"
FROM ({BUILD_COHORT_SQL}) GROUP BY country
"""

VACCINE_PIVOT_REPORT_SQL = f"""
SELECT min(continent) AS continent, country,
  nullif(count(*) FILTER (WHERE med = 'Covaxin'), 0) AS "Covaxin",
  nullif(count(*) FILTER (WHERE med = 'Covishield'), 0) AS "Covishield",
  nullif(count(*) FILTER (WHERE med = 'Sputnik'), 0) AS "Sputnik"
FROM ({BUILD_COHORT_SQL}) GROUP BY country
"""

DOSE_COUNT_REPORT_SQL = f"""
SELECT min(continent) AS continent, country,
  nullif(count(*) FILTER (WHERE medCount = 0), 0) AS "0",
  nullif(count(*) FILTER (WHERE medCount = 1), 0) AS "1",
  nullif(count(*) FILTER (WHERE medCount = 2), 0) AS "2"
FROM ({BUILD_COHORT_SQL}) GROUP BY country
"""

STATUS_VACCINE_CROSSTAB_SQL = f"""
SELECT status, vaccineStatus, count(*) AS pairs FROM ({BUILD_COHORT_SQL}) GROUP BY status, vaccineStatus
"""

ATTACH_GROUP_COUNTS_SQL = f"""
WITH c AS ({BUILD_COHORT_SQL}),
t AS (
  SELECT country,
    nullif(count(*) FILTER (WHERE med = 'Covaxin'), 0) AS "Covaxin",
    nullif(count(*) FILTER (WHERE med = 'Covishield'), 0) AS "Covishield",
    nullif(count(*) FILTER (WHERE med = 'Sputnik'), 0) AS "Sputnik"
  FROM c GROUP BY country
)
SELECT c.*, t."Covaxin", t."Covishield", t."Sputnik"
FROM c LEFT JOIN t ON c.country IS NOT DISTINCT FROM t.country
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'names_rows' AS stage, count(*) AS rows FROM baby_names
UNION ALL SELECT 'distinct_users', count(*) FROM (SELECT DISTINCT first_name FROM baby_names)
UNION ALL SELECT 'location_rows', count(*) FROM locations WHERE continent IS NOT NULL
UNION ALL SELECT 'cohort_rows', count(*) FROM ({BUILD_COHORT_SQL})
UNION ALL SELECT 'report_rows', count(*) FROM (SELECT country FROM ({BUILD_COHORT_SQL}) GROUP BY country)
"""
