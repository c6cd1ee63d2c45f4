"""Jobs over published country reports: checks before loading, and the keyed upsert.

A report drop is one published report file as the loader received it. Drops
can arrive late, twice, with a country listed twice, or with cells missing.
The store they load into holds one item per exact ``country`` string.

Upsert rule: for each country, the candidate rows are the stored item and
every drop row naming that country. A drop row beats the stored item; among
drop rows the greatest (published_at, drop_id) wins, then the greatest
counts in report order with NULL lowest. The rule is a maximum, so it is
associative, commutative and idempotent: applying drops in any batches, in
any order, or twice, yields the same store. It runs as one ``groupBy`` with a
``max(struct(...))`` aggregate, which Spark combines partially on every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.ordered import last_before
from cohortkit.session import broadcast_if_small, new_work_dir
from cohortkit.sources.attempts import write_attempt, write_batch
from cohortkit.sources.bucketed_store import BucketedStore
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import REPORT_COUNTS, Tables

STORE_COLUMNS = ["country", "continent", *REPORT_COUNTS, "updated_at"]
# Hidden columns the store keeps so that a later batch can be ranked against
# what is stored: 1 for an item loaded from a drop, 0 for the initial table,
# and the drop that wrote the item.
_RANK = "_source_rank"
_DROP = "_drop_id"
INTERNAL_STORE_COLUMNS = [*STORE_COLUMNS, _RANK, _DROP]


def _order_struct(rank: Column, published: Column, drop: Column) -> Column:
    return F.struct(
        rank.alias("rank"),
        published.alias("published_at"),
        drop.alias("drop_id"),
        *[F.col(c).alias(c) for c in REPORT_COUNTS],
        F.col("continent").alias("continent"),
    )


def split_rejects(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rows without a country key)."""
    return drops.where(F.col("country").isNotNull()), drops.where(F.col("country").isNull())


def store_from_table(country_store: DataFrame) -> DataFrame:
    """The initial keyed table in store form: ``loaded_at`` becomes ``updated_at``."""
    return country_store.select(
        "country",
        "continent",
        *REPORT_COUNTS,
        F.col("loaded_at").alias("updated_at"),
        F.lit(0).alias(_RANK),
        F.lit(None).cast("bigint").alias(_DROP),
    )


def merge_drops(store: DataFrame, drops: DataFrame) -> DataFrame:
    """New store contents after applying ``drops`` (rows with a country) to ``store``."""
    stored = store.select(
        "country",
        _order_struct(F.col(_RANK), F.col("updated_at"), F.col(_DROP)).alias("w"),
    )
    incoming = drops.where(F.col("country").isNotNull()).select(
        "country",
        _order_struct(F.lit(1), F.col("published_at"), F.col("drop_id")).alias("w"),
    )
    best = stored.unionByName(incoming).groupBy("country").agg(F.max("w").alias("w"))
    return best.select(
        "country",
        F.col("w.continent").alias("continent"),
        *[F.col(f"w.{c}").alias(c) for c in REPORT_COUNTS],
        F.col("w.published_at").alias("updated_at"),
        F.col("w.rank").alias(_RANK),
        F.col("w.drop_id").alias(_DROP),
    )


def public_view(store: DataFrame) -> DataFrame:
    return store.select(*STORE_COLUMNS)


def upsert_into_store(store: KeyedStore, drops: DataFrame, rejects_dir: str | None = None, step: str | None = None) -> int:
    """Apply ``drops`` to the newest version of ``store`` and publish the result.

    Rows without a country go to ``rejects_dir`` (when given) and change
    nothing. Loading the same drops again gives the same table, and readers of
    the rejects see every load's, each once. ``step`` names the load; by
    default its rejects do. Returns the new version number.
    """
    if store.latest_version() is None:
        raise ValueError(f"store {store.root} has no version to upsert into")
    loadable, rejected = split_rejects(drops)
    if rejects_dir is not None:
        write_attempt(rejected, rejects_dir, step) if step else write_batch(rejected, rejects_dir)
    return store.update(lambda current: merge_drops(current, loadable))


def keyed_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load every report drop into the country-keyed store and return the new version.

    Under ``work_dir`` (by default a new folder under the checkpoint folder)
    the store's first version is the initial table, the second the table
    after the load; rejects go to ``rejects``. Another run there loads the
    drops again, which changes nothing.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "keyed_upsert")
    store = KeyedStore(spark, f"{work}/store")
    store.create(store_from_table(t.country_store))
    version = upsert_into_store(store, t.report_drops, rejects_dir=f"{work}/rejects")
    return public_view(store.read(version))


def bucketed_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the drops of one year after the other into a store kept in buckets, and return its newest version.

    The result is that of :func:`keyed_upsert`, but a load rewrites only the
    buckets of the countries that it names. Rejects go to ``rejects`` under ``work_dir``.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "bucketed_upsert")
    store = BucketedStore(spark, f"{work}/store", "country")
    if store.latest_version() is None:
        store.upsert(store_from_table(t.country_store), lambda current, initial: initial if current is None else current)
    loadable, rejected = split_rejects(t.report_drops)
    write_batch(rejected, f"{work}/rejects")
    year = F.year("published_at")
    for row in loadable.select(year.alias("year")).distinct().orderBy("year").collect():
        store.upsert(loadable.where(year == row["year"]), merge_drops)
    return public_view(store.read())


def store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every country in the keyed store, with when it began and ended.

    The first state is the initial item; then comes the winning row of each
    publication time. A state with the same values as the one before prolongs
    it. The window holds one row per country and publication time, after a
    partial aggregation.
    """
    t = Tables(spark, tables_dir)
    values = ["continent", *REPORT_COUNTS]
    winner = F.max(F.struct("drop_id", *REPORT_COUNTS, "continent")).alias("w")
    loaded = t.report_drops.where("country is not null").groupBy("country", F.col("published_at").alias("valid_from")).agg(winner)
    states = loaded.select("country", F.lit(1).alias("from_drop"), "valid_from", *[F.col(f"w.{c}").alias(c) for c in values])
    initial = t.country_store.select("country", F.lit(0).alias("from_drop"), F.col("loaded_at").alias("valid_from"), *values)
    order = Window.partitionBy("country").orderBy("from_drop", "valid_from")
    state = F.struct(*values)
    before = F.lag(state).over(order)
    changed = initial.unionByName(states).withColumn("begins", F.row_number().over(order) == 1).withColumn("before", before)
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"before.{c}"))
    return changed.where(F.col("begins") | ~same).select(
        "country",
        F.row_number().over(order).alias("version"),
        *values,
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )


def drop_winners(drops: DataFrame) -> DataFrame:
    """One row per (drop_id, country) with a country: the row that drop loads for it."""
    w = F.max(
        F.struct(
            F.col("published_at").alias("published_at"),
            *[F.col(c).alias(c) for c in REPORT_COUNTS],
            F.col("continent").alias("continent"),
        )
    ).alias("w")
    best = drops.where(F.col("country").isNotNull()).groupBy("drop_id", "country").agg(w)
    return best.select(
        "drop_id",
        "country",
        F.col("w.published_at").alias("published_at"),
        F.col("w.continent").alias("continent"),
        *[F.col(f"w.{c}").alias(c) for c in REPORT_COUNTS],
    )


def _same_values(prefix_a: str, prefix_b: str) -> Column:
    cols = ["continent", *REPORT_COUNTS]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def change_log(
    country_store: DataFrame, drops: DataFrame, segment_unit: str = "day", winners: DataFrame | None = None
) -> DataFrame:
    """Per drop, the store keys it inserted, changed and left as they were.

    Drops apply in ascending (published_at, drop_id). The value a drop meets
    for a key is what the previous drop naming that key wrote, or the
    initial table's item if none did. The look-back runs per (country,
    ``segment_unit`` of published_at) with a carry between segments, so a
    country named by every drop does not put all its drops in one task.
    ``winners`` may pass :func:`drop_winners` already written as a table, so
    that the look-back's two passes read it instead of computing it twice.
    """
    winners = drop_winners(drops) if winners is None else winners
    value_cols = ["continent", *REPORT_COUNTS]
    own = F.struct(F.lit(True).alias("seen"), *[F.col(c).alias(c) for c in value_cols])
    with_prev = last_before(
        winners,
        keys=["country"],
        order=["published_at", "drop_id"],
        segment=F.date_trunc(segment_unit, "published_at"),
        value=own,
        out="prev",
    ).select(
        *winners.columns,
        F.col("prev.seen").isNotNull().alias("has_prev"),
        *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in value_cols],
    )
    initial = country_store.select("country", *[F.col(c).alias(f"init_{c}") for c in value_cols]).withColumn(
        "in_store", F.lit(True)
    )
    initial, _ = broadcast_if_small(initial)
    met = with_prev.join(initial, "country", "left")
    first_time = ~F.col("has_prev")
    kind = (
        F.when(first_time & F.col("in_store").isNull(), F.lit("inserted"))
        .when(first_time & _same_values("", "init_"), F.lit("unchanged"))
        .when(first_time, F.lit("updated"))
        .when(_same_values("", "prev_"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    counted = met.groupBy("drop_id").agg(
        *[F.count(F.when(kind == k, F.lit(1))).alias(k) for k in ("inserted", "updated", "unchanged")]
    )
    all_drops = drops.groupBy("drop_id").agg(F.min("published_at").alias("published_at"))
    return all_drops.join(counted, "drop_id", "left").select(
        "drop_id",
        "published_at",
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("inserted", "updated", "unchanged")],
    )


def upsert_change_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load every drop into the store and write the per-drop change log beside it.

    Under ``work_dir`` (by default a new folder under the checkpoint folder):
    ``store`` holds the initial table and the loaded table as two versions,
    ``change_log`` the log, ``rejects`` the rows without a country, and
    ``step=winners`` each drop's row per country, written once and read by
    both passes of the log. Another run there writes the same log again.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "upsert_change_log")
    store = KeyedStore(spark, f"{work}/store")
    store.create(store_from_table(t.country_store))
    initial = store.read(store.versions()[0])
    upsert_into_store(store, t.report_drops, rejects_dir=f"{work}/rejects")
    winners = write_attempt(drop_winners(t.report_drops), work, "winners")
    log = change_log(
        public_view(initial).withColumnRenamed("updated_at", "loaded_at"), t.report_drops, winners=winners
    )
    return write_batch(log, f"{work}/change_log")


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with ``cases`` = affected + dead + recovered (NULL if any is NULL)."""
    drops = Tables(spark, tables_dir).report_drops
    return drops.withColumn("cases", F.col("affected") + F.col("dead") + F.col("recovered"))


def left_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row with the iso code and population of each location row naming its country."""
    t = Tables(spark, tables_dir)
    locs, _ = broadcast_if_small(t.locations.select("location", "iso_code", "population"))
    drops = t.report_drops
    joined = drops.join(locs, drops["country"] == locs["location"], "left")
    return joined.select("drop_id", "country", "vaccinated", "iso_code", "population")


def report_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose status total differs from their vaccination total."""
    drops = Tables(spark, tables_dir).report_drops

    def total(cols: list[str]) -> Column:
        return sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0)).cast("bigint")

    checked = drops.select(
        "drop_id",
        "country",
        total(["affected", "dead", "recovered"]).alias("status_total"),
        total(["not_vaccinated", "vaccinated"]).alias("vaccine_total"),
    )
    return checked.where(F.col("status_total") != F.col("vaccine_total"))


def drop_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(drop, country) pairs for which a drop holds two or more different rows."""
    drops = Tables(spark, tables_dir).report_drops.where(F.col("country").isNotNull())
    versions = drops.distinct().groupBy("drop_id", "country").agg(F.count(F.lit(1)).alias("versions"))
    return versions.where(F.col("versions") >= 2)


def upsert_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows without a country key, which the store cannot take."""
    return split_rejects(Tables(spark, tables_dir).report_drops)[1]


def replayed_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops holding a row that occurs more than once, with row and distinct-row counts."""
    drops = Tables(spark, tables_dir).report_drops
    copies = drops.groupBy(*drops.columns).agg(F.count(F.lit(1)).alias("n"))
    per_drop = copies.groupBy("drop_id").agg(
        F.min("file_name").alias("file_name"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("n").alias("most"),
    )
    return per_drop.where(F.col("most") > 1).drop("most")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what these jobs return
# ---------------------------------------------------------------------------

_WINNER_ORDER = (
    "affected DESC NULLS LAST, dead DESC NULLS LAST, recovered DESC NULLS LAST, "
    "not_vaccinated DESC NULLS LAST, vaccinated DESC NULLS LAST, continent DESC NULLS LAST"
)

KEYED_UPSERT_SQL = f"""
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country
      ORDER BY published_at DESC, drop_id DESC, {_WINNER_ORDER}) AS rn
    FROM report_drops WHERE country IS NOT NULL
  ) WHERE rn = 1
)
SELECT country, continent, affected, dead, recovered, not_vaccinated, vaccinated, published_at AS updated_at FROM w
UNION ALL
SELECT country, continent, affected, dead, recovered, not_vaccinated, vaccinated, loaded_at AS updated_at
FROM country_store s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.country = s.country)
"""

UPSERT_CHANGE_LOG_SQL = f"""
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY drop_id, country ORDER BY published_at DESC, {_WINNER_ORDER}) AS rn
    FROM report_drops WHERE country IS NOT NULL
  ) WHERE rn = 1
), p AS (
  SELECT w.*,
    lag(drop_id) OVER k AS prev_drop,
    lag(continent) OVER k AS p_continent, lag(affected) OVER k AS p_affected, lag(dead) OVER k AS p_dead,
    lag(recovered) OVER k AS p_recovered, lag(not_vaccinated) OVER k AS p_not_vaccinated,
    lag(vaccinated) OVER k AS p_vaccinated
  FROM w WINDOW k AS (PARTITION BY country ORDER BY published_at, drop_id)
), c AS (
  SELECT p.drop_id,
    CASE
      WHEN p.prev_drop IS NULL AND s.country IS NULL THEN 'inserted'
      WHEN p.prev_drop IS NULL AND p.continent IS NOT DISTINCT FROM s.continent
        AND p.affected IS NOT DISTINCT FROM s.affected AND p.dead IS NOT DISTINCT FROM s.dead
        AND p.recovered IS NOT DISTINCT FROM s.recovered
        AND p.not_vaccinated IS NOT DISTINCT FROM s.not_vaccinated
        AND p.vaccinated IS NOT DISTINCT FROM s.vaccinated THEN 'unchanged'
      WHEN p.prev_drop IS NULL THEN 'updated'
      WHEN p.continent IS NOT DISTINCT FROM p.p_continent
        AND p.affected IS NOT DISTINCT FROM p.p_affected AND p.dead IS NOT DISTINCT FROM p.p_dead
        AND p.recovered IS NOT DISTINCT FROM p.p_recovered
        AND p.not_vaccinated IS NOT DISTINCT FROM p.p_not_vaccinated
        AND p.vaccinated IS NOT DISTINCT FROM p.p_vaccinated THEN 'unchanged'
      ELSE 'updated'
    END AS kind
  FROM p LEFT JOIN country_store s ON p.country = s.country
)
SELECT d.drop_id, d.published_at,
  count(c.kind) FILTER (WHERE c.kind = 'inserted') AS inserted,
  count(c.kind) FILTER (WHERE c.kind = 'updated') AS updated,
  count(c.kind) FILTER (WHERE c.kind = 'unchanged') AS unchanged
FROM (SELECT drop_id, min(published_at) AS published_at FROM report_drops GROUP BY drop_id) d
LEFT JOIN c ON c.drop_id = d.drop_id
GROUP BY d.drop_id, d.published_at
"""

DERIVE_COLUMN_SQL = "SELECT *, affected + dead + recovered AS cases FROM report_drops"

LEFT_OUTER_JOIN_SQL = """
SELECT d.drop_id, d.country, d.vaccinated, l.iso_code, l.population
FROM report_drops d LEFT JOIN locations l ON d.country = l.location
"""

REPORT_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT drop_id, country,
    CAST(coalesce(affected, 0) + coalesce(dead, 0) + coalesce(recovered, 0) AS BIGINT) AS status_total,
    CAST(coalesce(not_vaccinated, 0) + coalesce(vaccinated, 0) AS BIGINT) AS vaccine_total
  FROM report_drops
) WHERE status_total <> vaccine_total
"""

DROP_KEY_CONFLICTS_SQL = """
SELECT drop_id, country, count(*) AS versions
FROM (SELECT DISTINCT * FROM report_drops WHERE country IS NOT NULL)
GROUP BY drop_id, country HAVING count(*) >= 2
"""

UPSERT_REJECTS_SQL = "SELECT * FROM report_drops WHERE country IS NULL"

REPLAYED_DROPS_SQL = """
SELECT drop_id, min(file_name) AS file_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (
  SELECT drop_id, file_name, count(*) AS n FROM report_drops
  GROUP BY drop_id, published_at, received_at, file_name, continent, country,
           affected, dead, recovered, not_vaccinated, vaccinated
) GROUP BY drop_id HAVING max(n) > 1
"""

STORE_HISTORY_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY country, published_at ORDER BY drop_id DESC, affected DESC NULLS LAST,
    dead DESC NULLS LAST, recovered DESC NULLS LAST, not_vaccinated DESC NULLS LAST, vaccinated DESC NULLS LAST,
    continent DESC NULLS LAST) AS rn
  FROM report_drops WHERE country IS NOT NULL
),
s AS (
  SELECT country, 0 AS k, loaded_at AS valid_from, [continent, affected::VARCHAR, dead::VARCHAR, recovered::VARCHAR,
    not_vaccinated::VARCHAR, vaccinated::VARCHAR] AS v, continent, affected, dead, recovered, not_vaccinated, vaccinated
  FROM country_store
  UNION ALL
  SELECT country, 1, published_at, [continent, affected::VARCHAR, dead::VARCHAR, recovered::VARCHAR,
    not_vaccinated::VARCHAR, vaccinated::VARCHAR], continent, affected, dead, recovered, not_vaccinated, vaccinated
  FROM d WHERE rn = 1
),
c AS (SELECT *, lag(v) OVER w AS before, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY country ORDER BY k, valid_from))
SELECT country, CAST(row_number() OVER w AS INTEGER) AS version, continent, affected, dead, recovered, not_vaccinated,
  vaccinated, valid_from, lead(valid_from) OVER w AS valid_to
FROM c WHERE n = 1 OR v IS DISTINCT FROM before
WINDOW w AS (PARTITION BY country ORDER BY k, valid_from)
"""
