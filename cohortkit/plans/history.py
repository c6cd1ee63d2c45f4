"""Jobs over the states of the country-keyed store: trends, values at a report's arrival, and repair of its keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.intervals import join_valid
from cohortkit.plans.names import composed, fold_letters, without_outer_space
from cohortkit.plans.reports import (
    INTERNAL_STORE_COLUMNS,
    KEYED_UPSERT_SQL,
    STORE_COLUMNS,
    STORE_HISTORY_SQL,
    store_from_table,
    store_history,
    upsert_into_store,
)
from cohortkit.session import new_work_dir
from cohortkit.sources.attempts import write_batch
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import REPORT_COUNTS, Tables


def vaccinated_share() -> Column:
    """Vaccinated people among those counted, NULL counts read as 0; NULL if nobody is counted."""
    vaccinated, others = (F.coalesce(c, F.lit(0)) for c in ("vaccinated", "not_vaccinated"))
    return F.try_divide(vaccinated.cast("double"), (vaccinated + others).cast("double"))


def monthly_states(history: DataFrame) -> DataFrame:
    """Each country's state at the end of every month from its first to the newest month of ``history``.

    A state lasts until a month brings a higher version, so it is repeated for
    the months in between. Rows are few: one per country and month.
    """
    month = F.trunc("valid_from", "month").alias("month")
    state = F.max(F.struct("version", "continent", *REPORT_COUNTS)).alias("state")
    begun = history.groupBy("country", month).agg(state)
    order = Window.partitionBy("country").orderBy("month")
    newest = begun.select(F.max("month").alias("newest"))
    # An initial item may be dated after the drops that replaced it.
    lasting = begun.select("country", "month", F.max("state").over(order).alias("state"), F.lead("month").over(order).alias("next"))
    until = F.coalesce(F.add_months("next", -1), F.col("newest"))
    months = F.sequence("month", until, F.expr("INTERVAL 1 MONTH")).alias("months")
    values = [F.col(f"state.{c}").alias(c) for c in ("continent", *REPORT_COUNTS)]
    spans = lasting.join(F.broadcast(newest)).select("country", months, *values)
    return spans.select("country", F.explode("months").alias("month"), "continent", *REPORT_COUNTS)


def country_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and month, the stored counts at its end and the vaccinated share now and a year before.

    Months in which no country's stored values changed have no rows.
    """
    history = store_history(spark, tables_dir)
    changed = history.select(F.trunc("valid_from", "month").alias("month")).distinct()
    shares = monthly_states(history).withColumn("vaccinated_share", vaccinated_share())
    # The months of a country have no gaps here, so twelve rows back is a year.
    before = F.lag("vaccinated_share", 12).over(Window.partitionBy("country").orderBy("month"))
    return shares.withColumn("share_year_before", before).join(F.broadcast(changed), "month", "left_semi").select(
        "country", "month", "continent", *REPORT_COUNTS, "vaccinated_share", "share_year_before"
    )


def folded_key(country: str) -> Column:
    """What the spellings of one country have in common."""
    return fold_letters(composed(without_outer_space(F.col(country))))


def repaired_items(store: DataFrame) -> DataFrame:
    """One item per country of a store in its internal form, with ``folded`` and the number of ``spellings``.

    Keys that differ only in outer white space, Unicode form or letter case are
    one country. The newest item's values stay, ties going to the greatest key,
    and its key without outer white space and in composed form.
    """
    values = [c for c in store.columns if c not in ("country", "updated_at")]
    newest = F.max(F.struct("updated_at", "country", *values)).alias("w")
    found = store.groupBy(folded_key("country").alias("folded")).agg(newest, F.count(F.lit(1)).alias("spellings"))
    return found.select(
        composed(without_outer_space(F.col("w.country"))).alias("country"),
        *[F.col(f"w.{c}").alias(c) for c in store.columns if c != "country"],
        "folded",
        "spellings",
    )


def store_repair(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load all drops into the keyed store, then bring the spellings of each country under one key.

    Under ``work_dir``, ``store`` holds the repaired items as its newest version
    and ``replaced_keys`` every key that changed, as country and new_key.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "store_repair")
    store = KeyedStore(spark, f"{work}/store")
    store.create(store_from_table(t.country_store))
    loaded = store.read(upsert_into_store(store, t.report_drops, rejects_dir=f"{work}/rejects"))
    repaired = write_batch(repaired_items(loaded), f"{work}/repaired")
    keys = loaded.select("country", folded_key("country").alias("folded"))
    keys = keys.join(repaired.select("folded", F.col("country").alias("new_key")), "folded").drop("folded")
    write_batch(keys.where("country != new_key"), f"{work}/replaced_keys")
    store.commit(repaired.select(*INTERNAL_STORE_COLUMNS))
    return repaired.select(*STORE_COLUMNS, "spellings")


def values_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row with the version of its country that was valid when the report arrived.

    A report that arrives days late may be ``superseded``: a report published
    after it had already brought other values. Rows without a country, and
    countries of which nothing was known yet, have no version.
    """
    drops = Tables(spark, tables_dir).report_drops.select("drop_id", "country", "published_at", "received_at")
    versions = store_history(spark, tables_dir).select("country", "version", "vaccinated", "valid_from", "valid_to")
    met = join_valid(drops, "received_at", versions, ["country"])
    return met.select(
        *drops.columns,
        F.col("version_then.version").alias("version"),
        F.col("version_then.vaccinated").alias("vaccinated_then"),
        F.col("version_then.valid_from").alias("valid_from"),
        F.coalesce(F.col("version_then.valid_from") > F.col("published_at"), F.lit(False)).alias("superseded"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what these jobs return
# ---------------------------------------------------------------------------

COUNTRY_TRENDS_SQL = f"""
WITH h AS ({STORE_HISTORY_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', valid_from) AS DATE) AS month FROM h),
s AS (
  SELECT m.month, h.*, CAST(coalesce(vaccinated, 0) AS DOUBLE) / nullif(coalesce(vaccinated, 0) + coalesce(not_vaccinated, 0), 0) AS share
  FROM m JOIN h ON h.valid_from < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, h.country ORDER BY h.version DESC) = 1
),
y AS (
  SELECT m.month, h.country, CAST(coalesce(vaccinated, 0) AS DOUBLE) / nullif(coalesce(vaccinated, 0) + coalesce(not_vaccinated, 0), 0) AS share
  FROM m JOIN h ON h.valid_from < m.month - INTERVAL 11 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, h.country ORDER BY h.version DESC) = 1
)
SELECT s.country, s.month, s.continent, s.affected, s.dead, s.recovered, s.not_vaccinated, s.vaccinated,
  s.share AS vaccinated_share, y.share AS share_year_before
FROM s LEFT JOIN y ON y.month = s.month AND y.country = s.country
"""

STORE_REPAIR_SQL = rf"""
WITH s AS (
  SELECT *, nfc_normalize(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS plain FROM ({KEYED_UPSERT_SQL})
)
SELECT plain AS country, continent, affected, dead, recovered, not_vaccinated, vaccinated, updated_at,
  count(*) OVER (PARTITION BY lower(plain)) AS spellings
FROM s QUALIFY row_number() OVER (PARTITION BY lower(plain) ORDER BY updated_at DESC, country DESC) = 1
"""

VALUES_ON_ARRIVAL_SQL = f"""
WITH h AS ({STORE_HISTORY_SQL})
SELECT d.drop_id, d.country, d.published_at, d.received_at, h.version, h.vaccinated AS vaccinated_then, h.valid_from,
  coalesce(h.valid_from > d.published_at, false) AS superseded
FROM report_drops d LEFT JOIN h
  ON h.country = d.country AND h.valid_from <= d.received_at AND (h.valid_to IS NULL OR d.received_at < h.valid_to)
"""
