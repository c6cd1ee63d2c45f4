"""Jobs over landing notices: manifest, input readiness and marker matching.

Notices are delivered at least once, so a notice may appear twice with the
same ``event_id``; each job below treats such copies as one notice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.ordered import last_before
from cohortkit.plans.reports import store_from_table, upsert_into_store
from cohortkit.session import new_work_dir
from cohortkit.sources.attempts import read_attempts, write_attempt
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import Tables

# Notice kinds, as written by the landing process.
NAMES_KIND = "names"
LOCATIONS_KIND = "locations"
REPORT_KIND = "report"
READY_KIND = "ready"


def manifest(notices: DataFrame) -> DataFrame:
    """Each notice once. Copies share their event_id and are identical in every column."""
    return notices.distinct()


def inbound_manifest_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing notices with repeated deliveries removed."""
    return manifest(Tables(spark, tables_dir).inbound_files)


def inputs_ready_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, when both a names file and a locations file had landed.

    ``ready_at`` is the later of the two earliest landings. File counts are
    distinct paths of each kind over all of the run date's notices, so a
    repeated notice does not count twice.
    """
    notices = Tables(spark, tables_dir).inbound_files.where(F.col("kind").isin(NAMES_KIND, LOCATIONS_KIND))
    is_names = F.col("kind") == NAMES_KIND
    is_locations = F.col("kind") == LOCATIONS_KIND
    per_date = notices.groupBy("run_date").agg(
        F.min(F.when(is_names, F.col("landed_at"))).alias("names_at"),
        F.min(F.when(is_locations, F.col("landed_at"))).alias("locations_at"),
        F.count_distinct(F.when(is_names, F.col("file_path"))).alias("names_files"),
        F.count_distinct(F.when(is_locations, F.col("file_path"))).alias("locations_files"),
    )
    ready = per_date.where(F.col("names_at").isNotNull() & F.col("locations_at").isNotNull())
    return ready.select(
        "run_date",
        F.greatest("names_at", "locations_at").alias("ready_at"),
        "names_files",
        "locations_files",
    )


def match_markers(notices: DataFrame, segment_unit: str = "hour") -> DataFrame:
    """Each ready marker with the report it announces.

    The report is the latest ``report`` notice of the same run date that
    landed no later than the marker (ties to the greater path). This is an
    as-of join done as an ordered pass: markers and reports of a run date
    are interleaved by time, reports before markers at equal times, and each
    marker takes the last report before it. No marker is paired with every
    report of its date, and the pass is split by ``segment_unit`` of the
    landing time so that a busy run date is spread over several tasks.
    """
    unique = manifest(notices)
    markers = unique.where(F.col("kind") == READY_KIND).select(
        "event_id", "run_date", "landed_at", F.lit(1).alias("is_marker"), F.lit(None).cast("string").alias("file_path")
    )
    reports = unique.where(F.col("kind") == REPORT_KIND).select(
        F.lit(None).cast("bigint").alias("event_id"), "run_date", "landed_at", F.lit(0).alias("is_marker"), "file_path"
    )
    report = F.when(F.col("is_marker") == 0, F.struct(F.col("file_path").alias("path"), F.col("landed_at").alias("at")))
    matched = last_before(
        markers.unionByName(reports),
        keys=["run_date"],
        order=["landed_at", "is_marker", "file_path"],
        segment=F.date_trunc(segment_unit, "landed_at"),
        value=report,
        out="report",
    )
    return matched.where(F.col("is_marker") == 1).select(
        "event_id",
        "run_date",
        F.col("landed_at").alias("marker_at"),
        F.col("report.path").alias("report_path"),
        F.col("report.at").alias("report_landed_at"),
    )


CONSUMED_SCHEMA = "event_id bigint, run_date string, marker_at timestamp_ntz"


def load_marked_reports(
    matches: DataFrame, drops: DataFrame, store: KeyedStore, consumed_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Load the reports that new markers announce, then record those markers as consumed.

    Markers consumed by earlier runs are skipped. A marker without a report,
    or whose report has no rows in ``drops`` yet, stays pending for a later
    run. The consumed list is written only after the store's new version is
    published, so a failure in between leaves the markers pending and a rerun
    loads the same reports again, which the upsert rule makes harmless.
    Returns the markers consumed by this run.
    """
    spark = drops.sparkSession
    arrived = drops.select(F.col("file_name").alias("report_path")).distinct()
    ready = matches.join(read_attempts(spark, consumed_dir, CONSUMED_SCHEMA), "event_id", "left_anti")
    run = uuid.uuid4().hex
    loading = write_attempt(ready.join(arrived, "report_path", "left_semi"), f"{consumed_dir}_loading", run)
    if not loading.isEmpty():
        announced = loading.select(F.col("report_path").alias("file_name")).distinct()
        upsert_into_store(store, drops.join(announced, "file_name", "left_semi"), rejects_dir, step=run)
        write_attempt(loading.select("event_id", "run_date", "marker_at"), consumed_dir, run)
    return loading


def marker_triggered_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Match markers to reports, load those reports into the store, consume the markers.

    Returns the marker-to-report matches. The store (seeded from the initial
    keyed table), its rejects and the consumed markers live under
    ``work_dir``, by default a new folder under the checkpoint folder. Another
    run there loads only what is new.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "marker_triggered_load")
    matches = write_attempt(match_markers(t.inbound_files), work, "matches")
    store = KeyedStore(spark, f"{work}/store")
    store.create(store_from_table(t.country_store))
    load_marked_reports(matches, t.report_drops, store, f"{work}/consumed", rejects_dir=f"{work}/rejects")
    return matches


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every names and report file with its notices, the rows that arrived and the markers that announced it.

    A file without rows is missing, one without notices came unannounced, and
    no marker told the loader about a report without markers. Every table is
    counted per file before the counts meet.
    """
    t = Tables(spark, tables_dir)
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def counted(df: DataFrame, kind: F.Column, path: str, notices: F.Column, rows: F.Column, markers: F.Column) -> DataFrame:
        return df.select(kind.alias("kind"), F.col(path).alias("file_path"), notices.alias("notices"), rows.alias("rows"), markers.alias("markers"))

    notices = t.inbound_files.where(F.col("kind").isin(NAMES_KIND, REPORT_KIND)).select("kind", "file_path", "event_id").distinct()
    announced = match_markers(t.inbound_files).where("report_path is not null")
    per_row = (
        counted(notices, F.col("kind"), "file_path", one, zero, zero)
        .unionByName(counted(t.baby_names, F.lit(NAMES_KIND), "source_file", zero, one, zero))
        .unionByName(counted(t.report_drops, F.lit(REPORT_KIND), "file_name", zero, one, zero))
        .unionByName(counted(announced, F.lit(REPORT_KIND), "report_path", zero, zero, one))
    )
    return per_row.groupBy("kind", "file_path").agg(*[F.sum(c).alias(c) for c in ("notices", "rows", "markers")])


def monthly_marker_loads(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """What a loader that runs at the end of each month consumed and loaded, month by month.

    A marker whose report lands after it waits for that report. Its month is
    the one in which both were there. The upsert keeps a maximum, so loading
    all months at once leaves the store that monthly runs would. The log of
    the months comes from when each report and each country was first loaded.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "monthly_marker_loads")
    files = t.report_drops.select(F.col("file_name").alias("file_path")).distinct()
    notices = manifest(t.inbound_files)
    known = notices.where(F.col("kind") == REPORT_KIND).join(files, "file_path", "left_semi").select(*notices.columns)
    matches = match_markers(known.unionByName(notices.where(F.col("kind") == READY_KIND)))
    # With no report before a marker, the next one after it is the first of its run date.
    earliest = known.groupBy("run_date").agg(F.min("landed_at").alias("landed_at"))
    first = known.join(earliest, ["run_date", "landed_at"]).groupBy("run_date").agg(
        F.max("file_path").alias("first_path"), F.max("landed_at").alias("first_at")
    )
    report_at = F.coalesce("report_landed_at", "first_at")
    matched = matches.join(first, "run_date", "left").select(
        "event_id",
        "run_date",
        "marker_at",
        F.coalesce("report_path", "first_path").alias("report_path"),
        F.when(report_at.isNotNull(), F.to_date(F.date_trunc("month", F.greatest("marker_at", report_at)))).alias("month"),
    )
    matched = write_attempt(matched, work, "matches")
    store = KeyedStore(spark, f"{work}/store")
    store.create(store_from_table(t.country_store))
    load_marked_reports(matched, t.report_drops, store, f"{work}/consumed", rejects_dir=f"{work}/rejects")

    consumed = matched.where("month is not null")
    markers = consumed.groupBy("month").agg(F.count(F.lit(1)).alias("markers"))
    loaded = consumed.groupBy(F.col("report_path").alias("file_name")).agg(F.min("month").alias("month"))
    reports = loaded.groupBy("month").agg(F.count(F.lit(1)).alias("reports"))
    countries = t.report_drops.where("country is not null").join(loaded, "file_name").groupBy("country").agg(F.min("month").alias("month"))
    added = countries.join(t.country_store, "country", "left_anti").groupBy("month").agg(F.count(F.lit(1)).alias("added"))
    keys = t.country_store.agg(F.count_distinct("country").alias("initial"))
    log = markers.join(reports, "month", "left").join(added, "month", "left").crossJoin(keys)
    total = F.sum(F.coalesce("added", F.lit(0))).over(Window.orderBy("month"))
    return log.select("month", "markers", F.coalesce("reports", F.lit(0)).alias("reports"), (F.col("initial") + total).alias("store_keys"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what these jobs return
# ---------------------------------------------------------------------------

INBOUND_MANIFEST_DEDUP_SQL = "SELECT DISTINCT * FROM inbound_files"

INPUTS_READY_GATE_SQL = """
SELECT run_date,
  greatest(min(landed_at) FILTER (WHERE kind = 'names'), min(landed_at) FILTER (WHERE kind = 'locations')) AS ready_at,
  count(DISTINCT file_path) FILTER (WHERE kind = 'names') AS names_files,
  count(DISTINCT file_path) FILTER (WHERE kind = 'locations') AS locations_files
FROM inbound_files WHERE kind IN ('names', 'locations')
GROUP BY run_date
HAVING count(*) FILTER (WHERE kind = 'names') > 0 AND count(*) FILTER (WHERE kind = 'locations') > 0
"""

MARKER_TRIGGERED_LOAD_SQL = """
WITH n AS (SELECT DISTINCT * FROM inbound_files),
m AS (SELECT event_id, run_date, landed_at AS marker_at FROM n WHERE kind = 'ready'),
r AS (SELECT file_path, run_date, landed_at FROM n WHERE kind = 'report'),
best AS (
  SELECT m.event_id, r.file_path, r.landed_at,
    row_number() OVER (PARTITION BY m.event_id ORDER BY r.landed_at DESC, r.file_path DESC) AS rn
  FROM m JOIN r ON r.run_date = m.run_date AND r.landed_at <= m.marker_at
)
SELECT m.event_id, m.run_date, m.marker_at, b.file_path AS report_path, b.landed_at AS report_landed_at
FROM m LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.event_id = m.event_id
"""

LANDING_AUDIT_SQL = f"""
SELECT kind, file_path, sum(notices)::BIGINT AS notices, sum(rows)::BIGINT AS rows, sum(markers)::BIGINT AS markers
FROM (
  SELECT kind, file_path, count(DISTINCT event_id) AS notices, 0 AS rows, 0 AS markers
  FROM inbound_files WHERE kind IN ('names', 'report') GROUP BY kind, file_path
  UNION ALL SELECT 'names', source_file, 0, count(*), 0 FROM baby_names GROUP BY source_file
  UNION ALL SELECT 'report', file_name, 0, count(*), 0 FROM report_drops GROUP BY file_name
  UNION ALL SELECT 'report', report_path, 0, 0, count(*) FROM ({MARKER_TRIGGERED_LOAD_SQL})
    WHERE report_path IS NOT NULL GROUP BY report_path
) GROUP BY kind, file_path
"""

MONTHLY_MARKER_LOADS_SQL = """
WITH n AS (SELECT DISTINCT * FROM inbound_files),
r AS (SELECT DISTINCT run_date, landed_at, file_path FROM n WHERE kind = 'report' AND file_path IN (SELECT file_name FROM report_drops)),
m AS (
  SELECT n.event_id, n.landed_at AS marker_at, r.landed_at, r.file_path, row_number() OVER (PARTITION BY n.event_id ORDER BY
    r.landed_at <= n.landed_at DESC, CASE WHEN r.landed_at <= n.landed_at THEN r.landed_at END DESC, r.landed_at, r.file_path DESC) AS rn
  FROM n JOIN r ON r.run_date = n.run_date WHERE n.kind = 'ready'
),
c AS (SELECT *, CAST(date_trunc('month', greatest(marker_at, landed_at)) AS DATE) AS month FROM m WHERE rn = 1),
f AS (SELECT file_path, min(month) AS month FROM c GROUP BY 1),
k AS (
  SELECT country, min(month) AS month FROM f JOIN report_drops d ON d.file_name = f.file_path
  WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_store) GROUP BY 1
)
SELECT month, count(*) AS markers, (SELECT count(*) FROM f WHERE f.month = c.month) AS reports,
  (SELECT count(DISTINCT country) FROM country_store) + (SELECT count(*) FROM k WHERE k.month <= c.month) AS store_keys
FROM c GROUP BY month
"""
