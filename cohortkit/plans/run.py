"""The scheduled end-to-end run of the report job.

Steps, each waiting for the one before:

1. Gate: find the newest run date for which both a names file and a
   locations file have landed, and when that happened.
2. Provision: create the outbound folder and the keyed store (seeded from
   the initial keyed table) if they do not exist yet.
3. Report: build the cohort from the names that had landed by then and the
   locations list, and count it per country.
4. Publish: write the report as one named CSV file, then a marker naming it.
   The marker is written last, so its presence implies a complete report.
5. Load: read the published file back with its declared schema, upsert it
   into the keyed store as one drop, then record the marker as consumed.

The function returns the keyed store after the load. A one-row summary of
the run (its report and cohort row counts) goes to ``runs``. All folders live under ``work_dir``, by default a
new folder under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.keyed_hash import keyed_hash
from cohortkit.plans.cohort import cohort_of, report_of
from cohortkit.plans.exports import reload_report
from cohortkit.plans.notices import LOCATIONS_KIND, NAMES_KIND, inputs_ready_gate
from cohortkit.plans.reports import public_view, store_from_table, upsert_into_store
from cohortkit.session import new_work_dir
from cohortkit.sources import files
from cohortkit.sources.attempts import finished_steps, once, write_attempt
from cohortkit.sources.csv import export_csv_single_file, read_csv_declared
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import LOCATIONS_SCHEMA, NAMES_SCHEMA, REPORT_COUNTS, Tables

REPORT_FILE = "country_report_{run_date}.csv"


def report_as_drop(report: DataFrame, run_date: str, published_at: str) -> DataFrame:
    """A published report in the shape of a report drop, with a drop id derived from its run date."""
    names = ["Affected", "Dead", "Recovered", "Not Vaccinated", "Vaccinated"]
    return report.select(
        keyed_hash("drop", F.lit(run_date)).alias("drop_id"),
        F.lit(published_at).cast("timestamp_ntz").alias("published_at"),
        F.lit(published_at).cast("timestamp_ntz").alias("received_at"),
        F.lit(REPORT_FILE.format(run_date=run_date)).alias("file_name"),
        "continent",
        "country",
        *[F.col(f"`{n}`").alias(c) for n, c in zip(names, REPORT_COUNTS)],
    )


def publish_and_load(
    spark: SparkSession,
    locations: DataFrame,
    names: DataFrame,
    store: KeyedStore,
    work_dir: str,
    run_date: str,
    published_at: str,
) -> None:
    """Build the report, publish it as CSV with a marker, and load it into ``store``.

    Each finished step leaves a record under ``work_dir``. Run again for the
    same date, after a failure or as a whole, this goes on where it stopped
    and repeats nothing that is done.
    """
    # Written once as a table, so that publishing and counting don't build the cohort again.
    report = once(spark, f"{work_dir}/reports", run_date, lambda: report_of(cohort_of(locations, names)))
    statuses = sum(F.coalesce(F.sum(c), F.lit(0)) for c in ("Affected", "Dead", "Recovered"))
    summary = report.agg(F.count(F.lit(1)).alias("report_rows"), statuses.alias("cohort_rows"))
    described = summary.select(F.lit(run_date).alias("run_date"), F.lit(published_at).alias("ready_at"), "report_rows", "cohort_rows")
    once(spark, f"{work_dir}/runs", run_date, lambda: described)

    report_path = f"{work_dir}/outbound/{REPORT_FILE.format(run_date=run_date)}"
    if not files.exists(spark, report_path):
        export_csv_single_file(report, f"{work_dir}/outbound", REPORT_FILE.format(run_date=run_date))
    marker = spark.createDataFrame([(run_date, report_path)], "run_date string, report_path string")
    once(spark, f"{work_dir}/markers", run_date, lambda: marker)

    if not finished_steps(spark, f"{work_dir}/consumed", run_date):
        drop = report_as_drop(reload_report(spark, report_path), run_date, published_at)
        upsert_into_store(store, drop, f"{work_dir}/rejects", step=run_date)
        write_attempt(marker, f"{work_dir}/consumed", run_date)


def orchestrated_run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the gated report job once and return the keyed store it loaded."""
    t = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "orchestrated_run")
    store = KeyedStore(spark, f"{work}/store")
    store.create(store_from_table(t.country_store))

    # The gate yields one small row per run date; only the newest is needed.
    newest = inputs_ready_gate(spark, tables_dir).agg(F.max("run_date").alias("run_date")).first()
    if newest is None or newest["run_date"] is None:
        return public_view(store.read())
    run_date = newest["run_date"]
    # All files of the run date count, also a second names file that landed after the first.
    # The time travels as text so that it is not shifted by any time zone.
    inputs = t.inbound_files.where((F.col("run_date") == run_date) & F.col("kind").isin(NAMES_KIND, LOCATIONS_KIND))
    landed = inputs.agg(F.date_format(F.max("landed_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")).first()["at"]
    names = t.baby_names.where(F.col("landed_at") <= F.lit(landed).cast("timestamp_ntz"))
    publish_and_load(spark, t.locations, names, store, work, run_date, landed)
    return public_view(store.read())


def report_from_csv(
    spark: SparkSession,
    locations_csv: str,
    names_csv: str,
    country_store: DataFrame,
    work_dir: str,
    run_date: str,
    published_at: str,
) -> DataFrame:
    """Run the report job from headed CSV inputs and return the keyed store it loaded.

    Both files must have the declared columns in their order. An empty field
    reads as NULL. ``country_store`` seeds the store if ``work_dir`` has none.
    """
    store = KeyedStore(spark, f"{work_dir}/store")
    store.create(store_from_table(country_store))
    locations = read_csv_declared(spark, locations_csv, LOCATIONS_SCHEMA, multi_line=True)
    names = read_csv_declared(spark, names_csv, NAMES_SCHEMA)
    publish_and_load(spark, locations, names, store, work_dir, run_date, published_at)
    return public_view(store.read())
