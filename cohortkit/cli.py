"""Run one job over a folder of tables and save its result as a Parquet table.

Usage, on a cluster::

    spark-submit --conf spark.checkpoint.dir=/shared/checkpoints \\
        cohortkit/cli.py country_report /data/tables /data/out/country_report

The session comes from ``spark-submit`` (or, run directly, a local one), and
jobs that keep their own tables (stores, quarantines, stream checkpoints)
write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from cohortkit.plans import cohort, exports, history, locations, names, notices, people, reports, run, spellings


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The batch jobs by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    listing = {
        cohort: [
            "country_report", "keyed_hash_table", "assign_status", "assign_vaccine", "assign_dose_count",
            "assign_age", "enrich_users", "cross_join", "build_cohort", "status_vaccine_crosstab",
            "vaccine_pivot_report", "dose_count_report", "attach_group_counts", "stage_row_counts",
            "country_panel",
        ],
        names: [
            "project_columns", "row_counts", "dedup_by_key", "distinct_rows", "pivot_count", "bernoulli_sample",
            "row_slice", "approx_distinct_users", "name_case_variants", "gender_conflicts", "late_names_files",
            "gender_spellings", "names_clean", "name_rankings",
        ],
        spellings: ["misspelt_names", "rolling_distinct_names"],
        locations: [
            "rename_columns", "filter_not_null", "locations_clean", "country_dedup", "duplicate_locations",
            "right_outer_join", "store_coverage",
        ],
        people: ["drop_columns", "threshold_label"],
        reports: [
            "derive_column", "left_outer_join", "report_consistency_check", "drop_key_conflicts",
            "upsert_rejects", "replayed_drops", "keyed_upsert", "bucketed_upsert",
            "upsert_change_log", "store_history",
        ],
        history: ["country_trends", "store_repair", "values_on_arrival"],
        notices: [
            "inbound_manifest_dedup", "inputs_ready_gate", "marker_triggered_load", "monthly_marker_loads", "landing_audit",
        ],
        exports: ["csv_export", "report_reload"],
        run: ["orchestrated_run"],
    }
    for module, job_names in listing.items():
        for name in job_names:
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a cohortkit job and save its result as Parquet.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir", help="folder holding the input tables, one Parquet dataset per name")
    parser.add_argument("output", help="folder for the result; it must not exist yet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cohortkit-{args.job}").getOrCreate()
    jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
