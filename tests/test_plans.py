"""Physical plans: pruning, pushdown, top-k and broadcast choices that matter at scale."""

from __future__ import annotations

from cohortkit.plans import locations, names, reports


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_row_slice_is_a_top_k(spark, data_dir):
    plan = _final_plan(names.row_slice(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_continent_filter_reaches_the_scan(spark, data_dir):
    plan = _final_plan(locations.filter_not_null(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(continent)]" in plan


def test_report_rows_are_not_shuffled_for_the_location_join(spark, data_dir):
    plan = _final_plan(reports.left_outer_join(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_drop_checks_read_only_their_columns(spark, data_dir):
    plan = _final_plan(reports.report_consistency_check(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "report_drops" in line][0]
    assert "file_name" not in scan and "published_at" not in scan


def test_names_groupings_combine_before_the_shuffle(spark, data_dir):
    for job in (names.name_case_variants, names.gender_conflicts, names.row_counts, names.distinct_rows):
        plan = _final_plan(job(spark, f"{data_dir}/sf0.001"))
        # Every shuffle of names rows is fed by a partial aggregate.
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line:
                below = "\n".join(lines[i + 1 : i + 3])
                assert "Aggregate" in below, (job.__name__, line)


def test_upsert_is_one_aggregation_without_windows(spark, data_dir):
    from cohortkit.plans.reports import merge_drops, store_from_table

    t = f"{data_dir}/sf0.001"
    store = store_from_table(spark.read.parquet(f"{t}/country_store.parquet"))
    plan = _final_plan(merge_drops(store, spark.read.parquet(f"{t}/report_drops.parquet")))
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_marker_look_back_windows_are_split_by_segment(spark, data_dir):
    from cohortkit.plans.notices import match_markers

    plan = _final_plan(match_markers(spark.read.parquet(f"{data_dir}/sf0.001/inbound_files.parquet")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # The per-row look-back is partitioned by (run_date, segment); only the
    # small per-segment carry is partitioned by run_date alone.
    assert any("__segment" in w.split("], [")[1] for w in windows if "], [" in w)
