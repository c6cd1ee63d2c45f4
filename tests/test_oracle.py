"""Every job with DuckDB SQL beside its code returns what the SQL states, on clean and on odd tables.

The odd tables hold NULLs, repeated rows and repeated keys; sf0.001 is a
clean small scale.
"""

from __future__ import annotations

import pytest

from cohortkit.plans import cohort, locations, names, people
from oracle import assert_same_multiset

# Jobs whose results run to millions of rows are compared as counted multisets.
LARGE_JOBS = [
    (cohort.cross_join, cohort.CROSS_JOIN_SQL),
    (cohort.build_cohort, cohort.BUILD_COHORT_SQL),
    (cohort.attach_group_counts, cohort.ATTACH_GROUP_COUNTS_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", LARGE_JOBS, ids=[j.__name__ for j, _ in LARGE_JOBS])
def test_large_job_matches_sql(spark, data_dir, tables, job, sql, tmp_path):
    tables_dir = f"{data_dir}/{tables}"
    assert_same_multiset(job(spark, tables_dir), sql, tables_dir, str(tmp_path))


def test_large_comparison_catches_missing_and_repeated_rows(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{tables_dir}/locations.parquet")
    with pytest.raises(AssertionError):
        assert_same_multiset(rows.limit(rows.count() - 1), "SELECT * FROM locations", tables_dir, f"{tmp_path}/a")
    with pytest.raises(AssertionError):
        assert_same_multiset(rows.unionByName(rows.limit(1)), "SELECT * FROM locations", tables_dir, f"{tmp_path}/b")
    assert_same_multiset(rows, "SELECT * FROM locations", tables_dir, f"{tmp_path}/c")
