"""Check that each job with a reference SQL query returns the same columns and rows as that query."""

import pytest

from filmweld.jobs import JOBS
from tests.support import STATEMENTS, assert_matches_sql

parametrize_sql_jobs = pytest.mark.parametrize("name", STATEMENTS)


@parametrize_sql_jobs
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, STATEMENTS[name])


@parametrize_sql_jobs
def test_job_matches_sql_on_edge_cases_with_cluster_config(
    spark, awkward_dir, like_a_cluster, name
):
    result = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, STATEMENTS[name])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
