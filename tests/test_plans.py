"""Physical plan checks: work stays in the JVM, filters reach the scans, and
hot keys are reduced before shuffles rather than windowed."""

import re

import pytest

from reelhouse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["normalize_multivalue", "validation_suite", "unexpected_rows", "fact_movies", "dashboard_kpis", "coerce_numeric"],
)
def test_no_python_in_plans(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, (name, node)


def test_newest_day_filter_reaches_scan(spark, small):
    df = jobs.project_staging(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(batch_id", plan), plan


def test_latest_partition_is_pruned(spark, small):
    plan = _plan(jobs.latest_partition_scan(spark, small))
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and "(ingest_date#" in plan


def test_first_row_per_id_reduces_before_shuffle(spark, small):
    plan = _plan(jobs.dedup_keep_first(spark, small))
    assert "partial_min_by" in plan
    assert "Window" not in plan
