"""Physical plans have the shape the jobs are designed for."""

import pytest

from reelhouse import jobs
from reelhouse.__main__ import job_names

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

#: The CSV import starts from raw files instead of tables.
TABLE_JOBS = [name for name in job_names() if name != "import_csv_catalog"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_no_cartesian_products_or_row_udfs(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_needed_columns(spark, data_dir):
    spark.catalog.clearCache()
    df = jobs.trending(spark, f"{data_dir}/sf0.001")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(mode)
    schemas = [line.split("ReadSchema: ")[1] for line in explained.splitlines() if "ReadSchema: " in line]
    assert "struct<row_ord:bigint,movie_id:bigint>" in schemas
    assert not any("cast" in s or "crew" in s or "keywords" in s or "genres" in s for s in schemas)


def test_latest_responses_combine_map_side(spark, data_dir):
    plan = _plan(jobs.latest_details(spark, f"{data_dir}/sf0.001"))
    assert "partial_max_by" in plan


@pytest.mark.parametrize("name", ["genre_top_lists", "discover_candidates"])
def test_group_top_k_limits_before_shuffle(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
