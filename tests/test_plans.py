"""Plan checks: filters reach the Parquet scan, and no plan calls Python per row."""

import pytest

from runledger import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_filters(spark, data_root):
    plan = plan_text(jobs.scan_runs(spark, f"{data_root}/sf0.01", "2025-03-03", "2025-06-29"))
    assert "PushedFilters" in plan and "start_time" in plan.split("PushedFilters")[1][:400]
    assert "project" in plan.split("PushedFilters")[1][:400]


def test_report_reads_only_needed_columns(spark, data_root):
    plan = plan_text(jobs.quality_distribution(spark, f"{data_root}/sf0.01"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "comment" not in read_schema and "quality" in read_schema


@pytest.mark.parametrize(
    "name",
    ["extract_evaluations", "daily_breakdown", "run_funnel", "verdict_transitions",
     "latest_experiment_per_family", "payload_shape_profile", "experiment_agreement"],
)
def test_no_python_in_plan(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_groups_before_shuffle(spark, data_root):
    plan = plan_text(jobs.cap_runs(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan
