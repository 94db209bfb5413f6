"""Physical plans: filters reach the scan, columns are pruned, partial
aggregation happens before the shuffle and no Python runs per row."""

import os

import pytest

from sluice.plans import landing, operations, quality, reports, requests
from tests.conftest import data_root
from tests.plan_text import plan_text

PLAN_JOBS = [
    reports.latest_habit_per_student, reports.current_employee_rows_job, reports.dept_salary_summary_job,
    reports.top_n_salary_with_ties, operations.latest_task_instance_state_job, operations.run_interval_row_counts_job,
    requests.weekend_parity_lists_job, requests.route_and_merge_requests, landing.object_chosen_per_run_job,
    quality.interval_slice_habits, quality.duplicate_habit_rows,
]


def _plan(df) -> str:
    return plan_text(df)


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_python_in_the_plan(spark, data, job):
    plan = _plan(job(spark, data))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_interval_filter_reaches_the_scan(spark, data):
    plan = _plan(quality.interval_slice_habits(spark, data))
    assert "PushedFilters: [IsNotNull(submitted_at), GreaterThanOrEqual(submitted_at" in plan


def test_averages_read_only_their_columns(spark, data):
    df = reports.student_averages(spark.read.parquet(f"{data}/student_habits.parquet"))
    schema = _plan(df).split("ReadSchema: ")[1].split("\n")[0]
    assert "notes" not in schema and "exam_score" not in schema


def test_newest_row_is_combined_before_the_shuffle(spark, data):
    plan = _plan(reports.latest_habit_per_student(spark, data))
    assert plan.count("partial_min_by") == 1 and "Exchange hashpartitioning(student_id" in plan


def test_weekend_parity_has_no_shuffle(spark, data):
    assert "Exchange" not in _plan(requests.weekend_parity_lists_job(spark, data))


def test_routing_reads_its_table_once(spark, data):
    assert _plan(requests.route_and_merge_requests(spark, data)).count("Location: ") == 1
