"""Every report and job compared with its check SQL (DuckDB) on the
smallest scale and on the odd tables (NULLs, repeated rows and keys)."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from sluice.operators.tables import fresh_database
from sluice.plans import history, intake, landing, loads, operations, quality, reports, requests



def unless_refused(job, table, runs=1):
    """Run a load that may be refused; the result is its target table."""
    def run(spark, data):
        database = fresh_database(spark, "loads")
        for _ in range(runs):
            try:
                job(spark, data, database)
            except loads.LoadFailed:
                pass
        return spark.table(f"{database}.{table}")
    return run


CASES = [
    ("student_avg_metrics", reports.student_avg_metrics_job, reports.STUDENT_AVG_METRICS_CHECK_SQL),
    ("top_3_salary", reports.top_3_salary_job, reports.TOP_3_SALARY_CHECK_SQL),
    ("salary_rank_within_dept", reports.salary_rank_within_dept, reports.SALARY_RANK_CHECK_SQL),
    ("top_n_salary_with_ties", reports.top_n_salary_with_ties, reports.TOP_N_SALARY_WITH_TIES_CHECK_SQL),
    ("dept_salary_summary", reports.dept_salary_summary_job, reports.DEPT_SALARY_SUMMARY_CHECK_SQL),
    ("duplicate_employee_ids", reports.duplicate_employee_ids_job, reports.DUPLICATE_EMPLOYEE_IDS_CHECK_SQL),
    ("current_employee_rows", reports.current_employee_rows_job, reports.CURRENT_EMPLOYEE_ROWS_CHECK_SQL),
    ("habit_exam_correlations", reports.habit_exam_correlations_job, reports.HABIT_EXAM_CORRELATIONS_CHECK_SQL),
    ("exam_score_by_study_band", reports.exam_score_by_study_band_job, reports.EXAM_SCORE_BY_STUDY_BAND_CHECK_SQL),
    ("task_run_durations", operations.task_run_durations_job, operations.TASK_RUN_DURATIONS_CHECK_SQL),
    ("task_failure_rate_daily", operations.task_failure_rate_daily_job, operations.TASK_FAILURE_RATE_DAILY_CHECK_SQL),
    ("latest_task_instance_state", operations.latest_task_instance_state_job,
     operations.LATEST_TASK_INSTANCE_STATE_CHECK_SQL),
    ("retried_task_instances", operations.retried_task_instances_job, operations.RETRIED_TASK_INSTANCES_CHECK_SQL),
    ("missing_daily_runs", operations.missing_daily_runs_job, operations.MISSING_DAILY_RUNS_CHECK_SQL),
    ("weekend_runs_by_dag", operations.weekend_runs_by_dag_job, operations.WEEKEND_RUNS_BY_DAG_CHECK_SQL),
    ("weekend_gate_audit", operations.weekend_gate_audit_job, operations.WEEKEND_GATE_AUDIT_CHECK_SQL),
    ("task_context_rows", operations.task_context_rows_job, operations.TASK_CONTEXT_ROWS_CHECK_SQL),
    ("stamp_run_columns", operations.stamp_run_columns_job, operations.STAMP_RUN_COLUMNS_CHECK_SQL),
    ("run_interval_row_counts", operations.run_interval_row_counts_job, operations.RUN_INTERVAL_ROW_COUNTS_CHECK_SQL),
    ("max_number", requests.max_number, requests.MAX_NUMBER_CHECK_SQL),
    ("overall_max_number", requests.overall_max_number, requests.OVERALL_MAX_NUMBER_CHECK_SQL),
    ("parity_filter_numbers", requests.parity_filter_numbers, requests.PARITY_FILTER_NUMBERS_CHECK_SQL),
    ("draw_int_per_request", requests.draw_int_per_request, requests.DRAW_INT_PER_REQUEST_CHECK_SQL),
    ("draw_parity_distribution", requests.draw_parity_distribution, requests.DRAW_PARITY_DISTRIBUTION_CHECK_SQL),
    ("weekend_parity_lists", requests.weekend_parity_lists_job, requests.WEEKEND_PARITY_LISTS_CHECK_SQL),
    ("even_odd_lists", requests.even_odd_lists_job, requests.EVEN_ODD_LISTS_CHECK_SQL),
    ("route_and_merge_requests", requests.route_and_merge_requests, requests.ROUTE_AND_MERGE_REQUESTS_CHECK_SQL),
    ("user_step_with_args", requests.user_step_with_args, requests.USER_STEP_WITH_ARGS_CHECK_SQL),
    ("list_objects_under_prefix", landing.list_objects_under_prefix, landing.LIST_OBJECTS_UNDER_PREFIX_CHECK_SQL),
    ("prefix_storage_summary", landing.prefix_storage_summary_job, landing.PREFIX_STORAGE_SUMMARY_CHECK_SQL),
    ("object_version_history", landing.object_version_history_job, landing.OBJECT_VERSION_HISTORY_CHECK_SQL),
    ("latest_live_object_per_prefix", landing.latest_live_object_per_prefix_job,
     landing.LATEST_LIVE_OBJECT_PER_PREFIX_CHECK_SQL),
    ("daily_object_arrivals", landing.daily_object_arrivals_job, landing.DAILY_OBJECT_ARRIVALS_CHECK_SQL),
    ("object_chosen_per_run", landing.object_chosen_per_run_job, landing.OBJECT_CHOSEN_PER_RUN_CHECK_SQL),
    ("repeated_load_audit", landing.repeated_load_audit_job, landing.REPEATED_LOAD_AUDIT_CHECK_SQL),
    ("skipped_objects_audit", landing.skipped_objects_audit_job, landing.SKIPPED_OBJECTS_AUDIT_CHECK_SQL),
    ("parse_student_lines", loads.parse_student_lines, loads.PARSE_STUDENT_LINES_CHECK_SQL),
    ("infer_object_schemas", loads.infer_object_schemas, loads.INFER_OBJECT_SCHEMAS_CHECK_SQL),
    ("quarantine_bad_lines", loads.quarantine_bad_lines, loads.QUARANTINE_BAD_LINES_CHECK_SQL),
    ("csv_header_drift", loads.csv_header_drift, loads.CSV_HEADER_DRIFT_CHECK_SQL),
    ("load_latest_students", unless_refused(loads.load_latest_students, "student_habits"), loads.LOAD_LATEST_STUDENTS_CHECK_SQL),
    ("refresh_student_habits", unless_refused(loads.refresh_student_habits, "student_habits_performance"), loads.REFRESH_STUDENT_HABITS_CHECK_SQL),
    ("refresh_employees", unless_refused(loads.refresh_employees, "employees"), loads.REFRESH_EMPLOYEES_CHECK_SQL),
    ("refresh_reports", unless_refused(loads.refresh_reports_job, "top_3_salary", runs=2), loads.REFRESH_REPORTS_CHECK_SQL),
    ("load_all_students_once", loads.load_all_students_once, loads.LOAD_ALL_STUDENTS_ONCE_CHECK_SQL),
    ("replay_daily_latest_loads", loads.replay_daily_latest_loads, loads.REPLAY_DAILY_LATEST_LOADS_CHECK_SQL),
    ("upsert_employee_exports", loads.upsert_employee_exports, loads.UPSERT_EMPLOYEE_EXPORTS_CHECK_SQL),
    ("student_habits_validation", quality.student_habits_validation, quality.STUDENT_HABITS_VALIDATION_CHECK_SQL),
    ("student_habits_null_profile", quality.student_habits_null_profile,
     quality.STUDENT_HABITS_NULL_PROFILE_CHECK_SQL),
    ("duplicate_habit_rows", quality.duplicate_habit_rows, quality.DUPLICATE_HABIT_ROWS_CHECK_SQL),
    ("interval_slice_habits", quality.interval_slice_habits, quality.INTERVAL_SLICE_HABITS_CHECK_SQL),
    ("load_freshness_per_run", landing.load_freshness_per_run, landing.LOAD_FRESHNESS_PER_RUN_CHECK_SQL),
    ("run_wall_times", operations.run_wall_times_job, operations.RUN_WALL_TIMES_CHECK_SQL),
    ("scheduler_lag_by_dag", operations.scheduler_lag_by_dag_job, operations.SCHEDULER_LAG_BY_DAG_CHECK_SQL),
    ("student_progress", reports.student_progress, reports.STUDENT_PROGRESS_CHECK_SQL),
    ("student_avg_metrics_sql", reports.student_avg_metrics_sql, reports.STUDENT_AVG_METRICS_CHECK_SQL),
    ("hires_by_year", reports.hires_by_year, reports.HIRES_BY_YEAR_CHECK_SQL),
    ("host_failure_rates", operations.host_failure_rates_job, operations.HOST_FAILURE_RATES_CHECK_SQL),
    ("current_dept_payroll", reports.current_dept_payroll_job, reports.CURRENT_DEPT_PAYROLL_CHECK_SQL),
    ("retry_recovery_by_operator", operations.retry_recovery_by_operator_job,
     operations.RETRY_RECOVERY_BY_OPERATOR_CHECK_SQL),
    ("employee_history", history.employee_history_job, history.EMPLOYEE_HISTORY_CHECK_SQL),
    ("employee_refresh_changes", history.employee_refresh_changes, history.EMPLOYEE_REFRESH_CHANGES_CHECK_SQL),
    ("workflow_failure_streaks", operations.workflow_failure_streaks_job, operations.WORKFLOW_FAILURE_STREAKS_CHECK_SQL),
    ("clean_student_habits", quality.clean_student_habits, quality.CLEAN_STUDENT_HABITS_CHECK_SQL),
    ("daily_habit_report", reports.daily_habit_report, reports.DAILY_HABITS_CHECK_SQL),
    ("intake_landing_store", intake.intake_landing_store, intake.INTAKE_CHECK_SQL),
    ("load_students_growing_table", intake.load_students_growing_table, intake.GROWING_TABLE_CHECK_SQL),
    ("salary_outlier_report", reports.salary_outlier_report, reports.SALARY_OUTLIERS_CHECK_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, scale, name, job, sql):
    data = os.path.join(data_root(), scale)
    assert_same(job(spark, data), data, sql)


def test_latest_habit_per_student_picks_a_latest_row(spark):
    """Remaining ties may return any tied row, so compare the deciding columns."""
    data = os.path.join(data_root(), "odd")
    got = reports.latest_habit_per_student(spark, data).select(
        "student_id", "submitted_at", "exam_score", "study_hours_per_day")
    sql = """SELECT student_id, submitted_at, exam_score, study_hours_per_day FROM (
      SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC NULLS LAST,
               exam_score DESC NULLS LAST, study_hours_per_day DESC NULLS LAST) AS rn
      FROM student_habits WHERE student_id IS NOT NULL) WHERE rn = 1"""
    assert_same(got, data, sql)


def test_stream_check_sql_is_the_batch_result(spark):
    data = os.path.join(data_root(), "sf0.001")
    assert_same(reports.student_avg_metrics_job(spark, data), data, reports.STUDENT_AVG_METRICS_CHECK_SQL)
