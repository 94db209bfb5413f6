"""Histories, failure streaks and repeatable reports on hand-written rows.

People, departments and workflows are invented for the tests.
"""

import datetime as dt

from sluice.operators.tables import fresh_database
from sluice.plans import history, operations, quality, reports
from tests.test_loads import EMPLOYEE_HEADER, landing

EMPLOYEES = "user_id long, full_name string, dept string, salary long, hired_on date, updated_at timestamp"
HABITS = ("student_id string, study_hours_per_day double, attendance_percentage double, sleep_hours double, screen_hours double, "
          "part_time_job string, exercise_days long, diet_quality string, exam_score double, submitted_at timestamp, notes string")


def day(n, hour=0):
    return dt.datetime(2025, 9, n, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_joins_equal_records_and_reopens_returning_ones(spark):
    salaries = [(1, 5), (1, 5), (2, 5), (4, 7), (4, 6), (4, 7), (9, 5), (10, None), (11, None)]
    people = [(1, "A", None, salary, None, day(n, 3)) for n, salary in salaries] + [(2, "B", "x", 1, None, day(1))]
    found = history.employee_history(spark.createDataFrame(people, EMPLOYEES)).select("user_id", "salary", "valid_from", "valid_to")
    assert rows(found) == rows(spark.createDataFrame([
        (1, 5, day(1, 3), day(4, 3)), (1, 7, day(4, 3), day(9, 3)), (1, 5, day(9, 3), day(10, 3)),
        (1, None, day(10, 3), None), (2, 1, day(1), None)], found.schema))


def test_refresh_changes_skip_invalid_versions(spark):
    name = "employees/employees_data"
    objects, lines = landing(spark, [(3, name, 1, day(2)), (2, name, 2, None), (7, name, 3, None), (8, "employees/other", 4, None)], {
        3: [EMPLOYEE_HEADER, "1,A,x,5,", "2,B,x,5,", "3,C,x,5,", "3,C,x,6,", ",N,x,5,"],
        2: [EMPLOYEE_HEADER, "1,A,x,five,"],
        7: [EMPLOYEE_HEADER, "1,A,x,5,", "3,C,x,5,", "4,D,,,"], 8: [EMPLOYEE_HEADER, "9,A,x,5,"]})
    assert rows(history.refresh_changes(objects, lines)) == [
        (7, 2, "removed", "x", 5, None, None), (7, 3, "changed", "x", 6, "x", 5), (7, 4, "added", None, None, None, None)]


def test_failure_streaks_end_with_a_success(spark):
    def run(n, *states, kind="scheduled", dag="d"):
        return [(n * 10 + i, dag, f"r{n}", f"t{min(i, 1)}", i, state, kind, day(n)) for i, state in enumerate(states)]

    tries = (run(1, "success", "failed") + run(2, "success", "failed", "success") + run(3, "failed") + run(4, "running")
             + run(5, "success", "failed", kind="manual") + run(6, "running", "failed") + run(7, "skipped") + run(8, "failed")
             + run(9, "failed", dag="e"))
    runs = spark.createDataFrame(tries, "task_run_id long, dag_id string, run_id string, task_id string, try_number long, "
                                        "state string, run_type string, logical_date timestamp")
    assert rows(operations.workflow_failure_streaks(runs)) == rows(spark.createDataFrame([
        ("d", "r1", day(1), day(1), 1, day(2)), ("d", "r3", day(3), day(6), 2, day(7)), ("d", "r8", day(8), day(8), 1, None),
        ("e", "r9", day(9), day(9), 1, None)], "a string, b string, c timestamp, d timestamp, e long, f timestamp"))


def test_cleaning_unifies_answers_and_is_stable(spark):
    habits = spark.createDataFrame([
        (" s1", 24.0, 100.5, 8.0, -0.5, " YES", 7, "GOOD ", 50.0, day(1), "n"), ("S1 ", 24.0, 101.0, 8.0, 25.0, "y", 7, "good", 50.0, day(1), "n"),
        ("  ", 24.5, None, 0.0, 0.0, "maybe", 8, "", 100.0, None, None)], HABITS)
    cleaned = quality.cleaned_habits(habits)
    assert rows(cleaned) == rows(spark.createDataFrame([
        ("S1", 24.0, None, 8.0, None, "Yes", 7, "Good", 50.0, day(1), "n"),
        (None, None, None, 0.0, 0.0, None, None, None, 100.0, None, None)], HABITS))
    assert rows(quality.cleaned_habits(cleaned)) == rows(cleaned)


def test_a_daily_rerun_replaces_only_its_days(spark):
    def answers(*times):
        return spark.createDataFrame([(f"S{i}", 1.0 * i, None, 8.0, None, None, None, None, None, t, None) for i, t in enumerate(times)], HABITS)

    table = f"{fresh_database(spark, 'daily')}.report"
    reports.refresh_daily_report(answers(day(1), day(2), day(3), None), table)
    late = answers(day(1, 5), day(2), day(2, 23))
    reports.refresh_daily_report(late, table, dt.date(2025, 9, 2), dt.date(2025, 9, 4))
    assert rows(spark.table(table).select("day", "answers", "avg_study_hours")) == [
        (dt.date(2025, 9, 1), 1, 0.0), (dt.date(2025, 9, 2), 2, 1.5)]


def test_salary_outliers_lie_beyond_the_bounds(spark):
    pay = [("a", 10), ("a", 20), ("a", 90), ("a", 91), ("a", 30), ("a", 30), ("a", 9), ("a", 9), (None, 100), (None, 1), (None, 2), ("a", None)]
    people = [(i, None, dept, salary, None, day(1)) for i, (dept, salary) in enumerate(pay)]
    spark.createDataFrame(people, EMPLOYEES).createOrReplaceTempView("outliers_test")
    found = reports.report_sql(spark, reports.SALARY_OUTLIERS_SQL, "outliers_test").select("dept", "salary", "dept_median")
    assert rows(found) == rows(spark.createDataFrame([("a", 90, 25.0), ("a", 91, 25.0), (None, 100, 2.0)], found.schema))


def test_salary_outliers_among_the_largest_salaries(spark):
    people = [(i, None, "a", salary, None, day(1)) for i, salary in enumerate([4 * 10 ** 18, 4 * 10 ** 18, 5, -2 ** 63])]
    spark.createDataFrame(people, EMPLOYEES).createOrReplaceTempView("large_salaries_test")
    found = reports.report_sql(spark, reports.SALARY_OUTLIERS_SQL, "large_salaries_test")
    assert sorted(r.user_id for r in found.collect()) == [2, 3]
