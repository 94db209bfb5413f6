"""Reports on the two base tables: student habits and employees.

The two daily reports are the per-student averages and the three
best-paid employees of every department; both are appended to report
tables that are never cleared. The rest are reports a data team runs on
the same tables (rankings, department statistics, current rows, study
bands and correlations).

Keys compare as exact text: case and spaces make different students or
departments, and NULL keys form one group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relational as R
from ..operators.tables import append_table, database_or_fresh, ensure_table, insert_select, replace_table, run_sql
from ..sources.dataset import read_table

AVERAGE_MEASURES = {
    "avg_study_hours_per_student": "study_hours_per_day",
    "avg_attendance_per_student": "attendance_percentage",
    "avg_sleep_hours_per_student": "sleep_hours",
}

HABIT_COLUMNS = ("study_hours_per_day", "attendance_percentage", "sleep_hours", "screen_hours", "exercise_days")

# Reports as statements that a user would submit to Spark SQL.
STUDENT_AVERAGES_SQL = """
SELECT student_id,
       AVG(study_hours_per_day)   AS avg_study_hours_per_student,
       AVG(attendance_percentage) AS avg_attendance_per_student,
       AVG(sleep_hours)           AS avg_sleep_hours_per_student
FROM IDENTIFIER(:source)
GROUP BY student_id
"""

HIRES_BY_YEAR_SQL = """
WITH yearly AS (
  SELECT year(hired_on) AS hire_year, count(*) AS hired, sum(salary) AS payroll, count(salary) AS salaried
  FROM IDENTIFIER(:source)
  WHERE hired_on IS NOT NULL
  GROUP BY year(hired_on)
)
SELECT * EXCEPT (payroll, salaried), payroll / nullif(salaried, 0) AS mean_salary FROM yearly
"""

# Employees paid more than three times their department's median salary, or less than a third of it.
# Salaries are counted before they are put in order, so a large department costs one row per distinct salary.
SALARY_OUTLIERS_SQL = """
WITH counted AS (
  SELECT dept, salary, count(*) AS people FROM IDENTIFIER(:source) WHERE salary IS NOT NULL GROUP BY dept, salary
), placed AS (
  SELECT dept, salary, sum(people) OVER (PARTITION BY dept ORDER BY salary) AS upto, sum(people) OVER (PARTITION BY dept) AS everyone
  FROM counted
), medians AS (
  SELECT dept AS of_dept, (CAST(min(salary) FILTER (WHERE 2 * upto >= everyone) AS DOUBLE)
                           + min(salary) FILTER (WHERE 2 * upto > everyone)) / 2 AS dept_median
  FROM placed GROUP BY dept
)
SELECT user_id, full_name, dept, salary, dept_median
FROM IDENTIFIER(:source) JOIN medians ON dept <=> of_dept
WHERE salary > 3 * dept_median OR 3 * CAST(salary AS DECIMAL(19, 0)) < dept_median
"""


# ------------------------------------------------------------- students

def student_averages(habits: DataFrame) -> DataFrame:
    """Per-student unrounded means of study hours, attendance and sleep."""
    return R.group_averages(habits, ["student_id"], AVERAGE_MEASURES)


def daily_averages(habits: DataFrame) -> DataFrame:
    """Answers, students and unrounded means of every UTC day with answers."""
    return habits.where(F.col("submitted_at").isNotNull()).groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("student_id").alias("students"),
        F.avg("study_hours_per_day").alias("avg_study_hours"), F.avg("attendance_percentage").alias("avg_attendance"),
        F.avg("sleep_hours").alias("avg_sleep_hours"))


def refresh_daily_report(habits: DataFrame, table: str, first_day: dt.date | None = None, end_day: dt.date | None = None) -> None:
    """Compute the days from ``first_day`` up to ``end_day`` (exclusive) anew and replace them in ``table``.

    Other days stay as they are, so a run can be repeated, also for answers
    that arrived late. Without bounds all days are replaced.
    """
    def covered(value: str) -> Column:
        start = F.lit(True) if first_day is None else F.col(value) >= F.lit(first_day)
        return start if end_day is None else start & (F.col(value) < F.lit(end_day))

    spark, report = habits.sparkSession, daily_averages(habits.where(covered("submitted_at")))
    ensure_table(spark, table, report.schema)
    replace_table(spark.table(table).where(~covered("day")).unionByName(report), table)


def latest_habit_rows(habits: DataFrame) -> DataFrame:
    """Most recent survey row of every non-NULL student_id.

    Latest submitted_at (NULL loses), then greatest exam_score, then
    greatest study hours (NULLs lowest); the whole row is returned.
    """
    order = F.struct(
        F.col("submitted_at").isNull().alias("a"), (-F.unix_micros("submitted_at")).alias("b"),
        F.col("exam_score").isNull().alias("c"), (-F.col("exam_score")).alias("d"),
        F.col("study_hours_per_day").isNull().alias("e"), (-F.col("study_hours_per_day")).alias("f"),
    )
    return R.newest_per_key(habits.where(F.col("student_id").isNotNull()), ["student_id"], order, habits.columns)


def habit_exam_correlations(habits: DataFrame) -> DataFrame:
    """Pearson correlation of each numeric habit with exam_score.

    One pass computes every habit's pair count and correlation (``corr``
    is algebraic). Zero variance gives NULL, as does fewer than 2 pairs.
    """
    aggs = []
    for h in HABIT_COLUMNS:
        x = F.col(h).cast("double")
        both = x.isNotNull() & F.col("exam_score").isNotNull()
        aggs.append(F.count(F.when(both, F.lit(1))).alias(f"{h}__n"))
        aggs.append(F.corr(F.when(both, x), F.when(both, F.col("exam_score"))).alias(f"{h}__r"))
        aggs.append(F.var_pop(F.when(both, x)).alias(f"{h}__vx"))
        aggs.append(F.var_pop(F.when(both, F.col("exam_score"))).alias(f"{h}__vy"))
    wide = habits.agg(*aggs)
    rows = [F.struct(F.lit(h).alias("habit"), F.col(f"{h}__n").cast("bigint").alias("pairs"),
                     F.when((F.col(f"{h}__n") >= 2) & (F.col(f"{h}__vx") > 0) & (F.col(f"{h}__vy") > 0),
                            F.col(f"{h}__r")).cast("double").alias("correlation"))
            for h in HABIT_COLUMNS]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def exam_score_by_study_band(habits: DataFrame) -> DataFrame:
    """Exam score statistics per whole hour of daily study (floored)."""
    rows = habits.where(F.col("study_hours_per_day").isNotNull() & F.col("exam_score").isNotNull())
    return (rows.groupBy(F.floor("study_hours_per_day").cast("bigint").alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("exam_score").alias("avg_exam"),
                 F.min("exam_score").alias("min_exam"), F.max("exam_score").alias("max_exam")))


def first_and_latest_survey(habits: DataFrame) -> DataFrame:
    """Change between each student's first and latest timed survey.

    Rows with a NULL student_id or submitted_at are left out; among rows
    at the same instant the greatest exam score (then study hours, NULLs
    lowest) stands for it. Both ends come from grouped ``min_by`` /
    ``max_by``, so a student with a huge share of the rows is combined
    map-side like any other.
    """
    timed = habits.where(F.col("student_id").isNotNull() & F.col("submitted_at").isNotNull())
    vals = F.struct("submitted_at", "study_hours_per_day", "exam_score")
    first_order = F.struct(F.unix_micros("submitted_at").alias("t"),
                           F.col("exam_score").isNull().alias("a"), (-F.col("exam_score")).alias("b"),
                           F.col("study_hours_per_day").isNull().alias("c"), (-F.col("study_hours_per_day")).alias("d"))
    last_order = F.struct(F.unix_micros("submitted_at").alias("t"),
                          F.col("exam_score").isNotNull().alias("a"), F.col("exam_score").alias("b"),
                          F.col("study_hours_per_day").isNotNull().alias("c"), F.col("study_hours_per_day").alias("d"))
    out = timed.groupBy("student_id").agg(F.count(F.lit(1)).alias("surveys"),
                                          F.min_by(vals, first_order).alias("f"), F.max_by(vals, last_order).alias("l"))
    return out.select(
        "student_id", "surveys", F.col("f.submitted_at").alias("first_at"), F.col("l.submitted_at").alias("latest_at"),
        (F.col("l.study_hours_per_day") - F.col("f.study_hours_per_day")).alias("study_hours_change"),
        (F.col("l.exam_score") - F.col("f.exam_score")).alias("exam_score_change"))


# ------------------------------------------------------------ employees

def top_salaries(employees: DataFrame, n: int = 3) -> DataFrame:
    """Up to n rows per dept by salary (NULLs last), ties by user_id."""
    order = [F.col("salary").desc_nulls_last(), F.col("user_id").asc_nulls_first()]
    return R.top_n_per_group(employees.select("user_id", "dept", "salary"), ["dept"], order, n)


def salary_ranks(employees: DataFrame) -> DataFrame:
    """Every employee row numbered within its dept, highest salary first."""
    order = [F.col("salary").desc_nulls_last(), F.col("user_id").asc_nulls_first()]
    return R.number_within_groups(employees.select("user_id", "dept", "salary"), ["dept"], order, "salary_rank")


def top_distinct_salaries(employees: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose salary is among the dept's n highest distinct salaries."""
    out = R.dense_top_n(employees.select("user_id", "dept", "salary"), ["dept"], "salary", n, "salary_rank")
    return out.select("user_id", "dept", "salary", "salary_rank")


def dept_salary_summary(employees: DataFrame) -> DataFrame:
    """Headcount and salary statistics per dept (exact continuous median)."""
    medians = R.group_medians(employees, ["dept"], "salary", "median_salary").withColumnRenamed("dept", "of_dept")
    summary = employees.groupBy("dept").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.countDistinct("user_id").alias("employees"),
        F.count("salary").alias("salaried"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    return summary.join(medians, F.col("dept").eqNullSafe(F.col("of_dept")), "left").drop("of_dept")


def current_salary_order() -> Column:
    """Smallest for the latest update, then the greatest salary, then the smallest dept; a NULL is the lowest value.

    Bits are inverted to turn the order of salaries: the least integer has no negative.
    """
    return F.struct((-F.unix_micros("updated_at")).alias("a"), F.col("salary").isNull().alias("b"), F.bitwise_not("salary").alias("c"),
                    F.col("dept").isNotNull().alias("d"), F.col("dept").alias("e"))


def current_row_order() -> Column:
    # latest updated_at; then greatest salary, smallest dept, smallest
    # full_name, latest hired_on -- a NULL is the lowest value each time.
    return F.struct(
        (-F.unix_micros("updated_at")).alias("a"),
        F.col("salary").isNull().alias("b"), F.bitwise_not("salary").alias("c"),
        F.col("dept").isNotNull().alias("d"), F.col("dept").alias("e"),
        F.col("full_name").isNotNull().alias("f"), F.col("full_name").alias("g"),
        F.col("hired_on").isNull().alias("h"), (-F.unix_date("hired_on")).alias("i"),
    )


def current_employee_rows(employees: DataFrame) -> DataFrame:
    """The row an upsert keyed by user_id would leave: the latest one."""
    cols = ["user_id", "full_name", "dept", "salary", "hired_on", "updated_at"]
    return R.newest_per_key(employees, ["user_id"], current_row_order(), cols)


def current_dept_payroll(employees: DataFrame) -> DataFrame:
    """Headcount and payroll per department over each user's current row."""
    current = current_employee_rows(employees)
    return current.groupBy("dept").agg(
        F.count(F.lit(1)).alias("headcount"), F.count("salary").alias("salaried"),
        F.sum("salary").alias("payroll"), F.avg("salary").cast("double").alias("avg_salary"))


def duplicate_employee_ids(employees: DataFrame) -> DataFrame:
    """user_ids held by two or more rows, with the current salary and dept.

    ``exact_copies`` holds when all of an id's rows are equal in every
    column: its number of distinct whole rows is 1.
    """
    cols = employees.columns
    per_row = employees.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy("user_id").agg(
        F.sum("_n").alias("row_count"),
        F.countDistinct("salary").alias("distinct_salaries"),
        (F.count(F.lit(1)) == 1).alias("exact_copies"),
        F.min_by(F.struct("salary", "dept"), current_salary_order()).alias("_cur"),
    )
    return (out.where(F.col("row_count") >= 2)
            .select("user_id", F.col("row_count").cast("bigint"), F.col("distinct_salaries").cast("bigint"),
                    "exact_copies", F.col("_cur.salary").alias("current_salary"), F.col("_cur.dept").alias("current_dept")))


def report_sql(spark: SparkSession, text: str, source: str) -> DataFrame:
    """Run one of the report statements over a catalog table, bound by name."""
    return run_sql(spark, text, {"source": source})


def insert_reports_sql(spark: SparkSession, students: str, employees: str, database: str) -> None:
    """The two daily reports, inserted by position; the averages in their SQL form.

    The report tables are created when missing; existing rows stay.
    """
    from .loads import REPORT_SCHEMAS
    for name, schema in REPORT_SCHEMAS.items():
        ensure_table(spark, f"{database}.{name}", schema)
    insert_select(report_sql(spark, STUDENT_AVERAGES_SQL, students), f"{database}.student_avg_metrics")
    insert_select(top_salaries(spark.table(employees)), f"{database}.top_3_salary")


# ------------------------------------------------ jobs over a data folder

def _report_db(spark: SparkSession, database: str | None) -> str:
    return database_or_fresh(spark, database, "reports")


def student_avg_metrics_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Append the per-student averages to ``<db>.student_avg_metrics``; return the report."""
    db = _report_db(spark, database)
    table = f"{db}.student_avg_metrics"
    append_table(student_averages(read_table(spark, data_dir, "student_habits")), table)
    return spark.table(table)


def top_3_salary_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Append the top-3 salary rows per dept to ``<db>.top_3_salary``; return the report."""
    db = _report_db(spark, database)
    table = f"{db}.top_3_salary"
    append_table(top_salaries(read_table(spark, data_dir, "employees")), table)
    return spark.table(table)


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_and_latest_survey(read_table(spark, data_dir, "student_habits"))


def _sql_report_job(spark: SparkSession, data_dir: str, table: str, text: str, report: str,
                    database: str | None) -> DataFrame:
    """Run a report statement over a temp view of the input and insert it by position."""
    from .loads import REPORT_SCHEMAS
    db = _report_db(spark, database)
    view = f"{table}_{db}"
    read_table(spark, data_dir, table).createOrReplaceTempView(view)
    ensure_table(spark, f"{db}.{report}", REPORT_SCHEMAS[report])
    insert_select(report_sql(spark, text, view), f"{db}.{report}")
    spark.catalog.dropTempView(view)
    return spark.table(f"{db}.{report}")


def student_avg_metrics_sql(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The averages report in its SQL form, inserted into ``<db>.student_avg_metrics``."""
    return _sql_report_job(spark, data_dir, "student_habits", STUDENT_AVERAGES_SQL, "student_avg_metrics", database)


def salary_outlier_report(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Append employees paid far outside their department's usual salary to ``<db>.salary_outliers``."""
    table, view = f"{_report_db(spark, database)}.salary_outliers", "salary_outliers_source"
    read_table(spark, data_dir, "employees").createOrReplaceTempView(view)
    found = report_sql(spark, SALARY_OUTLIERS_SQL, view)
    ensure_table(spark, table, found.schema)
    insert_select(found, table)
    return spark.table(table)


def daily_habit_report(spark: SparkSession, data_dir: str, database: str | None = None,
                       late_days: Sequence[dt.date] = (dt.date(2025, 10, 1),)) -> DataFrame:
    """Build ``<db>.daily_habits`` over all days, then once more for days with late answers."""
    habits, table = read_table(spark, data_dir, "student_habits"), f"{_report_db(spark, database)}.daily_habits"
    refresh_daily_report(habits, table)
    for day in late_days:
        refresh_daily_report(habits, table, day, day + dt.timedelta(days=1))
    return spark.table(table)


def hires_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """People hired and their mean salary, for each year of hire."""
    read_table(spark, data_dir, "employees").createOrReplaceTempView("hires_by_year_source")
    return report_sql(spark, HIRES_BY_YEAR_SQL, "hires_by_year_source")


def salary_rank_within_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_ranks(read_table(spark, data_dir, "employees"))


def top_n_salary_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_distinct_salaries(read_table(spark, data_dir, "employees"), 3)


def dept_salary_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_salary_summary(read_table(spark, data_dir, "employees"))


def duplicate_employee_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_employee_ids(read_table(spark, data_dir, "employees"))


def current_dept_payroll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_dept_payroll(read_table(spark, data_dir, "employees"))


def current_employee_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_employee_rows(read_table(spark, data_dir, "employees"))


def latest_habit_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_habit_rows(read_table(spark, data_dir, "student_habits"))


def habit_exam_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return habit_exam_correlations(read_table(spark, data_dir, "student_habits"))


def exam_score_by_study_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam_score_by_study_band(read_table(spark, data_dir, "student_habits"))


# ------------------------------------------- check SQL (DuckDB dialect)
# Independent statements of what each report returns, over views named
# like the input tables; tests compare the Spark results with them.

STUDENT_AVG_METRICS_CHECK_SQL = """
SELECT student_id,
       avg(study_hours_per_day) AS avg_study_hours_per_student,
       avg(attendance_percentage) AS avg_attendance_per_student,
       avg(sleep_hours) AS avg_sleep_hours_per_student
FROM student_habits GROUP BY student_id
"""

TOP_3_SALARY_CHECK_SQL = """
SELECT user_id, dept, salary FROM (
  SELECT user_id, dept, salary,
         row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, user_id ASC) AS rn
  FROM employees) WHERE rn <= 3
"""

SALARY_RANK_CHECK_SQL = """
SELECT user_id, dept, salary,
       CAST(row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, user_id ASC) AS INTEGER) AS salary_rank
FROM employees
"""

TOP_N_SALARY_WITH_TIES_CHECK_SQL = """
SELECT user_id, dept, salary, CAST(r AS INTEGER) AS salary_rank FROM (
  SELECT user_id, dept, salary, dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS r
  FROM employees) WHERE r <= 3
"""

DEPT_SALARY_SUMMARY_CHECK_SQL = """
SELECT dept, count(*) AS rows_total, count(DISTINCT user_id) AS employees, count(salary) AS salaried,
       avg(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary,
       CAST(median(salary) AS DOUBLE) AS median_salary
FROM employees GROUP BY dept
"""

DUPLICATE_EMPLOYEE_IDS_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM employees),
dc AS (SELECT user_id, count(*) AS n_distinct FROM d GROUP BY user_id),
g AS (SELECT user_id, count(*) AS row_count, count(DISTINCT salary) AS distinct_salaries
      FROM employees GROUP BY user_id),
cur AS (SELECT user_id, salary AS current_salary, dept AS current_dept FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id
                   ORDER BY updated_at DESC, salary DESC NULLS LAST, dept ASC NULLS FIRST) AS rn
          FROM employees) WHERE rn = 1)
SELECT g.user_id, g.row_count, g.distinct_salaries, dc.n_distinct = 1 AS exact_copies,
       cur.current_salary, cur.current_dept
FROM g JOIN dc USING (user_id) JOIN cur USING (user_id) WHERE g.row_count >= 2
"""

CURRENT_EMPLOYEE_ROWS_CHECK_SQL = """
SELECT user_id, full_name, dept, salary, hired_on, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, salary DESC NULLS LAST,
             dept ASC NULLS FIRST, full_name ASC NULLS FIRST, hired_on DESC NULLS LAST) AS rn
  FROM employees) WHERE rn = 1
"""

LATEST_HABIT_PER_STUDENT_CHECK_SQL = """
SELECT student_id, study_hours_per_day, attendance_percentage, sleep_hours, screen_hours, part_time_job,
       exercise_days, diet_quality, exam_score, submitted_at, notes FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC NULLS LAST,
             exam_score DESC NULLS LAST, study_hours_per_day DESC NULLS LAST) AS rn
  FROM student_habits WHERE student_id IS NOT NULL) WHERE rn = 1
"""

_CORR_PART = """
SELECT '{h}' AS habit,
       count(*) FILTER (WHERE {h} IS NOT NULL AND exam_score IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE {h} IS NOT NULL AND exam_score IS NOT NULL) >= 2
             AND var_pop({h}) FILTER (WHERE exam_score IS NOT NULL) > 0
             AND var_pop(exam_score) FILTER (WHERE {h} IS NOT NULL) > 0
            THEN corr(exam_score, {h}) END AS correlation
FROM student_habits"""

HABIT_EXAM_CORRELATIONS_CHECK_SQL = "\nUNION ALL\n".join(_CORR_PART.format(h=h) for h in HABIT_COLUMNS)

EXAM_SCORE_BY_STUDY_BAND_CHECK_SQL = """
SELECT CAST(floor(study_hours_per_day) AS BIGINT) AS band, count(*) AS rows, avg(exam_score) AS avg_exam,
       min(exam_score) AS min_exam, max(exam_score) AS max_exam
FROM student_habits WHERE study_hours_per_day IS NOT NULL AND exam_score IS NOT NULL
GROUP BY 1
"""

STUDENT_PROGRESS_CHECK_SQL = """
WITH t AS (SELECT * FROM student_habits WHERE student_id IS NOT NULL AND submitted_at IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at ASC,
        exam_score DESC NULLS LAST, study_hours_per_day DESC NULLS LAST) AS rn FROM t) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC,
        exam_score DESC NULLS LAST, study_hours_per_day DESC NULLS LAST) AS rn FROM t) WHERE rn = 1),
c AS (SELECT student_id, count(*) AS surveys FROM t GROUP BY student_id)
SELECT c.student_id, c.surveys, f.submitted_at AS first_at, l.submitted_at AS latest_at,
       l.study_hours_per_day - f.study_hours_per_day AS study_hours_change, l.exam_score - f.exam_score AS exam_score_change
FROM c JOIN f USING (student_id) JOIN l USING (student_id)
"""

HIRES_BY_YEAR_CHECK_SQL = """
SELECT CAST(year(hired_on) AS INTEGER) AS hire_year, count(*) AS hired, avg(salary) AS mean_salary
FROM employees WHERE hired_on IS NOT NULL GROUP BY 1
"""

CURRENT_DEPT_PAYROLL_CHECK_SQL = """
WITH c AS (""" + CURRENT_EMPLOYEE_ROWS_CHECK_SQL + """)
SELECT dept, count(*) AS headcount, count(salary) AS salaried, CAST(sum(salary) AS BIGINT) AS payroll,
       avg(salary) AS avg_salary
FROM c GROUP BY dept
"""

SALARY_OUTLIERS_CHECK_SQL = """
SELECT user_id, full_name, dept, salary, dept_median FROM (
  SELECT *, CAST(median(salary) OVER (PARTITION BY dept) AS DOUBLE) AS dept_median FROM employees)
WHERE salary > 3 * dept_median OR 3 * salary < dept_median
"""

DAILY_HABITS_CHECK_SQL = """
SELECT CAST(submitted_at AS DATE) AS day, count(*) AS answers, count(DISTINCT student_id) AS students,
       avg(study_hours_per_day) AS avg_study_hours, avg(attendance_percentage) AS avg_attendance,
       avg(sleep_hours) AS avg_sleep_hours
FROM student_habits WHERE submitted_at IS NOT NULL GROUP BY 1
"""
