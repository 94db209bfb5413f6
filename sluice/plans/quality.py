"""Data-quality jobs on the student table.

Range validation splits rows into a clean table and a quarantine table
that carries the names of the failed checks; the null profile and the
duplicate report describe the table; the interval slice keeps the rows
of one run's data interval (a filter that reaches the Parquet scan).
Cleaning unifies ids and categories and drops impossible measures instead of
whole rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import duplicate_rows
from ..operators.routing import route, slice_interval
from ..operators.tables import database_or_fresh, replace_table, write_branches
from ..sources.dataset import read_table


def _outside(c: str, lo: float, hi: float) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


# Range checks in the order they are reported: (name, column, low, high).
# Bounds are inclusive and a NULL measure passes.
RANGE_CHECKS = (
    ("study_hours_range", "study_hours_per_day", 0, 24),
    ("attendance_range", "attendance_percentage", 0, 100),
    ("sleep_hours_range", "sleep_hours", 0, 24),
    ("screen_hours_range", "screen_hours", 0, 24),
    ("exercise_days_range", "exercise_days", 0, 7),
    ("exam_score_range", "exam_score", 0, 100),
)


def student_checks() -> list[tuple[str, Column]]:
    """The missing-id check followed by the range checks, as Columns."""
    checks = [("student_id_missing", F.col("student_id").isNull() | (F.trim(F.col("student_id")) == ""))]
    return checks + [(name, _outside(c, lo, hi)) for name, c, lo, hi in RANGE_CHECKS]


def with_failed_checks(habits: DataFrame, checks: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``failed_checks``: names of the failed checks, in check order."""
    checks = checks if checks is not None else student_checks()
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return habits.withColumn("failed_checks", F.filter(names, lambda x: x.isNotNull()))


def validate(spark: SparkSession, habits: DataFrame, clean: str, quarantine: str) -> None:
    """Write passing rows to ``clean`` and failing rows (with reasons) to ``quarantine``, in one pass."""
    checked = with_failed_checks(habits)
    judged = route(checked, [("clean", F.size("failed_checks") == 0)], "quarantine")
    write_branches(judged, {"clean": (clean, habits.schema), "quarantine": (quarantine, checked.schema)})


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, NULL count and NULL share of every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_total")] + \
           [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_total").alias("total_rows"),
                     F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("null_share", (F.col("null_count") / F.col("total_rows")).cast("double"))


def cleaned_habits(habits: DataFrame) -> DataFrame:
    """Student rows with unified ids and categories, each distinct row once.

    Ids are trimmed and upper-cased, categories get one spelling, and measures
    outside their range become NULL. Cleaning the result again changes nothing.
    """
    def category(c: str, spellings: dict[str, str]) -> Column:
        given, out = F.lower(F.trim(c)), F.lit(None).cast("string")
        for text, spelling in spellings.items():
            out = F.when(given == text, spelling).otherwise(out)
        return out

    measures = {c: F.when(F.col(c).between(low, high), F.col(c)) for _, c, low, high in RANGE_CHECKS}
    return habits.withColumns({
        "student_id": F.nullif(F.upper(F.trim("student_id")), F.lit("")),
        "part_time_job": category("part_time_job", {"yes": "Yes", "y": "Yes", "no": "No", "n": "No"}),
        "diet_quality": category("diet_quality", {"poor": "Poor", "fair": "Fair", "good": "Good"}), **measures}).distinct()


# ------------------------------------------------ jobs over a data folder

def clean_student_habits(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Replace ``<db>.clean_student_habits`` with the cleaned rows; return that table."""
    table = f"{database_or_fresh(spark, database, 'quality')}.clean_student_habits"
    replace_table(cleaned_habits(read_table(spark, data_dir, "student_habits")), table)
    return spark.table(table)


def student_habits_validation(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = database_or_fresh(spark, database, "quality")
    validate(spark, read_table(spark, data_dir, "student_habits"), f"{db}.student_habits_clean",
             f"{db}.student_habits_quarantine")
    return spark.table(f"{db}.student_habits_quarantine")


def student_habits_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(read_table(spark, data_dir, "student_habits"))


def duplicate_habit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(read_table(spark, data_dir, "student_habits"), "copies")


INTERVAL_START = dt.datetime(2025, 9, 20, tzinfo=dt.timezone.utc)
INTERVAL_END = dt.datetime(2025, 9, 21, tzinfo=dt.timezone.utc)


def interval_slice_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows surveyed within one run's data interval ``[start, end)``."""
    habits = read_table(spark, data_dir, "student_habits")
    return slice_interval(habits, "submitted_at", F.lit(INTERVAL_START).cast("timestamp"),
                          F.lit(INTERVAL_END).cast("timestamp"))


# ------------------------------------------- check SQL (DuckDB dialect)

STUDENT_HABITS_VALIDATION_CHECK_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN student_id IS NULL OR trim(student_id) = '' THEN 'student_id_missing' END,
      CASE WHEN study_hours_per_day < 0 OR study_hours_per_day > 24 THEN 'study_hours_range' END,
      CASE WHEN attendance_percentage < 0 OR attendance_percentage > 100 THEN 'attendance_range' END,
      CASE WHEN sleep_hours < 0 OR sleep_hours > 24 THEN 'sleep_hours_range' END,
      CASE WHEN screen_hours < 0 OR screen_hours > 24 THEN 'screen_hours_range' END,
      CASE WHEN exercise_days < 0 OR exercise_days > 7 THEN 'exercise_days_range' END,
      CASE WHEN exam_score < 0 OR exam_score > 100 THEN 'exam_score_range' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM student_habits) WHERE len(failed_checks) > 0
"""

_COLS = ("student_id", "study_hours_per_day", "attendance_percentage", "sleep_hours", "screen_hours",
         "part_time_job", "exercise_days", "diet_quality", "exam_score", "submitted_at", "notes")

STUDENT_HABITS_NULL_PROFILE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM student_habits" for c in _COLS)

DUPLICATE_HABIT_ROWS_CHECK_SQL = f"""
SELECT {", ".join(_COLS)}, count(*) AS copies FROM student_habits GROUP BY ALL HAVING count(*) >= 2
"""

INTERVAL_SLICE_HABITS_CHECK_SQL = """
SELECT * FROM student_habits
WHERE submitted_at >= TIMESTAMPTZ '2025-09-20 00:00:00+00' AND submitted_at < TIMESTAMPTZ '2025-09-21 00:00:00+00'
"""

CLEAN_STUDENT_HABITS_CHECK_SQL = """
SELECT DISTINCT nullif(upper(trim(student_id)), '') AS student_id,
       CASE WHEN study_hours_per_day BETWEEN 0 AND 24 THEN study_hours_per_day END AS study_hours_per_day,
       CASE WHEN attendance_percentage BETWEEN 0 AND 100 THEN attendance_percentage END AS attendance_percentage,
       CASE WHEN sleep_hours BETWEEN 0 AND 24 THEN sleep_hours END AS sleep_hours,
       CASE WHEN screen_hours BETWEEN 0 AND 24 THEN screen_hours END AS screen_hours,
       CASE WHEN lower(trim(part_time_job)) IN ('yes', 'y') THEN 'Yes'
            WHEN lower(trim(part_time_job)) IN ('no', 'n') THEN 'No' END AS part_time_job,
       CASE WHEN exercise_days BETWEEN 0 AND 7 THEN exercise_days END AS exercise_days,
       CASE lower(trim(diet_quality)) WHEN 'poor' THEN 'Poor' WHEN 'fair' THEN 'Fair' WHEN 'good' THEN 'Good' END AS diet_quality,
       CASE WHEN exam_score BETWEEN 0 AND 100 THEN exam_score END AS exam_score, submitted_at, notes
FROM student_habits
"""
