"""How employee records changed over time.

``employee_history`` turns the stored versions of every employee's record
into periods of validity. ``refresh_changes`` compares each version of the
fixed employee object with the one before: what replacing the employee table
added, removed and changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import nearest_value, newest_per_key
from ..sources import csv_text as C
from ..sources.dataset import read_table
from .landing import BUCKET
from .loads import _EMPLOYEE_VALIDITY, _PARSED_CTE, EMPLOYEE_FIXED_NAME, _duck_typed, CheckedObjects
from .reports import current_row_order

RECORD = ["full_name", "dept", "salary", "hired_on"]


def employee_history(employees: DataFrame) -> DataFrame:
    """One row per period in which a user's record stayed the same.

    Of several rows with one ``updated_at`` the one that the current-row rule
    picks counts. ``valid_to`` is NULL for the period that still lasts.
    """
    versions = newest_per_key(employees, ["user_id", "updated_at"], current_row_order(), ["user_id", "updated_at", *RECORD])
    day, record = F.to_date("updated_at"), F.struct(*RECORD)
    versions = nearest_value(versions, ["user_id"], ["updated_at"], day, record, "before")
    periods = versions.where(F.col("before").isNull() | (F.col("before") != record)).drop("before")
    periods = nearest_value(periods, ["user_id"], ["updated_at"], day, F.col("updated_at"), "valid_to", following=True)
    return periods.select("user_id", *RECORD, F.col("updated_at").alias("valid_from"), "valid_to")


def refresh_changes(objects: DataFrame, lines: DataFrame, bucket: str = BUCKET, name: str = EMPLOYEE_FIXED_NAME) -> DataFrame:
    """One row per version of the object and user whose record differs from the version before.

    Versions that the refresh would refuse are skipped. Within a version the
    last line of a user counts.
    """
    versions = objects.where((F.col("bucket") == bucket) & (F.col("name") == name)).select("object_id", "updated_at")
    checked = CheckedObjects(versions, lines, C.EMPLOYEE_COLUMNS)
    in_order = Window.partitionBy(F.lit(name)).orderBy("updated_at", "object_id")  # one row per version
    versions = versions.join(checked.verdicts.where("valid"), "object_id").select(
        "object_id", F.lag("object_id").over(in_order).alias("previous"), F.lead("object_id").over(in_order).alias("next"))
    people = checked.valid_rows().where("user_id is not null")
    people = people.groupBy("object_id", "user_id").agg(F.max_by(F.struct(*RECORD), "line_no").alias("record"))
    # A record is the new one in its own version and the old one in the next.
    roles = F.array(F.struct(F.when(F.col("previous").isNotNull(), F.col("object_id")).alias("version"), F.lit(True).alias("new")),
                    F.struct(F.col("next").alias("version"), F.lit(False).alias("new")))
    compared = people.join(versions, "object_id").select("user_id", "record", F.explode(roles).alias("role"))
    compared = compared.where("role.version is not null").groupBy(F.col("role.version").alias("object_id"), "user_id").agg(
        F.max(F.when(~F.col("role.new"), F.col("record"))).alias("old"), F.max(F.when(F.col("role.new"), F.col("record"))).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "changed"))
    return compared.withColumn("change", change).where("change is not null").select(
        "object_id", "user_id", "change", F.col("old.dept").alias("old_dept"), F.col("old.salary").alias("old_salary"),
        F.col("new.dept").alias("new_dept"), F.col("new.salary").alias("new_salary"))


# ------------------------------------------------ jobs over a data folder

def employee_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_history(read_table(spark, data_dir, "employees"))


def employee_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_changes(read_table(spark, data_dir, "landing_objects"), read_table(spark, data_dir, "landing_lines"))


# ------------------------------------------- check SQL (DuckDB dialect)

EMPLOYEE_HISTORY_CHECK_SQL = """
WITH v AS (SELECT * FROM employees QUALIFY row_number() OVER (PARTITION BY user_id, updated_at
             ORDER BY salary DESC NULLS LAST, dept ASC NULLS FIRST, full_name ASC NULLS FIRST, hired_on DESC NULLS LAST) = 1),
b AS (SELECT *, row(full_name, dept, salary, hired_on) AS now,
             lag(row(full_name, dept, salary, hired_on)) OVER (PARTITION BY user_id ORDER BY updated_at) AS before,
             row_number() OVER (PARTITION BY user_id ORDER BY updated_at) AS n FROM v)
SELECT user_id, full_name, dept, salary, hired_on, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
FROM b WHERE n = 1 OR now IS DISTINCT FROM before
"""

EMPLOYEE_REFRESH_CHANGES_CHECK_SQL = _PARSED_CTE + _EMPLOYEE_VALIDITY + f"""
, ver AS (SELECT object_id, lag(object_id) OVER (ORDER BY updated_at, object_id) AS previous
          FROM landing_objects JOIN ev USING (object_id)
          WHERE ev.valid AND bucket = 'landing-zone-01' AND name = '{EMPLOYEE_FIXED_NAME}'),
r AS (SELECT d.object_id, d.line_no, {_duck_typed(C.EMPLOYEE_COLUMNS)} FROM d JOIN ver USING (object_id)),
p AS (SELECT * FROM r WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY object_id, user_id ORDER BY line_no DESC) = 1),
a AS (SELECT ver.object_id AS version, p.* FROM p JOIN ver ON p.object_id = ver.object_id WHERE ver.previous IS NOT NULL),
b AS (SELECT ver.object_id AS version, p.* FROM p JOIN ver ON p.object_id = ver.previous)
SELECT coalesce(a.version, b.version) AS object_id, coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN b.version IS NULL THEN 'added' WHEN a.version IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.dept AS old_dept, b.salary AS old_salary, a.dept AS new_dept, a.salary AS new_salary
FROM a FULL JOIN b ON a.version = b.version AND a.user_id = b.user_id
WHERE a.version IS NULL OR b.version IS NULL
   OR row(a.full_name, a.dept, a.salary, a.hired_on) IS DISTINCT FROM row(b.full_name, b.dept, b.salary, b.hired_on)
"""
