"""Late deliveries, objects that arrive between calls, reruns and odd headers.

Object names, rows and people are invented for the tests.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import types as T

from sluice.operators.tables import fresh_database
from sluice.plans import loads as LD
from sluice.plans import operations, reports
from sluice.plans.files import mark_newest
from sluice.session import scratch_path
from sluice.sources.files import list_mounted_files, read_csv
from sluice.streaming.files import ingest_new_files
from tests.test_loads import EMPLOYEE_HEADER, STUDENT_HEADER, landing, student_line


def local(path):
    return path.removeprefix("file:")


def aged(folder, suffix, days):
    """Set the modification time of the folder's newest file back."""
    paths = [os.path.join(folder, name) for name in os.listdir(folder) if name.endswith(suffix)]
    newest = max(paths, key=os.path.getmtime)
    stamp = time.time() - days * 86400
    os.utime(newest, (stamp, stamp))


def test_old_csv_files_are_ingested_after_a_restart(spark):
    root = local(scratch_path(spark, "files"))
    os.makedirs(f"{root}/in")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    for i, days in enumerate((0, 10, 20 * 365)):
        with open(f"{root}/in/{i}.csv", "w") as out:
            out.write(f"id,name\n{i},x\n")
        stamp = time.time() - days * 86400
        os.utime(f"{root}/in/{i}.csv", (stamp, stamp))
        ingest_new_files(spark, f"{root}/in", schema, f"{root}/out", f"{root}/state").awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{root}/out").collect()) == [0, 1, 2]


def test_swapped_headers_are_refused(spark):
    root = local(scratch_path(spark, "swapped"))
    os.makedirs(root)
    with open(f"{root}/a.csv", "w") as out:
        out.write("b,a\n1,2\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, f"{root}/a.csv", schema).collect()


def test_parsing_sees_objects_that_arrive_between_calls(spark):
    root = scratch_path(spark, "arrivals")
    students = [(1, "students/a.csv", 1, None), (2, "students/b.csv", 2, None)]
    for n in (1, 2):
        objects, lines = landing(spark, students[n - 1:n], {n: [STUDENT_HEADER, student_line(f"S{n}")]})
        objects.write.mode("append").parquet(f"{root}/landing_objects.parquet")
        lines.write.mode("append").parquet(f"{root}/landing_lines.parquet")
        assert sorted(r.student_id for r in LD.parse_student_lines(spark, root).collect()) == [f"S{i + 1}" for i in range(n)]


def test_building_the_parse_plan_runs_nothing(spark):
    objects, lines = landing(spark, [(1, "students/a.csv", 1, None)], {1: [STUDENT_HEADER, student_line("S1")]})
    spark.sparkContext.setJobGroup("plan only", "no job may start")
    try:
        LD.parse_lines(objects.select("object_id"), lines)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_empty_header_fields(spark):
    objects, lines = landing(spark, [(1, "employees/export_1", 1, None)], {1: ["user_id,,dept,salary", "1,A,eng,5"]})
    row = LD.header_drift(objects, lines).first()
    assert row.columns == ["user_id", "", "dept", "salary"]
    assert (row.missing, row.extra, row.matches, row.reordered) == (["full_name", "hired_on"], [""], False, False)


def test_workflows_that_start_after_the_last_day_miss_nothing(spark):
    rows = [("late", "scheduled", dt.datetime(2026, 1, 3)), ("daily", "scheduled", dt.datetime(2025, 12, 29)),
            ("daily", "backfill", dt.datetime(2025, 12, 30)), ("daily", "manual", dt.datetime(2025, 12, 31))]
    runs = spark.createDataFrame(rows, "dag_id string, run_type string, logical_date timestamp")
    assert [tuple(r) for r in operations.missing_daily_runs(runs).collect()] == [("daily", dt.date(2025, 12, 31))]


def test_a_second_backfill_changes_nothing(spark):
    objects, lines = landing(spark, [(1, "students/a.csv", 1, None), (2, "students/b.csv", 2, None)],
                             {1: [STUDENT_HEADER, student_line("S1")], 2: ["student_id", "S2"]})
    db = fresh_database(spark, "l")
    for _ in range(2):
        LD.load_all_once(spark, objects, lines, f"{db}.rows", f"{db}.rejects")
        assert (spark.table(f"{db}.rows").count(), spark.table(f"{db}.rejects").count()) == (1, 1)


def test_load_jobs_raise_without_a_live_object(spark):
    root = scratch_path(spark, "refused")
    objects, lines = landing(spark, [(1, "students/a.csv", 1, None), (2, LD.STUDENT_FIXED_NAME, 0, None)],
                             {1: [STUDENT_HEADER, student_line("S1", "x")], 2: [EMPLOYEE_HEADER]})
    objects.write.parquet(f"{root}/landing_objects.parquet")
    lines.write.parquet(f"{root}/landing_lines.parquet")
    for job in (LD.load_latest_students, LD.refresh_student_habits, LD.refresh_employees, LD.refresh_reports_job):
        with pytest.raises(LD.LoadFailed):
            job(spark, root)


def test_hires_by_year(spark):
    people = [(1, 100, dt.date(2020, 1, 1)), (2, 300, dt.date(2020, 12, 31)), (3, None, dt.date(2021, 5, 5)), (4, 7, None)]
    spark.createDataFrame(people, "user_id long, salary long, hired_on date").createOrReplaceTempView("hires_test")
    found = reports.report_sql(spark, reports.HIRES_BY_YEAR_SQL, "hires_test").collect()
    assert sorted(tuple(r) for r in found) == [(2020, 2, 200.0), (2021, 1, None)]


def test_listing_mounted_files_and_the_newest_choice(spark):
    root = local(scratch_path(spark, "mounted"))
    sizes = {"a/1": 3, "a/_2": 0, "b/c/.3": 5}
    for name, size in sizes.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.truncate(size)
        os.utime(f"{root}/{name}", ns=(1_700_000_000_123_999_999,) * 2)
    found = list_mounted_files(spark, root).collect()
    assert {r.path.removeprefix(f"{root}/"): r.length for r in found} == sizes
    assert {r.modificationTime.microsecond for r in found} == {123000}
    t = dt.datetime(2025, 9, 20)
    files = [(1, "z", "in/b", 1, t), (2, "z", "in/a", 1, t), (3, "z", "in/a", 1, t), (4, "z", "in/_x", 1, t + dt.timedelta(1)),
             (5, "z", "in/c", 0, t + dt.timedelta(1)), (6, "y", "in/c", 1, t + dt.timedelta(1)), (7, "z", "in/c", 1, t - dt.timedelta(1))]
    files = spark.createDataFrame(files, "object_id long, bucket string, name string, size_bytes long, modified_at timestamp")
    assert [r.object_id for r in mark_newest(files, "z", "in/").where("newest").collect()] == [2]
    assert mark_newest(files, "z", "out/").where("newest").count() == 0
