"""Table writes, file listing and the newest-file loads."""

import os
import tempfile
import time
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import tables as TB
from sluice.plans.files import load_latest_file
from sluice.sources import files as FS
from tests.plan_text import plan_text


@pytest.fixture()
def db(spark):
    return TB.fresh_database(spark, "t")


def test_append_keeps_rows_and_duplicates(spark, db):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    TB.append_table(df, f"{db}.t")
    TB.append_table(df, f"{db}.t")
    assert spark.table(f"{db}.t").count() == 4


def test_append_refuses_narrowing(spark, db):
    TB.append_table(spark.createDataFrame([(1,)], "k bigint"), f"{db}.n")
    with pytest.raises(TB.SchemaMismatch):
        TB.append_table(spark.createDataFrame([(7.9,)], "k double"), f"{db}.n")
    assert [r.k for r in spark.table(f"{db}.n").collect()] == [1]


def test_append_widens_int_to_bigint(spark, db):
    TB.append_table(spark.createDataFrame([(3000000000,)], "k bigint"), f"{db}.w")
    TB.append_table(spark.createDataFrame([(1,)], "k int"), f"{db}.w")
    assert sorted(r.k for r in spark.table(f"{db}.w").collect()) == [1, 3000000000]


def test_insert_select_is_positional_and_needs_the_table(spark, db):
    with pytest.raises(ValueError):
        TB.insert_select(spark.createDataFrame([(1, "x")], "a bigint, b string"), f"{db}.missing")
    TB.ensure_table(spark, f"{db}.p", T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())]))
    TB.insert_select(spark.createDataFrame([(5, "x")], "other bigint, name string"), f"{db}.p")
    assert [tuple(r) for r in spark.table(f"{db}.p").collect()] == [(5, "x")]


def test_ensure_table_leaves_an_existing_table(spark, db):
    schema = T.StructType([T.StructField("k", T.LongType())])
    assert TB.ensure_table(spark, f"{db}.e", schema) is True
    TB.append_table(spark.createDataFrame([(1,)], "k bigint"), f"{db}.e")
    assert TB.ensure_table(spark, f"{db}.e", schema) is False
    assert spark.table(f"{db}.e").count() == 1


def test_replace_is_all_or_nothing(spark, db):
    TB.replace_table(spark.createDataFrame([(1,), (2,)], "k bigint"), f"{db}.r")
    TB.replace_table(spark.createDataFrame([(3,)], "k bigint"), f"{db}.r")
    assert [r.k for r in spark.table(f"{db}.r").collect()] == [3]
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        TB.replace_table(failing, f"{db}.r")
    assert [r.k for r in spark.table(f"{db}.r").collect()] == [3]


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    t0 = 1_750_377_600  # 2025-06-20 00:00 UTC
    day = 86400
    body = "student_id,study_hours_per_day\n"
    _write(f"{root}/students/z.csv", body + "Z,1.0\n", t0)
    _write(f"{root}/students/sub/c.csv", body + "C,2.0\n", t0 + day)
    _write(f"{root}/students/a.csv", body + "A,3.0\n", t0 + 2 * day)
    _write(f"{root}/students/b.csv", body + "B,4.0\n", t0 + 2 * day)
    _write(f"{root}/students/_SUCCESS", "", t0 + 3 * day)
    _write(f"{root}/students/empty.csv", "", t0 + 3 * day)
    _write(f"{root}/employees/employees_data", "user_id,dept,salary\n1,eng,900\n", t0 + 4 * day)
    return root


def test_list_files_skips_markers_and_empty_files(spark, landing):
    names = sorted(r.name for r in FS.list_files(spark, landing, "students/").collect())
    assert names == ["students/a.csv", "students/b.csv", "students/sub/c.csv", "students/z.csv"]


def test_list_files_reads_no_content(spark, landing):
    plan = plan_text(FS.list_files(spark, landing, "students/"))
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_latest_file_breaks_ties_by_name(spark, landing):
    assert FS.latest_file(spark, landing, "students/").endswith("students/a.csv")
    with pytest.raises(ValueError):
        FS.latest_file(spark, landing, "nothing/")


def test_infer_schema_widens_integers(spark, landing):
    schema = FS.infer_schema(spark, f"{landing}/employees/employees_data")
    assert [f.dataType.simpleString() for f in schema.fields] == ["bigint", "string", "bigint"]


def test_read_csv_handles_doubled_quotes(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    _write(f"{root}/g[1].csv", 'a,b\n"say ""hi"", ok",\n', time.time())
    df = FS.read_csv(spark, FS.escape_glob(f"{root}/g[1].csv"))
    assert [tuple(r) for r in df.collect()] == [('say "hi", ok', None)]


def test_newest_file_load_has_no_memory(spark, landing):
    db = TB.fresh_database(spark, "files")
    for _ in range(2):
        load_latest_file(spark, landing, "students/", f"{db}.students")
    assert sorted(r.student_id for r in spark.table(f"{db}.students").collect()) == ["A", "A"]


def test_report_sql_forms_equal_the_dataframe_forms(spark, db):
    from sluice.plans import reports
    students = spark.createDataFrame([("S1", 2.0, 90.0, 7.0), ("S1", 4.0, 80.0, None), (None, 1.0, 50.0, 6.0)],
                                     "student_id string, study_hours_per_day double, attendance_percentage double, "
                                     "sleep_hours double")
    employees = spark.createDataFrame([(1, "eng", 900), (2, "eng", 800), (3, "eng", 700), (4, "eng", 700),
                                       (6, "ops", None), (8, None, 300)], "user_id bigint, dept string, salary bigint")
    TB.append_table(students, f"{db}.students")
    TB.append_table(employees, f"{db}.employees")
    reports.insert_reports_sql(spark, f"{db}.students", f"{db}.employees", db)
    reports.insert_reports_sql(spark, f"{db}.students", f"{db}.employees", db)
    from collections import Counter

    def twice(df):
        return Counter(tuple(r) for r in df.collect() for _ in range(2))

    assert Counter(tuple(r) for r in spark.table(f"{db}.student_avg_metrics").collect()) == \
        twice(reports.student_averages(students))
    assert Counter(tuple(r) for r in spark.table(f"{db}.top_3_salary").collect()) == twice(reports.top_salaries(employees))


def test_command_line_writes_a_job_result(spark, sf0001):
    from sluice.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "summary")
    main(["plans.reports.dept_salary_summary_job", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/employees.parquet") \
        .select("dept").distinct().count()


def test_jobs_create_a_named_database(spark, sf0001):
    from sluice.plans import reports
    name = f"employees_{uuid.uuid4().hex[:8]}"
    assert reports.top_3_salary_job(spark, sf0001, database=name).count() > 0
    assert spark.catalog.databaseExists(name)
