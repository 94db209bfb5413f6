"""Write sequences of the loads on a small made-up landing store
(object names, rows and people are invented for the tests)."""

import datetime as dt

import pytest

from sluice.operators.tables import fresh_database
from sluice.plans import loads as LD
from sluice.sources import csv_text as C

T0 = dt.datetime(2025, 9, 20, 1)
STUDENT_HEADER = ",".join(n for n, _ in C.STUDENT_COLUMNS)
EMPLOYEE_HEADER = "user_id,full_name,dept,salary,hired_on"
OBJ_SCHEMA = ("object_id bigint, bucket string, name string, generation bigint, size_bytes bigint, "
              "created_at timestamp, updated_at timestamp, deleted_at timestamp")
LINE_SCHEMA = "object_id bigint, line_no int, line string"


def student_line(sid, study="2.5"):
    return f"{sid},{study},90,7,1.5,Yes,3,Good,71.5,2025-09-20 10:00:00,"


def landing(spark, objects, contents):
    objs = [(oid, "landing-zone-01", name, oid, 100, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h), dele)
            for oid, name, h, dele in objects]
    lines = [(oid, i + 1, text) for oid, texts in contents.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(objs, OBJ_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA)


def test_newest_invalid_object_appends_nothing(spark):
    objects, lines = landing(spark, [(1, "students/a.csv", 1, None), (2, "students/b.csv", 2, None)],
                             {1: [STUDENT_HEADER, student_line("S1")], 2: [STUDENT_HEADER, student_line("S2", "x")]})
    table = f"{fresh_database(spark, 'l')}.students"
    with pytest.raises(LD.LoadFailed):
        LD.load_latest(spark, objects, lines, table)
    assert spark.table(table).count() == 0  # created, left empty


def test_newest_load_appends_again_on_rerun(spark):
    objects, lines = landing(spark, [(1, "students/a.csv", 1, None), (2, "students/_SUCCESS", 3, None)],
                             {1: [STUDENT_HEADER, student_line("S1"), student_line("S1")]})
    table = f"{fresh_database(spark, 'l')}.students"
    LD.load_latest(spark, objects, lines, table)
    LD.load_latest(spark, objects, lines, table)
    assert spark.table(table).count() == 4


def test_nothing_listed_fails(spark):
    objects, lines = landing(spark, [(1, "students_v2/a.csv", 1, None)], {1: [STUDENT_HEADER]})
    with pytest.raises(ValueError):
        LD.load_latest(spark, objects, lines, f"{fresh_database(spark, 'l')}.students")


def test_failed_refresh_keeps_the_old_rows(spark):
    name = LD.EMPLOYEE_FIXED_NAME
    good_objects, good_lines = landing(spark, [(1, name, 1, None)],
                                       {1: [EMPLOYEE_HEADER, "1,Ana Example,eng,900,2020-01-02"]})
    bad_objects, bad_lines = landing(spark, [(1, name, 1, T0 + dt.timedelta(hours=2)), (2, name, 2, None)],
                                     {1: [EMPLOYEE_HEADER, "1,Ana Example,eng,900,2020-01-02"],
                                      2: [EMPLOYEE_HEADER, "2,Bo Example,ops,85000.50,2020-01-02"]})
    table = f"{fresh_database(spark, 'l')}.employees"
    LD.refresh_table(spark, good_objects, good_lines, table, name, C.EMPLOYEE_COLUMNS)
    LD.refresh_table(spark, good_objects, good_lines, table, name, C.EMPLOYEE_COLUMNS)
    with pytest.raises(LD.LoadFailed):
        LD.refresh_table(spark, bad_objects, bad_lines, table, name, C.EMPLOYEE_COLUMNS)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "Ana Example", "eng", 900, dt.date(2020, 1, 2))]


def test_failed_load_appends_no_report(spark):
    objects, lines = landing(spark, [(1, LD.STUDENT_FIXED_NAME, 1, None), (2, LD.EMPLOYEE_FIXED_NAME, 1, None)],
                             {1: [STUDENT_HEADER, student_line("S1")], 2: ["user_id,dept", "1,eng"]})
    db = fresh_database(spark, "l")
    with pytest.raises(LD.LoadFailed):
        LD.refresh_reports(spark, objects, lines, db)
    assert spark.table(f"{db}.student_avg_metrics").count() == 0
    assert spark.table(f"{db}.top_3_salary").count() == 0


def test_reports_accumulate_over_runs(spark):
    objects, lines = landing(spark, [(1, LD.STUDENT_FIXED_NAME, 1, None), (2, LD.EMPLOYEE_FIXED_NAME, 1, None)],
                             {1: [STUDENT_HEADER, student_line("S1"), student_line("S2")],
                              2: [EMPLOYEE_HEADER, "1,A,eng,900,2020-01-01", "2,B,eng,800,", "3,C,eng,700,",
                                  "4,D,eng,700,", "5,E,ops,,"]})
    db = fresh_database(spark, "l")
    for _ in range(2):
        LD.refresh_reports(spark, objects, lines, db)
    assert spark.table(f"{db}.student_habits_performance").count() == 2
    assert spark.table(f"{db}.employees").count() == 5
    assert spark.table(f"{db}.student_avg_metrics").count() == 4
    assert sorted(r.user_id for r in spark.table(f"{db}.top_3_salary").collect()) == [1, 1, 2, 2, 3, 3, 5, 5]


def test_upsert_later_exports_win_and_reruns_change_nothing(spark):
    objects, lines = landing(spark, [(1, "employees/export_1", 1, None), (2, "employees/export_2", 2, None),
                                     (3, "employees/export_3", 3, None)],
                             {1: [EMPLOYEE_HEADER, "1,A,eng,100,", "2,B,ops,200,"],
                              2: [EMPLOYEE_HEADER, "1,A,eng,150,", "1,A,eng,160,", ",Nobody,eng,1,"],
                              3: [EMPLOYEE_HEADER, "2,B,ops,x,"]})
    db = fresh_database(spark, "l")
    for _ in range(2):
        LD.upsert_exports(spark, objects, lines, f"{db}.merged", f"{db}.skipped")
        got = {r.user_id: (r.salary, r.source_object_id) for r in spark.table(f"{db}.merged").collect()}
        assert got == {1: (160, 2), 2: (200, 1)}
    assert [r.object_id for r in spark.table(f"{db}.skipped").collect()] == [3]


def test_backfill_records_rejects(spark):
    objects, lines = landing(spark, [(1, "students/a.csv", 1, None), (2, "students/b.csv", 2, None),
                                     (3, "students/c.csv", 3, T0)],
                             {1: [STUDENT_HEADER, student_line("S1")], 2: ["student_id", "S2"],
                              3: [STUDENT_HEADER, student_line("S3")]})
    db = fresh_database(spark, "l")
    LD.load_all_once(spark, objects, lines, f"{db}.rows", f"{db}.rejects")
    assert [(r.student_id, r.source_object_id) for r in spark.table(f"{db}.rows").collect()] == [("S1", 1)]
    assert [(r.object_id, r.reason) for r in spark.table(f"{db}.rejects").collect()] == [(2, "header")]
