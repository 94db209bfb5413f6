"""One pass over the landing store: several tables, records of each run, reruns, new columns, and lines at the edge of the rules."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators.tables import SchemaMismatch, append_table, fresh_database
from sluice.plans import intake, loads, quality
from sluice.sources import csv_text
from tests.plan_text import plan_text

OBJECTS = "object_id long, bucket string, name string, size_bytes long, updated_at timestamp, deleted_at timestamp"
LINES = "object_id long, line_no int, line string"
DAY = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def store(spark, files):
    """A made-up landing store with the given lines for each file name."""
    objects = [(i, "landing-zone-01", name, sum(map(len, lines)), DAY, None) for i, (name, lines) in enumerate(files.items())]
    lines = [(i, n, line) for i, lines in enumerate(files.values()) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(objects, OBJECTS), spark.createDataFrame(lines, LINES)


FILES = {"students/a.csv": ["student_id,exam_score", "S1,50", "S2,x", "S3"], "students/_b.csv": ["student_id", "S9"],
         "employees/c": ["user_id,dept,exam_score", "1,ops,x", "2,,", "y,ops,"], "reports/d": ["user_id", "7"], "students/empty.csv": []}


def test_intake_records_runs_and_replaces_reruns(spark):
    db = fresh_database(spark, "intake")
    objects, lines = store(spark, FILES)
    for run in ("one", "one", "two"):
        intake.take_in(objects, lines, db, run, DAY, DAY + dt.timedelta(days=1))
    assert {(r.run, r.rows_read, r.rows_rejected) for r in spark.table(f"{db}.intake_runs").collect()} == {("one", 6, 3), ("two", 6, 3)}
    assert sorted((r.run, r.student_id, r.exam_score) for r in spark.table(f"{db}.student_habits").collect()) == [("one", "S1", 50.0), ("two", "S1", 50.0)]
    assert sorted(r.user_id for r in spark.table(f"{db}.employees").collect()) == [1, 1, 2, 2]
    bad = spark.table(f"{db}.quarantine").where("run = 'one'")
    assert {(r.line, r.reason) for r in bad.collect()} == {("S2,x", "bad_value"), ("S3", "field_count"), ("y,ops,", "bad_value")}
    assert spark.table(f"{db}.intake_objects").count() == 10


def test_every_cell_of_a_repeated_or_unnamed_column_is_judged(spark):
    db = fresh_database(spark, "intake")
    # made up for the test: repeated names, columns without a name, missing and repeated lines, an object without a header
    objects, lines = store(spark, {
        "students/a.csv": ["exam_score,,Exam_Score,", "1,x,2,y", "1,x,z,y", ",x,2,y", "z,x,,y", "1,x,2"],
        "students/b.csv": ["salary,student_id,exercise_days,submitted_at", "x,S1,2,2025-07-01 10:00:00", "x,S2,2.5,", "1,S3,,2025-02-30 10:00:00", "7,,,"],
        "employees/c": ["user_id,hired_on,exam_score", "1,2025-07-01,x", "1,2025-07-32,5", "9223372036854775808,,"], "employees/d": ["", ""]})
    lines = lines.union(lines.where("line = '1,x,2,y'")).union(spark.createDataFrame([(1, 9, None)], LINES))
    intake.take_in(objects, lines, db, "one", DAY, DAY)
    assert sorted((r.exam_score is None, r.exam_score or 0, r.student_id or "") for r in spark.table(f"{db}.student_habits").collect()) == [
        (False, 1, ""), (False, 1, ""), (True, 0, ""), (True, 0, ""), (True, 0, "S1")]
    assert [(r.user_id, str(r.hired_on)) for r in spark.table(f"{db}.employees").collect()] == [(1, "2025-07-01")]
    assert sorted((r.line, r.reason) for r in spark.table(f"{db}.quarantine").collect()) == [
        ("1,2025-07-32,5", "bad_value"), ("1,S3,,2025-02-30 10:00:00", "bad_value"), ("1,x,2", "field_count"), ("1,x,z,y", "bad_value"),
        ("9223372036854775808,,", "bad_value"), ("x,S2,2.5,", "bad_value"), ("z,x,,y", "bad_value")]


def test_generated_code_of_an_intake_can_be_compiled(spark, monkeypatch, capsys):
    """The JVM leaves methods of more than 8000 bytes to its interpreter."""
    class Planned(Exception):
        pass

    def explain(rows, *_, **__):
        rows.explain("codegen")
        raise Planned

    monkeypatch.setattr(intake, "write_branches", explain)
    objects, lines = store(spark, FILES)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        with pytest.raises(Planned):
            intake.take_in(objects, lines, fresh_database(spark, "intake"), "one", DAY, DAY)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_branches_are_written_in_one_pass(spark):
    """Both tables of a validation lie in one folder, which a single write has filled."""
    db = fresh_database(spark, "branches")
    habits = spark.createDataFrame([("S1", 5.0), (None, 1.0)], "student_id string, study_hours_per_day double")
    habits = habits.withColumns({c: F.lit(None).cast("double") for _, c, _, _ in quality.RANGE_CHECKS[1:]})
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    quality.validate(spark, habits.mapInArrow(count, habits.schema), f"{db}.clean", f"{db}.bad")
    assert seen.value == 2
    assert spark.table(f"{db}.clean").columns == habits.columns and spark.table(f"{db}.clean").count() == 1
    assert spark.table(f"{db}.bad").first()["failed_checks"] == ["student_id_missing"]


def test_lines_are_not_shuffled_to_meet_their_headers(spark):
    objects, lines = store(spark, FILES)
    plan = plan_text(loads.parse_lines(objects, lines, headers=csv_text.stored_headers(lines, objects)))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_growing_table_keeps_rows_and_gains_columns(spark):
    table = f"{fresh_database(spark, 'growing')}.students"
    first = store(spark, {"students/a.csv": ["﻿Student_ID ,Campus", "S1,north\r", "S2"]})
    later = store(spark, {"students/a.csv": first[1].toPandas()["line"].tolist(), "students/b.csv": ["campus,campus,,shoe size,object_id", "south,x,y,44,z"]})
    for objects, lines in (first, later, later):
        intake.load_growing(objects, lines, table)
    rows = [(r.object_id, r.student_id, r.campus, r["shoe size"]) for r in spark.table(table).orderBy("object_id").collect()]
    assert rows == [(0, "S1", "north", None), (1, None, "south", "44")]


@pytest.mark.parametrize("line,fields", [("a,b\r\r", ["a", "b\r"]), ('a,"b"\u0085', ["a", '"b"\u0085']), ("1\n,2", ["1\n", "2"]), ('"",', [None, None])])
def test_fields_keep_text_before_a_line_terminator(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string").select(csv_text.split_fields(csv_text.clean_text("line")).alias("fields"))
    assert df.first()["fields"] == fields


def test_large_integers_are_refused_by_a_double_column(spark):
    table = f"{fresh_database(spark, 'types')}.t"
    append_table(spark.createDataFrame([(0.5,)], "x double"), table)
    with pytest.raises(SchemaMismatch):
        append_table(spark.createDataFrame([(2**53 + 1,)], "x long"), table)
