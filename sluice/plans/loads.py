"""Loading landing-store CSV objects into tables.

Every load reads the stored lines of its objects, parses them with the
rules of ``sluice.sources.csv_text`` and validates a whole object before
writing anything: the header must name the target columns in order, every
line must have the right number of fields and every value must parse.

* ``load_latest``      -- append the newest object under a prefix
* ``refresh_table``    -- replace a base table from one fixed object
* ``refresh_reports``  -- replace both base tables, then append both reports
* ``load_all_once``    -- backfill every listed object, recording rejects
* ``replay_daily``     -- what the daily newest-file load appended, day by day
* ``upsert_exports``   -- merge employee exports keyed by user_id
* ``quarantine_lines`` -- route malformed lines to a quarantine table
* ``parse_lines``      -- typed rows mapped by header name
* ``infer_schemas``    -- column types inferred from content
* ``header_drift``     -- headers compared with the expected columns
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from ..operators.joins import broadcast_if_small
from ..operators.routing import route
from ..operators.tables import append_table, database_or_fresh, ensure_table, replace_table, write_branches
from ..sources import csv_text as C
from ..sources import landing as L
from ..sources.dataset import read_table
from .landing import BUCKET, STUDENT_PREFIX, choice_as_of
from .reports import student_averages, top_salaries

STUDENT_FIXED_NAME = "students/student_habits_performance.csv"
EMPLOYEE_FIXED_NAME = "employees/employees_data"
EMPLOYEE_PREFIX = "employees/"
EXPORT_PREFIX = "employees/export_"


class LoadFailed(RuntimeError):
    """A load was refused; the target table was left unchanged."""


def schema_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in columns])


def object_validity(objects: DataFrame, lines: DataFrame, columns=C.STUDENT_COLUMNS, headers: DataFrame | None = None) -> DataFrame:
    """Validity of each object in ``objects`` for a positional load.

    ``object_id, valid, reason, data_lines``; an object without any line
    is invalid with reason ``no_content``.
    """
    headers, rows = C.headers_and_rows(lines, objects, with_header=False, headers=headers)
    v = C.validate_objects(headers, rows, columns)
    ids = objects.select("object_id").distinct()
    out = ids.join(v, "object_id", "left")  # both sides: one row per object
    return out.select("object_id", F.coalesce("valid", F.lit(False)).alias("valid"),
                      F.when(F.col("valid").isNull(), F.lit("no_content")).otherwise(F.col("reason")).alias("reason"),
                      F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"))


def lines_of(lines: DataFrame, objects: DataFrame, most: int = 1000) -> DataFrame:
    """The lines of some objects, by a filter that reaches the scan: their ids, or the range of these if there are many."""
    ids = objects.select("object_id").distinct()
    few = [row["object_id"] for row in ids.limit(most + 1).collect()]
    if len(few) <= most:
        return lines.where(F.col("object_id").isin(few))
    low, high = ids.agg(F.min("object_id"), F.max("object_id")).first()
    return lines.where(F.col("object_id").between(low, high))


class CheckedObjects:
    """Several objects' verdicts, and the rows of the valid ones.

    The lines are read twice: once for ``verdicts`` (``object_id, valid,
    reason, data_lines``, one stored row per object), and once for the rows
    to write. Parsed rows are never stored in between.
    """

    def __init__(self, objects: DataFrame, lines: DataFrame, columns=C.STUDENT_COLUMNS):
        checkpoint_root(objects.sparkSession)
        self._lines, self._columns = lines, columns
        self._headers = C.stored_headers(lines, objects)
        self.verdicts = object_validity(objects, lines, columns, self._headers).checkpoint()

    def valid_rows(self) -> DataFrame:
        """``object_id, line_no`` and the typed columns of every data line of the valid objects."""
        valid = self._headers.join(self.verdicts.where("valid").select("object_id"), "object_id", "left_semi")
        return C.typed_rows(C.headers_and_rows(self._lines, with_header=False, headers=valid)[1], self._columns)


def checked_rows(lines: DataFrame, pick: dict, columns) -> tuple[DataFrame, dict]:
    """The typed rows of one object and its verdict; raises ``LoadFailed`` if it is invalid."""
    headers, rows = C.headers_and_rows(lines.where(F.col("object_id") == F.lit(pick["object_id"])), with_header=False)
    found = C.validate_objects(headers, rows, columns).first()
    if found is None or not found["valid"]:
        raise LoadFailed(f"{pick['name']}: {found['reason'] if found else 'no_content'}")
    return C.typed_rows(rows, columns, keep=()), found.asDict()


def load_latest(spark: SparkSession, objects: DataFrame, lines: DataFrame, table: str,
                bucket: str = BUCKET, prefix: str = STUDENT_PREFIX) -> dict:
    """Append the newest listed object under ``prefix`` to ``table``.

    Creates the table if missing; raises ``ValueError`` when nothing is
    listed and ``LoadFailed`` when the object is invalid (nothing is
    appended). A rerun appends the same rows again.
    """
    ensure_table(spark, table, schema_of(C.STUDENT_COLUMNS))
    pick = L.choose_newest(objects, bucket, prefix)
    rows, verdict = checked_rows(lines, pick, C.STUDENT_COLUMNS)
    append_table(rows, table)
    return {**pick, **verdict}


def live_version(objects: DataFrame, name: str, bucket: str = BUCKET) -> dict:
    row = (objects.where((F.col("bucket") == bucket) & (F.col("name") == name) & L.is_live())
           .agg(F.max_by(F.struct("object_id", "name"), F.struct("generation", "object_id")).alias("p")).first())
    if row is None or row["p"] is None:
        raise LoadFailed(f"no live version of {bucket}/{name}")
    return row["p"].asDict()


def refresh_table(spark: SparkSession, objects: DataFrame, lines: DataFrame, table: str, name: str,
                  columns, bucket: str = BUCKET) -> dict:
    """Replace ``table`` with the rows of the live version of ``name``.

    Creates the table if missing. An invalid or missing object raises
    ``LoadFailed`` and the old contents stay whole.
    """
    ensure_table(spark, table, schema_of(columns))
    pick = live_version(objects, name, bucket)
    rows, verdict = checked_rows(lines, pick, columns)
    replace_table(rows, table)
    return {**pick, **verdict}


REPORT_SCHEMAS = {
    "student_avg_metrics": T.StructType([
        T.StructField("student_id", T.StringType()),
        T.StructField("avg_study_hours_per_student", T.DoubleType()),
        T.StructField("avg_attendance_per_student", T.DoubleType()),
        T.StructField("avg_sleep_hours_per_student", T.DoubleType())]),
    "top_3_salary": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("dept", T.StringType()),
        T.StructField("salary", T.LongType())]),
}


def refresh_reports(spark: SparkSession, objects: DataFrame, lines: DataFrame, database: str) -> None:
    """The daily refresh: replace both base tables, then append both reports.

    Base tables: ``<db>.student_habits_performance`` and ``<db>.employees``.
    Reports: ``<db>.student_avg_metrics`` and ``<db>.top_3_salary``,
    created when missing and never cleared. If either load fails, no
    report is appended.
    """
    for name, schema in REPORT_SCHEMAS.items():
        ensure_table(spark, f"{database}.{name}", schema)
    students = f"{database}.student_habits_performance"
    employees = f"{database}.employees"
    refresh_table(spark, objects, lines, students, STUDENT_FIXED_NAME, C.STUDENT_COLUMNS)
    refresh_table(spark, objects, lines, employees, EMPLOYEE_FIXED_NAME, C.EMPLOYEE_COLUMNS)
    append_table(student_averages(spark.table(students)), f"{database}.student_avg_metrics")
    append_table(top_salaries(spark.table(employees)), f"{database}.top_3_salary")


def load_all_once(spark: SparkSession, objects: DataFrame, lines: DataFrame, table: str, rejects: str,
                  bucket: str = BUCKET, prefix: str = STUDENT_PREFIX) -> None:
    """Backfill every listed object once; invalid objects go to ``rejects``.

    Objects that an earlier run has loaded or rejected are left out.
    """
    listed = L.list_objects(objects, bucket, prefix).select("object_id", "name")
    listed = not_recorded(not_recorded(listed, table, "source_object_id"), rejects, "object_id")
    checked = CheckedObjects(listed, lines, C.STUDENT_COLUMNS)
    bad = checked.verdicts.where(~F.col("valid")).join(listed, "object_id").select("object_id", "name", "reason").checkpoint()
    append_table(checked.valid_rows().withColumnRenamed("object_id", "source_object_id")
                 .select(*[n for n, _ in C.STUDENT_COLUMNS], "source_object_id"), table)
    append_table(bad, rejects)


def not_recorded(objects: DataFrame, table: str, column: str) -> DataFrame:
    """The objects whose id is not yet in ``column`` of ``table``."""
    spark = objects.sparkSession
    if not spark.catalog.tableExists(table):
        return objects
    return objects.join(spark.table(table).select(F.col(column).alias("object_id")).distinct(), "object_id", "left_anti")


def replay_daily(objects: DataFrame, lines: DataFrame, first_day: dt.date, last_day: dt.date,
                 bucket: str = BUCKET, prefix: str = STUDENT_PREFIX) -> DataFrame:
    """Versions the daily newest-file load appended, with days and rows.

    Day D's run happens at D + 1 day, 00:00 UTC. Only valid picks append.
    """
    spark = objects.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")) \
        .withColumn("run_at", F.to_timestamp(F.date_add("day", 1)))
    picks = choice_as_of(objects, days, "run_at", "day", bucket, prefix)
    per_version = picks.groupBy("object_id", "name").agg(F.count(F.lit(1)).alias("times_appended"))
    chosen_objects = objects.join(per_version.select("object_id"), "object_id", "left_semi")
    verdicts = object_validity(chosen_objects, lines, C.STUDENT_COLUMNS).where("valid")
    out = per_version.join(verdicts.select("object_id", "data_lines"), "object_id", "inner")
    return out.select("object_id", "name", F.col("times_appended").cast("bigint"),
                      (F.col("data_lines") * F.col("times_appended")).cast("bigint").alias("rows_appended"))


def upsert_exports(spark: SparkSession, objects: DataFrame, lines: DataFrame, table: str, skipped: str,
                   bucket: str = BUCKET, prefix: str = EXPORT_PREFIX) -> None:
    """Merge employee exports into ``table`` keyed by user_id.

    Exports apply in order of (updated_at, name); within one export the
    highest line wins; NULL user_ids are ignored. The table keeps the
    winning line's position so that a rerun with the same exports, or a
    later run with new ones, resolves against what is already stored.
    Invalid exports are recorded in ``skipped``, once.
    """
    exports = objects.where((F.col("bucket") == bucket) & F.col("name").startswith(prefix)
                            & L.is_live() & (F.col("size_bytes") > 0)).select("object_id", "name", "updated_at")
    checked = CheckedObjects(exports, lines, C.EMPLOYEE_COLUMNS)
    rows = checked.valid_rows().where(F.col("user_id").isNotNull())
    rows = rows.join(exports, "object_id").select(
        "user_id", "full_name", "dept", "salary", "hired_on", F.col("object_id").alias("source_object_id"),
        F.col("updated_at").alias("source_updated_at"), F.col("name").alias("source_name"),
        F.col("line_no").alias("source_line_no"))
    if spark.catalog.tableExists(table):
        rows = rows.unionByName(spark.table(table))
    order = F.struct("source_updated_at", "source_name", "source_line_no")
    cols = rows.columns
    merged = rows.groupBy("user_id").agg(F.max_by(F.struct(*cols), order).alias("_w")).select("_w.*")
    replace_table(merged, table)  # writes a new version, so the old one can be read meanwhile
    bad = checked.verdicts.where(~F.col("valid")).join(exports, "object_id").select("object_id", "name", "reason")
    append_table(not_recorded(bad, skipped, "object_id").checkpoint(), skipped)


# Column types by header name for line checks; other names are text.
NAMED_TYPES = {
    "student_id": "string", "part_time_job": "string", "diet_quality": "string", "notes": "string",
    "full_name": "string", "dept": "string",
    "exercise_days": "bigint", "user_id": "bigint", "salary": "bigint",
    "hired_on": "date", "submitted_at": "timestamp",
    "study_hours_per_day": "double", "attendance_percentage": "double", "sleep_hours": "double",
    "screen_hours": "double", "exam_score": "double",
}


def _named_value_ok(name: Column, value: Column) -> Column:
    expr = None
    for n, t in NAMED_TYPES.items():
        if t == "string":
            continue
        cond = name == F.lit(n)
        expr = F.when(cond, C.value_ok(value, t)) if expr is None else expr.when(cond, C.value_ok(value, t))
    return expr.otherwise(F.lit(True))


def line_verdicts(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """``object_id, line_no, line, reason`` for every data line (reason NULL = good)."""
    _, rows = C.headers_and_rows(lines, objects, keep_line=True)
    zipped = F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("v"))
    bad_value = F.exists(zipped, lambda z: ~_named_value_ok(z["n"], z["v"]))
    reason = (F.when(F.col("n_fields") != F.size("header"), F.lit("field_count"))
              .when(bad_value, F.lit("bad_value")))
    return rows.select("object_id", "line_no", "line", reason.alias("reason"))


def quarantine_lines(spark: SparkSession, objects: DataFrame, lines: DataFrame, quarantine: str, accepted: str,
                     bucket: str = BUCKET, prefixes=(STUDENT_PREFIX, EMPLOYEE_PREFIX)) -> None:
    """Write bad lines with reasons to ``quarantine`` and good lines to ``accepted``, in one pass."""
    listed = L.candidates(objects, bucket, list(prefixes)).where(L.is_live()).select("object_id")
    verdicts = line_verdicts(listed, lines)
    judged = route(verdicts, [("accepted", F.col("reason").isNull())], "quarantine")
    write_branches(judged, {"accepted": (accepted, verdicts.drop("reason").schema), "quarantine": (quarantine, verdicts.schema)})


def parse_lines(objects: DataFrame, lines: DataFrame, columns=C.STUDENT_COLUMNS, headers: DataFrame | None = None) -> DataFrame:
    """Typed rows mapped by header name (case-insensitive), with a bad-value count.

    Lines whose field count differs from the header's are left out. With the
    objects' stored ``headers`` the lines need no shuffle.
    """
    _, rows = C.headers_and_rows(lines, objects, headers=headers, measure=headers is not None)
    rows = rows.where(F.col("n_fields") == F.size("header"))
    typed, bad = [], []
    for n, t in columns:
        idx = F.array_position(F.col("names"), F.lit(n.lower()))
        raw = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
        val = C.parse_value(raw, t)
        typed.append(val.alias(n))
        bad.append(F.when(raw.isNotNull() & val.isNull(), F.lit(1)).otherwise(F.lit(0)))
    total = bad[0]
    for b in bad[1:]:
        total = total + b
    return rows.select("object_id", "line_no", *typed, total.cast("int").alias("bad_values"))


def infer_schemas(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Column names and inferred types of every live object with lines.

    Types: BIGINT if every non-NULL value is a 64-bit integer, else DOUBLE
    if every one is a plain decimal, else TIMESTAMP if every one is an
    instant in one of the two accepted forms, else STRING (also for a
    column without values). Only lines with the header's field count count.
    """
    live = objects.where(L.is_live()).select("object_id")
    headers, rows = C.headers_and_rows(lines, live)
    cells = (rows.where(F.col("n_fields") == F.size("header"))
             .select("object_id", F.posexplode("fields").alias("pos", "v"))
             .where(F.col("v").isNotNull()))
    stats = cells.groupBy("object_id", "pos").agg(
        F.bool_and(C.is_int_text("v")).alias("all_int"),
        F.bool_and(C.is_decimal_text("v")).alias("all_dec"),
        F.bool_and(C.is_timestamp_text("v")).alias("all_ts"))
    names = headers.select("object_id", F.posexplode("header").alias("pos", "raw"))
    out = names.join(stats, ["object_id", "pos"], "left")
    kind = (F.when(F.col("all_int"), "BIGINT").when(F.col("all_dec"), "DOUBLE")
            .when(F.col("all_ts"), "TIMESTAMP").otherwise("STRING"))
    return out.select("object_id", (F.col("pos") + 1).cast("int").alias("position"),
                      F.trim(F.col("raw")).alias("column_name"), kind.alias("inferred_type"))


EXPECTED_HEADERS = {
    STUDENT_PREFIX: [n for n, _ in C.STUDENT_COLUMNS],
    EMPLOYEE_PREFIX: [n for n, _ in C.EMPLOYEE_COLUMNS],
}


def header_drift(objects: DataFrame, lines: DataFrame, bucket: str = BUCKET,
                 expected: dict | None = None) -> DataFrame:
    """Each listed object's header against its prefix's expected columns."""
    expected = expected or EXPECTED_HEADERS
    listed = L.candidates(objects, bucket, list(expected)).where(L.is_live()).select("object_id", "name")
    headers = C.object_headers(lines, listed)
    want = None
    for prefix, cols in expected.items():
        arr = F.array(*[F.lit(c) for c in cols])
        cond = F.col("name").startswith(prefix)
        want = F.when(cond, arr) if want is None else want.when(cond, arr)
    hdr = headers.select("object_id", F.transform("names", lambda x: F.coalesce(x, F.lit(""))).alias("columns")).join(listed, "object_id")
    hdr = hdr.withColumn("_want", want)
    same_set = F.array_sort(F.array_distinct("columns")) == F.array_sort(F.array_distinct("_want"))
    return hdr.select(
        "object_id", "name", "columns",
        (F.col("columns") == F.col("_want")).alias("matches"),
        F.filter("_want", lambda x: ~F.array_contains(F.col("columns"), x)).alias("missing"),
        F.filter("columns", lambda x: ~F.coalesce(F.array_contains(F.col("_want"), x), F.lit(False))).alias("extra"),
        (same_set & (F.col("columns") != F.col("_want"))).alias("reordered"))


# ------------------------------------------------ jobs over a data folder

def _inputs(spark, d):
    return read_table(spark, d, "landing_objects"), read_table(spark, d, "landing_lines")


def load_latest_students(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """One newest-file load into ``<db>.student_habits``; the table afterwards.

    A refused load raises ``LoadFailed`` and leaves the table unchanged.
    """
    db = database_or_fresh(spark, database, "landing")
    table = f"{db}.student_habits"
    objects, lines = _inputs(spark, data_dir)
    load_latest(spark, objects, lines, table)
    return spark.table(table)


def refresh_student_habits(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = database_or_fresh(spark, database, "landing")
    table = f"{db}.student_habits_performance"
    objects, lines = _inputs(spark, data_dir)
    refresh_table(spark, objects, lines, table, STUDENT_FIXED_NAME, C.STUDENT_COLUMNS)
    return spark.table(table)


def refresh_employees(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = database_or_fresh(spark, database, "landing")
    table = f"{db}.employees"
    objects, lines = _inputs(spark, data_dir)
    refresh_table(spark, objects, lines, table, EMPLOYEE_FIXED_NAME, C.EMPLOYEE_COLUMNS)
    return spark.table(table)


def refresh_reports_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """One daily refresh; the top-3 report afterwards. A refused load raises ``LoadFailed``."""
    db = database_or_fresh(spark, database, "landing")
    refresh_reports(spark, *_inputs(spark, data_dir), db)
    return spark.table(f"{db}.top_3_salary")


def load_all_students_once(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = database_or_fresh(spark, database, "landing")
    objects, lines = _inputs(spark, data_dir)
    load_all_once(spark, objects, lines, f"{db}.students_backfill", f"{db}.students_backfill_rejects")
    return spark.table(f"{db}.students_backfill")


def replay_daily_latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    objects, lines = _inputs(spark, data_dir)
    return replay_daily(objects, lines, dt.date(2025, 6, 20), dt.date(2025, 12, 31))


def upsert_employee_exports(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = database_or_fresh(spark, database, "landing")
    objects, lines = _inputs(spark, data_dir)
    upsert_exports(spark, objects, lines, f"{db}.employees_merged", f"{db}.employee_exports_skipped")
    return spark.table(f"{db}.employees_merged").select(
        "user_id", "full_name", "dept", "salary", "hired_on", "source_object_id")


def quarantine_bad_lines(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = database_or_fresh(spark, database, "landing")
    objects, lines = _inputs(spark, data_dir)
    quarantine_lines(spark, objects, lines, f"{db}.quarantine_lines", f"{db}.accepted_lines")
    return spark.table(f"{db}.quarantine_lines")


def parse_student_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    objects, lines = _inputs(spark, data_dir)
    listed = L.list_objects(objects, BUCKET, STUDENT_PREFIX).select("object_id")
    return parse_lines(listed, lines, C.STUDENT_COLUMNS, C.stored_headers(lines, listed))


def infer_object_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    objects, lines = _inputs(spark, data_dir)
    return infer_schemas(objects, lines)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    objects, lines = _inputs(spark, data_dir)
    return header_drift(objects, lines)


# ------------------------------------------- check SQL (DuckDB dialect)
# The same parsing rules stated in DuckDB SQL: cleaned lines, comma-led
# fields (a comma is put in front of every line), unquoting, NULL for
# empty fields, header = first remaining line of an object.

def _duck_parse(v: str, t: str) -> str:
    if t == "string":
        return v
    if t == "bigint":
        return f"(CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END)"
    if t == "double":
        return f"(CASE WHEN regexp_full_match({v}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({v} AS DOUBLE) END)"
    if t == "timestamp":
        return (f"(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN try_strptime({v} || ' +0000', '%Y-%m-%d %H:%M:%S %z') "
                f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
                f"THEN try_strptime({v} || ' +0000', '%Y-%m-%dT%H:%M:%SZ %z') END)")
    if t == "date":
        return (f"(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END)")
    raise ValueError(t)


def _duck_ok(v: str, t: str) -> str:
    return "TRUE" if t == "string" else f"({v} IS NULL OR {_duck_parse(v, t)} IS NOT NULL)"


_LOADABLE_SQL = "size_bytes > 0 AND NOT regexp_matches(name, '(^|/)[_.]')"

_PARSED_CTE = r"""
WITH cl AS (
  SELECT object_id, line_no, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS text
  FROM landing_lines),
sp AS (
  SELECT object_id, line_no, line,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                                 THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS fields
  FROM cl WHERE text <> ''),
hl AS (SELECT object_id, min(line_no) AS hline FROM sp GROUP BY object_id),
h AS (SELECT sp.object_id, sp.fields AS header, list_transform(sp.fields, lambda x: lower(trim(x))) AS names
      FROM sp JOIN hl ON sp.object_id = hl.object_id AND sp.line_no = hl.hline),
d AS (SELECT sp.object_id, sp.line_no, sp.line, sp.fields, h.header, h.names
      FROM sp JOIN hl USING (object_id) JOIN h USING (object_id) WHERE sp.line_no > hl.hline)
"""


def _duck_validity(columns, name: str) -> str:
    n = len(columns)
    expected = "[" + ", ".join(f"'{c}'" for c, _ in columns) + "]"
    line_ok = " AND ".join([f"len(fields) = {n}"] + [_duck_ok(f"fields[{i + 1}]", t) for i, (_, t) in enumerate(columns)])
    return f"""
, {name} AS (
  SELECT h.object_id,
         h.names = {expected} AND coalesce(bool_and(CASE WHEN d.object_id IS NULL THEN TRUE ELSE {line_ok} END), TRUE) AS valid,
         count(d.object_id) AS data_lines
  FROM h LEFT JOIN d USING (object_id) GROUP BY h.object_id, h.names)
"""


def _duck_typed(columns, src: str = "d") -> str:
    return ", ".join(f"{_duck_parse(f'{src}.fields[{i + 1}]', t)} AS {c}" for i, (c, t) in enumerate(columns))


_STUDENT_LISTED = (f"SELECT * FROM landing_objects WHERE bucket = 'landing-zone-01' AND starts_with(name, 'students/') "
                   f"AND deleted_at IS NULL AND {_LOADABLE_SQL}")

PARSE_STUDENT_LINES_CHECK_SQL = _PARSED_CTE + f"""
, x AS (SELECT * FROM d WHERE object_id IN (SELECT object_id FROM ({_STUDENT_LISTED})) AND len(fields) = len(header)),
m AS (SELECT object_id, line_no,
  {", ".join(f"CASE WHEN coalesce(list_position(names, '{c}'), 0) > 0 THEN fields[list_position(names, '{c}')] END AS raw_{c}" for c, _ in C.STUDENT_COLUMNS)}
  FROM x)
SELECT object_id, line_no,
  {", ".join(f"{_duck_parse('raw_' + c, t)} AS {c}" for c, t in C.STUDENT_COLUMNS)},
  CAST({" + ".join(f"CAST(raw_{c} IS NOT NULL AND {_duck_parse('raw_' + c, t)} IS NULL AS INTEGER)" for c, t in C.STUDENT_COLUMNS)} AS INTEGER) AS bad_values
FROM m
"""

_NAMED_OK = "CASE " + " ".join(
    f"WHEN names[i] = '{n}' THEN {_duck_ok('fields[i]', t)}" for n, t in NAMED_TYPES.items() if t != "string") + " ELSE TRUE END"

QUARANTINE_BAD_LINES_CHECK_SQL = _PARSED_CTE + f"""
, listed AS (SELECT object_id FROM landing_objects WHERE bucket = 'landing-zone-01'
             AND (starts_with(name, 'students/') OR starts_with(name, 'employees/'))
             AND deleted_at IS NULL AND {_LOADABLE_SQL}),
v AS (SELECT object_id, line_no, line,
        CASE WHEN len(fields) <> len(header) THEN 'field_count'
             WHEN list_bool_or(list_transform(range(1, len(fields) + 1), lambda i: NOT ({_NAMED_OK}))) THEN 'bad_value'
        END AS reason
      FROM d WHERE object_id IN (SELECT object_id FROM listed))
SELECT object_id, line_no, line, reason FROM v WHERE reason IS NOT NULL
"""

CSV_HEADER_DRIFT_CHECK_SQL = _PARSED_CTE + f"""
, listed AS (SELECT object_id, name,
               CASE WHEN starts_with(name, 'students/') THEN {"[" + ", ".join(f"'{c}'" for c, _ in C.STUDENT_COLUMNS) + "]"}
                    ELSE {"[" + ", ".join(f"'{c}'" for c, _ in C.EMPLOYEE_COLUMNS) + "]"} END AS want
             FROM landing_objects WHERE bucket = 'landing-zone-01'
             AND (starts_with(name, 'students/') OR starts_with(name, 'employees/'))
             AND deleted_at IS NULL AND {_LOADABLE_SQL})
SELECT l.object_id, l.name, h.names AS columns, h.names = l.want AS matches,
       list_filter(l.want, lambda x: NOT list_contains(h.names, x)) AS missing,
       list_filter(h.names, lambda x: NOT coalesce(list_contains(l.want, x), FALSE)) AS extra,
       list_sort(list_distinct(h.names)) = list_sort(list_distinct(l.want)) AND h.names <> l.want AS reordered
FROM listed l JOIN h USING (object_id)
"""

INFER_OBJECT_SCHEMAS_CHECK_SQL = _PARSED_CTE + r"""
, live AS (SELECT object_id FROM landing_objects WHERE deleted_at IS NULL),
cells AS (SELECT object_id, generate_subscripts(fields, 1) AS pos, unnest(fields) AS v
          FROM d WHERE len(fields) = len(header) AND object_id IN (SELECT object_id FROM live)),
st AS (SELECT object_id, pos,
              bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS all_int,
              bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) AS all_dec,
              bool_and((regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                    OR (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                        AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS all_ts
       FROM cells WHERE v IS NOT NULL GROUP BY object_id, pos),
hn AS (SELECT object_id, generate_subscripts(header, 1) AS pos, unnest(header) AS raw
       FROM h WHERE object_id IN (SELECT object_id FROM live))
SELECT hn.object_id, CAST(hn.pos AS INTEGER) AS position, trim(hn.raw) AS column_name,
       CASE WHEN st.all_int THEN 'BIGINT' WHEN st.all_dec THEN 'DOUBLE' WHEN st.all_ts THEN 'TIMESTAMP'
            ELSE 'STRING' END AS inferred_type
FROM hn LEFT JOIN st USING (object_id, pos)
"""

_STUDENT_VALIDITY = _duck_validity(C.STUDENT_COLUMNS, "sv")
_EMPLOYEE_VALIDITY = _duck_validity(C.EMPLOYEE_COLUMNS, "ev")

LOAD_LATEST_STUDENTS_CHECK_SQL = _PARSED_CTE + _STUDENT_VALIDITY + f"""
, pick AS (SELECT object_id FROM ({_STUDENT_LISTED}) ORDER BY updated_at DESC, name ASC LIMIT 1)
SELECT {_duck_typed(C.STUDENT_COLUMNS)}
FROM d JOIN pick USING (object_id) JOIN sv USING (object_id) WHERE sv.valid
"""


def _fixed_pick(name: str) -> str:
    return (f"SELECT object_id FROM landing_objects WHERE bucket = 'landing-zone-01' AND name = '{name}' "
            f"AND deleted_at IS NULL ORDER BY generation DESC, object_id DESC LIMIT 1")


REFRESH_STUDENT_HABITS_CHECK_SQL = _PARSED_CTE + _STUDENT_VALIDITY + f"""
, pick AS ({_fixed_pick(STUDENT_FIXED_NAME)})
SELECT {_duck_typed(C.STUDENT_COLUMNS)}
FROM d JOIN pick USING (object_id) JOIN sv USING (object_id) WHERE sv.valid
"""

REFRESH_EMPLOYEES_CHECK_SQL = _PARSED_CTE + _EMPLOYEE_VALIDITY + f"""
, pick AS ({_fixed_pick(EMPLOYEE_FIXED_NAME)})
SELECT {_duck_typed(C.EMPLOYEE_COLUMNS)}
FROM d JOIN pick USING (object_id) JOIN ev USING (object_id) WHERE ev.valid
"""

REFRESH_REPORTS_CHECK_SQL = _PARSED_CTE + _STUDENT_VALIDITY + _EMPLOYEE_VALIDITY + f"""
, sp_ AS ({_fixed_pick(STUDENT_FIXED_NAME)}), ep_ AS ({_fixed_pick(EMPLOYEE_FIXED_NAME)}),
ok AS (SELECT (SELECT bool_and(valid) FROM sv WHERE object_id IN (SELECT object_id FROM sp_))
          AND (SELECT bool_and(valid) FROM ev WHERE object_id IN (SELECT object_id FROM ep_)) AS both_ok),
emp AS (SELECT {_duck_typed(C.EMPLOYEE_COLUMNS)} FROM d JOIN ep_ USING (object_id)),
top AS (SELECT user_id, dept, salary FROM (
          SELECT user_id, dept, salary, row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, user_id) AS rn
          FROM emp) WHERE rn <= 3)
SELECT user_id, dept, salary FROM top, (SELECT 1 AS k UNION ALL SELECT 2) AS runs
WHERE (SELECT coalesce(both_ok, FALSE) FROM ok)
"""

LOAD_ALL_STUDENTS_ONCE_CHECK_SQL = _PARSED_CTE + _STUDENT_VALIDITY + f"""
SELECT {_duck_typed(C.STUDENT_COLUMNS)}, d.object_id AS source_object_id
FROM d JOIN sv USING (object_id) WHERE sv.valid AND d.object_id IN (SELECT object_id FROM ({_STUDENT_LISTED}))
"""

REPLAY_DAILY_LATEST_LOADS_CHECK_SQL = _PARSED_CTE + _STUDENT_VALIDITY + f"""
, days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-06-21', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)) AS TIMESTAMP) AS run_naive),
runs AS (SELECT run_naive, epoch_us(run_naive) AS run_us FROM days),
cands AS (SELECT * FROM landing_objects WHERE bucket = 'landing-zone-01' AND starts_with(name, 'students/') AND {_LOADABLE_SQL}),
hits AS (SELECT r.run_us, c.object_id, c.name,
                row_number() OVER (PARTITION BY r.run_us ORDER BY c.updated_at DESC, c.name ASC) AS rn
         FROM runs r JOIN cands c ON epoch_us(c.updated_at) <= r.run_us
              AND (c.deleted_at IS NULL OR epoch_us(c.deleted_at) > r.run_us)),
picked AS (SELECT object_id, name, count(*) AS times_appended FROM hits WHERE rn = 1 GROUP BY object_id, name)
SELECT p.object_id, p.name, p.times_appended, sv.data_lines * p.times_appended AS rows_appended
FROM picked p JOIN sv USING (object_id) WHERE sv.valid
"""

UPSERT_EMPLOYEE_EXPORTS_CHECK_SQL = _PARSED_CTE + _EMPLOYEE_VALIDITY + f"""
, ex AS (SELECT object_id, name, updated_at FROM landing_objects WHERE bucket = 'landing-zone-01'
         AND starts_with(name, 'employees/export_') AND deleted_at IS NULL AND size_bytes > 0),
r AS (SELECT {_duck_typed(C.EMPLOYEE_COLUMNS)}, d.object_id AS source_object_id, ex.updated_at, ex.name, d.line_no
      FROM d JOIN ex USING (object_id) JOIN ev USING (object_id) WHERE ev.valid),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, name DESC, line_no DESC) AS rn
      FROM r WHERE user_id IS NOT NULL)
SELECT user_id, full_name, dept, salary, hired_on, source_object_id FROM w WHERE rn = 1
"""
