"""Taking in whole landing-store listings: every object to its table, bad lines aside.

* ``take_in``       -- students, employees and rejected lines in one pass, with counts per object and run
* ``load_growing``  -- one student table that gains a column whenever a file brings a new one
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.routing import route
from ..operators.tables import append_table, database_or_fresh, ensure_table, write_branches
from ..sources import csv_text as C
from ..sources import landing as L
from ..sources.dataset import read_table
from .landing import BUCKET, STUDENT_PREFIX
from .loads import (_LOADABLE_SQL, _PARSED_CTE, _STUDENT_LISTED, EMPLOYEE_PREFIX, _duck_ok, _duck_parse, not_recorded, schema_of)

INTAKES = {"students": (STUDENT_PREFIX, C.STUDENT_COLUMNS), "employees": (EMPLOYEE_PREFIX, C.EMPLOYEE_COLUMNS)}


def text_by_name(name: str) -> Column:
    """The text below the first header field of that name; NULL without one."""
    return F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1)


def value_by_name(name: str, kind: str = "string") -> Column:
    """The typed value below the first header field of that name; NULL without one or if the text breaks its rule."""
    return C.parse_value(text_by_name(name), kind)


def _breaks_a_type(columns) -> Column:
    """Whether any value breaks the type of its column; columns without a type take any text.

    Rows hold each column's ``<name>_text`` and typed value; only a header that repeats a name has cells besides these.
    """
    typed = [(name, kind) for name, kind in columns if kind != "string"]
    cells = F.arrays_zip(F.col("names").alias("name"), F.col("fields").alias("value"))
    any_cell = F.exists(cells, lambda cell: F.coalesce(*[
        F.when(cell["name"] == name, ~C.value_ok(cell["value"], kind)) for name, kind in typed], F.lit(False)))
    lost = F.greatest(*[F.col(name).isNull() & F.col(f"{name}_text").isNotNull() for name, _ in typed])
    return F.when(F.size(F.array_distinct("names")) < F.size("names"), any_cell).otherwise(lost)


def take_in(objects: DataFrame, lines: DataFrame, database: str, run_id: str, start: dt.datetime, end: dt.datetime,
            bucket: str = BUCKET) -> None:
    """Load all live objects of ``bucket`` in one pass over their lines.

    Student and employee lines are appended to ``student_habits`` and
    ``employees``, by header name; lines that break their header's field count
    or a column's type go to ``quarantine`` as they are. ``intake_objects``
    gets a row per object and ``intake_runs`` one for the run, whose figures are
    gathered while the rows are written. Running an id again replaces its rows.
    """
    spark = objects.sparkSession
    live = objects.where((F.col("bucket") == bucket) & L.is_live())
    live = route(live, [(name, L.under_prefix(prefix) & L.is_loadable()) for name, (prefix, _) in INTAKES.items()], "ignored", "target")
    live = live.select("object_id", "name", "target")
    wanted = live.where("target != 'ignored'").select("object_id", "target")
    _, rows = C.headers_and_rows(lines, wanted, keep_line=True)
    rows = rows.join(broadcast_if_small(wanted), "object_id")
    kinds = dict(column for _, columns in INTAKES.values() for column in columns)
    # Texts are looked up once each, before any is parsed: with a lookup for every use of a text, the
    # generated code is a method too long for the JVM to compile, and runs many times slower.
    rows = rows.withColumns({f"{name}_text": text_by_name(name) for name in kinds})
    rows = rows.withColumns({name: C.parse_value(f"{name}_text", kind) for name, kind in kinds.items()})

    wrong_type = F.coalesce(*[F.when(F.col("target") == name, _breaks_a_type(columns)) for name, (_, columns) in INTAKES.items()])
    reason = F.when(F.col("n_fields") != F.size("names"), "field_count").when(wrong_type, "bad_value")
    judged = route(rows.withColumn("reason", reason), [("quarantine", F.col("reason").isNotNull()),
                                                       ("students", F.col("target") == "students")], "employees")
    typed = judged.select("branch", "object_id", "line_no", "line", "reason", *kinds)
    counts = Observation()
    rejected = F.count_if(F.col("branch") == "quarantine")
    observed = typed.observe(counts, F.count(F.lit(1)).alias("rows_read"), rejected.alias("rows_rejected"))
    source = [("object_id", "bigint"), ("line_no", "int")]
    tables = {"students": (f"{database}.student_habits", schema_of([*C.STUDENT_COLUMNS, *source])),
              "employees": (f"{database}.employees", schema_of([*C.EMPLOYEE_COLUMNS, *source])),
              "quarantine": (f"{database}.quarantine", schema_of([*source, ("line", "string"), ("reason", "string")]))}
    write_branches(observed, tables, run=run_id)

    interval = [F.lit(start).alias("interval_start"), F.lit(end).alias("interval_end")]
    written = [spark.table(table).where(F.col("run") == run_id).select("object_id", F.lit(branch == "quarantine").alias("bad"))
               for branch, (table, _) in tables.items()]
    per_object = written[0].union(written[1]).union(written[2]).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("bad")).alias("rows_loaded"), F.count_if("bad").alias("rows_rejected"))
    report = live.withColumnRenamed("target", "branch").join(per_object, "object_id", "left").na.fill(0)
    _record(report.select(*interval, "object_id", "name", "branch", "rows_read", "rows_loaded", "rows_rejected"), f"{database}.intake_objects", run_id)
    found = counts.get
    totals = spark.range(1).select(*interval, F.lit(found["rows_read"]).alias("rows_read"), F.lit(found["rows_rejected"]).alias("rows_rejected"))
    _record(totals, f"{database}.intake_runs", run_id)


def _record(rows: DataFrame, table: str, run_id: str) -> None:
    """Store a run's records; running it again replaces them."""
    write_branches(rows.withColumn("records", F.lit("all")), {"all": (table, rows.schema)}, run=run_id, label="records")


def load_growing(objects: DataFrame, lines: DataFrame, table: str, bucket: str = BUCKET, prefix: str = STUDENT_PREFIX) -> None:
    """Append all listed objects that ``table`` doesn't hold yet, adding the columns it lacks.

    Known columns keep their types, and a value that breaks its type is NULL;
    every other header name becomes a text column, NULL in earlier rows. Lines
    with another number of fields than their header are left out.
    """
    spark = objects.sparkSession
    keys = [("object_id", "bigint"), ("line_no", "int")]
    ensure_table(spark, table, schema_of([*keys, *C.STUDENT_COLUMNS]))
    listed = not_recorded(L.list_objects(objects, bucket, prefix).select("object_id"), table, "object_id")
    headers, rows = C.headers_and_rows(lines, listed)
    # A table's columns must fit on the driver anyway; the distinct names are all that is collected.
    names = headers.select(F.explode("names").alias("name")).where("name != ''").distinct().collect()
    known = dict([*keys, *C.STUDENT_COLUMNS])
    held = {field.name.lower() for field in spark.table(table).schema}
    extra = sorted({row["name"] for row in names} - known.keys())
    quoted = {name: "`" + name.replace("`", "``") + "`" for name in extra}
    missing = [f"{quoted[name]} STRING" for name in extra if name not in held]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
    values = {name: value_by_name(name, kind) for name, kind in C.STUDENT_COLUMNS} | {name: value_by_name(name) for name in extra}
    absent = [field.name for field in spark.table(table).schema if field.name.lower() not in values and field.name not in dict(keys)]
    append_table(rows.where(F.col("n_fields") == F.size("names")).select(
        "object_id", "line_no", *[value.alias(name) for name, value in values.items()],
        *[F.lit(None).cast("string").alias(name) for name in absent]), table)


# ------------------------------------------------ jobs over a data folder

def intake_landing_store(spark: SparkSession, data_dir: str, database: str | None = None, run_id: str | None = None,
                         interval: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """One intake of the whole listing; the counts of its objects. Without an interval the run is a manual one, now."""
    db = database_or_fresh(spark, database, "intake")
    now = dt.datetime.now(dt.timezone.utc)
    run_id = run_id or f"manual__{now:%Y-%m-%dT%H-%M-%S.%f}"
    take_in(read_table(spark, data_dir, "landing_objects"), read_table(spark, data_dir, "landing_lines"), db, run_id, *(interval or (now, now)))
    return spark.table(f"{db}.intake_objects").where(F.col("run") == run_id).select(
        "object_id", "name", "branch", "rows_read", "rows_loaded", "rows_rejected")


def load_students_growing_table(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    table = f"{database_or_fresh(spark, database, 'growing')}.students"
    load_growing(read_table(spark, data_dir, "landing_objects"), read_table(spark, data_dir, "landing_lines"), table)
    rows = spark.table(table)
    campus = F.col("campus") if "campus" in rows.columns else F.lit(None).cast("string").alias("campus")
    return rows.select("object_id", "line_no", *[name for name, _ in C.STUDENT_COLUMNS], campus)


# ------------------------------------------- check SQL (DuckDB dialect)

def _duck_bad(columns) -> str:
    cases = " ".join(f"WHEN names[i] = '{name}' THEN NOT ({_duck_ok('fields[i]', kind)})" for name, kind in columns if kind != "string")
    return f"coalesce(list_bool_or(list_transform(range(1, len(fields) + 1), lambda i: CASE {cases} ELSE FALSE END)), FALSE)"


INTAKE_CHECK_SQL = _PARSED_CTE + f"""
, live AS (SELECT object_id, name,
             CASE WHEN starts_with(name, 'students/') AND {_LOADABLE_SQL} THEN 'students'
                  WHEN starts_with(name, 'employees/') AND {_LOADABLE_SQL} THEN 'employees' ELSE 'ignored' END AS branch
           FROM landing_objects WHERE bucket = 'landing-zone-01' AND deleted_at IS NULL),
j AS (SELECT d.object_id, len(fields) <> len(names) OR CASE WHEN branch = 'students' THEN {_duck_bad(C.STUDENT_COLUMNS)}
                                                            ELSE {_duck_bad(C.EMPLOYEE_COLUMNS)} END AS bad
      FROM d JOIN live USING (object_id) WHERE branch <> 'ignored')
SELECT l.object_id, l.name, l.branch, count(j.bad) AS rows_read, count(j.bad) FILTER (NOT j.bad) AS rows_loaded,
       count(j.bad) FILTER (j.bad) AS rows_rejected
FROM live l LEFT JOIN j USING (object_id) GROUP BY ALL
"""

GROWING_TABLE_CHECK_SQL = _PARSED_CTE + f"""
, x AS (SELECT *, {", ".join(f"CASE WHEN coalesce(list_position(names, '{name}'), 0) > 0 THEN fields[list_position(names, '{name}')] END AS raw_{name}"
                              for name in [*(name for name, _ in C.STUDENT_COLUMNS), "campus"])}
        FROM d WHERE object_id IN (SELECT object_id FROM ({_STUDENT_LISTED})) AND len(fields) = len(header))
SELECT object_id, line_no, {", ".join(f"{_duck_parse('raw_' + name, kind)} AS {name}" for name, kind in C.STUDENT_COLUMNS)}, raw_campus AS campus
FROM x
"""
