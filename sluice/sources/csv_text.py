"""CSV parsing of stored text lines, entirely in Spark SQL expressions.

The landing store keeps every CSV object as rows ``(object_id, line_no,
line)``. This module turns those rows into fields and typed values:

* a trailing CR and a leading byte-order mark are removed, empty lines
  are skipped, and the first remaining line of an object is its header;
* fields are comma-separated; a field wholly enclosed in double quotes is
  unquoted (a doubled quote inside stands for one quote); other text is
  kept as it is; an empty field, quoted or not, is NULL;
* typed values follow strict text rules (64-bit integers, plain decimals,
  ``YYYY-MM-DD HH:MM:SS`` / ``YYYY-MM-DDTHH:MM:SSZ`` UTC instants and
  ``YYYY-MM-DD`` dates); a value that breaks its rule is "bad".

Splitting is one linear regular-expression pass per line, so long lines
(notes of thousands of characters) cost no more than their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small, spread
from ..session import checkpoint_root

# One CSV field: a fully quoted field followed by a comma or the end, or
# any run of non-comma text. The look-behind anchors each field at the
# start of the line or right after a comma. Possessive quantifiers keep
# the matcher iterative over runs of text, so a quoted field of any
# length cannot exhaust the stack. \z is the very end; $ would also match
# before a line terminator there.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'

INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TS_SPACE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TS_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Column layouts of the two base tables, in table order.
STUDENT_COLUMNS = (
    ("student_id", "string"),
    ("study_hours_per_day", "double"),
    ("attendance_percentage", "double"),
    ("sleep_hours", "double"),
    ("screen_hours", "double"),
    ("part_time_job", "string"),
    ("exercise_days", "bigint"),
    ("diet_quality", "string"),
    ("exam_score", "double"),
    ("submitted_at", "timestamp"),
    ("notes", "string"),
)
EMPLOYEE_COLUMNS = (
    ("user_id", "bigint"),
    ("full_name", "string"),
    ("dept", "string"),
    ("salary", "bigint"),
    ("hired_on", "date"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(line) -> Column:
    """Line text without a trailing CR and without a leading U+FEFF."""
    no_cr = F.regexp_replace(_col(line), r"\r\z", "")
    return F.regexp_replace(no_cr, "^\ufeff", "")


def has_text(line) -> Column:
    """Something is left of the line once it is cleaned."""
    return ~_col(line).isin("", "\r", "\ufeff", "\ufeff\r")


def split_fields(text) -> Column:
    """ARRAY<STRING> of the unquoted fields of one CSV line."""
    raw = F.regexp_extract_all(_col(text), F.lit(FIELD_PATTERN), 1)

    def one(x: Column) -> Column:
        body = F.substring(x, F.lit(2), F.length(x) - 2)
        value = F.when(x.rlike(QUOTED_PATTERN), F.regexp_replace(body, '""', '"')).otherwise(x)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, one)


def header_names(fields) -> Column:
    """Header fields with outer spaces removed and lower-cased."""
    return F.transform(_col(fields), lambda x: F.lower(F.trim(x)))


# ---------------------------------------------------------------- typing

def is_int_text(v) -> Column:
    c = _col(v)
    return c.rlike(INT_PATTERN) & c.try_cast("bigint").isNotNull()


def is_decimal_text(v) -> Column:
    c = _col(v)
    return c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull()


def parse_timestamp_text(v) -> Column:
    c = _col(v)
    return (F.when(c.rlike(TS_SPACE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(c.rlike(TS_ISO_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))


def is_timestamp_text(v) -> Column:
    return parse_timestamp_text(v).isNotNull()


def parse_date_text(v) -> Column:
    c = _col(v)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def parse_value(v, dtype: str) -> Column:
    """Typed value of one field text, NULL when the text breaks the rule."""
    c = _col(v)
    if dtype == "string":
        return c
    if dtype == "bigint":
        return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))
    if dtype == "double":
        return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    if dtype == "timestamp":
        return parse_timestamp_text(c)
    if dtype == "date":
        return parse_date_text(c)
    raise ValueError(f"unsupported type {dtype}")


def value_ok(v, dtype: str) -> Column:
    """True when the field is NULL or parses as ``dtype``."""
    c = _col(v)
    return c.isNull() | parse_value(c, dtype).isNotNull()


# ------------------------------------------------------ object structure

def object_headers(lines: DataFrame, objects: DataFrame | None = None, measure: bool = True) -> DataFrame:
    """The header of each object: its first line that isn't empty once cleaned.

    Found by a partial aggregation, so an object holding a large share of
    all lines does not land in one task. Only the headers are cleaned.
    """
    if objects is not None:
        ids = objects.select("object_id").distinct()
        lines = lines.join(broadcast_if_small(ids) if measure else ids, "object_id", "left_semi")
    return (lines.where(has_text("line")).groupBy("object_id")
            .agg(F.min_by("line", "line_no").alias("header_text"), F.min("line_no").alias("header_line_no"))
            .withColumn("header_text", clean_text("header_text"))
            .withColumn("header", split_fields("header_text"))
            .withColumn("names", header_names("header")))


def stored_headers(lines: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """``object_headers``, computed once."""
    checkpoint_root(lines.sparkSession)
    return object_headers(lines, objects).checkpoint()


def headers_and_rows(lines: DataFrame, objects: DataFrame | None = None, keep_line: bool = False,
                     with_header: bool = True, headers: DataFrame | None = None,
                     measure: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split cleaned lines into one header per object and the data rows.

    ``headers``: ``object_id, header_line_no, header_text, header`` (raw
    unquoted fields) and ``names`` (trimmed, lower-case).
    ``rows``: ``object_id, line_no, text, fields, n_fields`` for every data
    line, joined with its object's ``header`` and ``names`` unless
    ``with_header`` is false. The headers are stored first: there is one per
    object, so the lines rarely need a shuffle to meet them. ``headers`` that
    an earlier call has stored can be given instead of ``objects``. Without
    ``measure`` no job runs here, and execution decides how the lines meet them.
    """
    if headers is None:
        headers = stored_headers(lines, objects) if measure else object_headers(lines, objects, measure=False)
    # Lines are cleaned once they have met a header, so those of other objects cost little.
    filled = spread(lines).where(has_text("line")).select("object_id", "line_no", "line")
    found = headers.select("object_id", "header_line_no", *(["header", "names"] if with_header else []))
    joined = filled.join(broadcast_if_small(found) if measure else found, "object_id")
    rows = (joined.where(F.col("line_no") > F.col("header_line_no"))
            .select("object_id", "line_no", *(["line"] if keep_line else []), clean_text("line").alias("text"), *found.columns[1:])
            .withColumn("fields", split_fields("text"))
            .withColumn("n_fields", F.size("fields"))
            .drop("header_line_no"))
    return headers, rows


def positional_values(columns=STUDENT_COLUMNS, fields: str = "fields") -> list[Column]:
    """Typed columns taken from ``fields`` by position."""
    return [parse_value(F.try_element_at(F.col(fields), F.lit(i + 1)), t).alias(n) for i, (n, t) in enumerate(columns)]


def positional_line_ok(columns=STUDENT_COLUMNS, fields: str = "fields") -> Column:
    """The line has exactly ``len(columns)`` fields and every value parses."""
    checks = [F.size(F.col(fields)) == len(columns)]
    for i, (_, t) in enumerate(columns):
        if t != "string":
            checks.append(value_ok(F.try_element_at(F.col(fields), F.lit(i + 1)), t))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def expected_header(columns=STUDENT_COLUMNS) -> Column:
    return F.array(*[F.lit(n) for n, _ in columns])


def validate_objects(headers: DataFrame, rows: DataFrame, columns=STUDENT_COLUMNS) -> DataFrame:
    """Whole-object validity for positional loads.

    One row per object with a header: ``object_id, valid, reason,
    data_lines``. ``reason`` is NULL when valid, else ``header``,
    ``field_count`` or ``bad_value`` (the first rule broken).
    """
    n = len(columns)
    per_line = rows.select(
        "object_id",
        (F.col("n_fields") == n).alias("count_ok"),
        F.when(F.col("n_fields") == n, positional_line_ok(columns)).otherwise(F.lit(True)).alias("values_ok"),
    )
    agg = per_line.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.bool_and("count_ok").alias("counts_ok"),
        F.bool_and("values_ok").alias("all_values_ok"),
    )
    hdr_ok = F.col("names") == expected_header(columns)
    # both sides hold one row per object
    out = headers.select("object_id", hdr_ok.alias("header_ok")).join(agg, "object_id", "left")
    reason = (F.when(~F.col("header_ok"), "header")
              .when(~F.coalesce(F.col("counts_ok"), F.lit(True)), "field_count")
              .when(~F.coalesce(F.col("all_values_ok"), F.lit(True)), "bad_value"))
    return out.select("object_id", reason.isNull().alias("valid"), reason.alias("reason"),
                      F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"))


def typed_rows(rows: DataFrame, columns=STUDENT_COLUMNS, keep=("object_id", "line_no")) -> DataFrame:
    return rows.select(*keep, *positional_values(columns))
