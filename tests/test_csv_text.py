"""CSV text rules on made-up lines (the values are invented for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.sources import csv_text as C


def split(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(
        C.split_fields(C.clean_text("line")).alias("f")).first().f


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", ["a", "b", "c"]),
    ("a,,c", ["a", None, "c"]),
    ('"",x', [None, "x"]),
    ("a,", ["a", None]),
    (",a", [None, "a"]),
    ('"say ""hi"", ok",2', ['say "hi", ok', "2"]),
    ('"7,5",x', ["7,5", "x"]),
    ('"abc"def,g', ['"abc"def', "g"]),
    ("a,b\r", ["a", "b"]),
    ("﻿student_id,notes", ["student_id", "notes"]),
    ("café,naïve", ["café", "naïve"]),
])
def test_split_fields(spark, line, fields):
    assert split(spark, line) == fields


def test_long_quoted_field_does_not_overflow(spark):
    note = '"' + ("word, " * 5000) + '"'
    assert split(spark, f"S1,{note},3") == ["S1", "word, " * 5000, "3"]


@pytest.mark.parametrize("text,dtype,value", [
    ("42", "bigint", 42), ("-7", "bigint", -7), ("3000000000", "bigint", 3000000000),
    ("85000.50", "bigint", None), ("x", "bigint", None), ("99999999999999999999", "bigint", None),
    ("7.5", "double", 7.5), ("7", "double", 7.0), ("7,5", "double", None), ("n/a", "double", None),
    ("7.", "double", None), (".5", "double", None),
    ("2025-09-20 10:11:12", "timestamp", dt.datetime(2025, 9, 20, 10, 11, 12)),
    ("2025-09-20T10:11:12Z", "timestamp", dt.datetime(2025, 9, 20, 10, 11, 12)),
    ("2025-09-20", "timestamp", None), ("2025-02-30 00:00:00", "timestamp", None),
    ("2025-09-20", "date", dt.date(2025, 9, 20)), ("20-09-2025", "date", None),
])
def test_parse_value(spark, text, dtype, value):
    got = spark.createDataFrame([(text,)], "v string").select(C.parse_value(F.col("v"), dtype).alias("p")).first().p
    assert got == value


def test_validate_objects(spark):
    header = ",".join(n for n, _ in C.STUDENT_COLUMNS)
    good = "S1,2.5,90,7,1.5,Yes,3,Good,71.5,2025-09-20 10:00:00,"
    lines = [(1, 1, header), (1, 2, good), (1, 3, ""), (1, 4, good),          # valid, empty line skipped
             (2, 1, header.upper().replace(",", " , ")), (2, 2, good),        # header case and spaces ignored
             (3, 1, header), (3, 2, "S1,2.5"),                                 # too few fields
             (4, 1, header), (4, 2, good.replace("2.5", "x")),                 # bad value
             (5, 1, "student_id,notes"), (5, 2, "S1,hi"),                      # wrong header
             (6, 1, header)]                                                   # header only: valid, no rows
    df = spark.createDataFrame(lines, "object_id bigint, line_no int, line string")
    headers, rows = C.headers_and_rows(df)
    got = {r.object_id: (r.valid, r.reason, r.data_lines) for r in C.validate_objects(headers, rows).collect()}
    assert got == {1: (True, None, 2), 2: (True, None, 1), 3: (False, "field_count", 1),
                   4: (False, "bad_value", 1), 5: (False, "header", 1), 6: (True, None, 0)}
