"""Reading the input tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads are lazy: column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("landing_objects", "landing_lines", "student_habits", "employees", "task_runs", "number_requests")


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Dates of instants (``to_date``), day truncation and local-zone
    conversions are evaluated in the session zone; every rule here is
    stated in UTC, so the jobs fix it rather than depend on the caller.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
