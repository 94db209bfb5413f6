"""Files in a landing folder: listing, newest file and CSV reads.

These work on real files under any Hadoop-compatible root. Listing uses
the ``binaryFile`` source without its ``content`` column, so only file
metadata is read. Like the object store, the listing skips files whose
names start with ``_`` or ``.`` and empty files; a prefix is plain text
relative to the root, so ``students/`` lists nested folders too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GLOB = re.compile(r"([\[\]{}*?\\])")


def _norm_root(root: str) -> str:
    return root.rstrip("/")


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``name, path, modificationTime, length`` of the files under ``prefix``.

    ``name`` is the path relative to ``root``. Missing roots raise.
    """
    base = _norm_root(root)
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
          .select("path", "modificationTime", "length"))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split(":", 1)[-1]) + "/", "")
    df = df.withColumn("name", rel).where((F.col("length") > 0) & ~F.col("name").rlike(r"(^|/)[_.]"))
    if prefix:
        df = df.where(F.col("name").startswith(prefix))
    return df.select("name", "path", "modificationTime", "length")


def mounted_path(folder: str) -> str:
    """The local path of a folder that is mounted on all machines."""
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"{folder} is not a mounted folder")
    return place.path


def list_mounted_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, modificationTime`` of all files in the folders of a mounted ``root``.

    Unlike Spark's file sources this includes empty files and names that start
    with ``_`` or ``.``. Folders are listed side by side.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["folder"]:
                paths = [os.path.join(parent, name) for parent, _, names in os.walk(folder) for name in names]
                found = [(path, status.st_size, status.st_mtime_ns // 1_000_000) for path in paths for status in [os.stat(path)]]
                yield pd.DataFrame(found, columns=["path", "length", "modified"])

    folders = [(entry.path,) for entry in os.scandir(mounted_path(root)) if entry.is_dir()]
    listed = spark.createDataFrame(folders, "folder string").mapInPandas(walk, "path string, length long, modified long")
    return listed.select("path", "length", F.timestamp_millis("modified").alias("modificationTime"))


def escape_glob(path: str) -> str:
    """Escape glob characters so a chosen file name is read literally."""
    return _GLOB.sub(r"\\\1", path)


def latest_file(spark: SparkSession, root: str, prefix: str = "") -> str:
    """Path of the most recently modified file under ``prefix`` (ties: smallest name).

    Raises ``ValueError`` when there is none. One row reaches the driver.
    """
    listed = list_files(spark, root, prefix)
    order = F.struct((-F.unix_micros("modificationTime")).alias("t"), F.col("name").alias("n"))
    row = listed.agg(F.min_by("path", order).alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError(f"no files found under {root}/{prefix}")
    return row["p"]


def widen_integers(schema: T.StructType) -> T.StructType:
    """Inferred INT columns become BIGINT, so a later file with larger values still fits."""
    fields = [T.StructField(f.name, T.LongType() if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                            else f.dataType, f.nullable) for f in schema.fields]
    return T.StructType(fields)


def csv_reader(spark: SparkSession, sep: str = ","):
    """CSV with one header row, which must name the schema's columns, doubled-quote escapes and strict parsing."""
    return (spark.read.option("header", "true").option("sep", sep).option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").option("enforceSchema", "false"))


def infer_schema(spark: SparkSession, paths, sep: str = ",") -> T.StructType:
    """Column names and types inferred from the files (one extra pass over them)."""
    df = csv_reader(spark, sep).option("inferSchema", "true").csv(paths)
    return widen_integers(df.schema)


def read_csv(spark: SparkSession, paths, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """Read CSV files with a given schema, or an inferred and widened one."""
    schema = schema or infer_schema(spark, paths, sep)
    return csv_reader(spark, sep).schema(schema).csv(paths)
