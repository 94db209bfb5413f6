"""The newest-file load over real files, and its incremental alternative.

``load_latest_file`` appends the most recently modified CSV under a
prefix to a table: it has no memory, so a rerun with no new file appends
the same file again and a file that arrived between two runs behind a
newer one is never loaded. ``streaming.files.ingest_new_files`` is the
alternative that loads every new file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import append_table, table_exists
from ..sources import landing as L
from ..sources.files import escape_glob, latest_file, read_csv


def load_latest_file(spark: SparkSession, root: str, prefix: str, table: str) -> str:
    """Append the newest file under ``root/prefix`` to ``table``; return its path.

    The table is created from the file's inferred schema when missing;
    an existing table's schema is used to read the file, so a value that
    does not fit its column fails the load before anything is written.
    """
    path = latest_file(spark, root, prefix)
    schema = spark.table(table).schema if table_exists(spark, table) else None
    df = read_csv(spark, escape_glob(path), schema)
    df.write.format("noop").mode("overwrite").save()  # strict parse of every column before writing
    append_table(df, table)
    return path


def mark_newest(files: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Add ``newest``: whether the newest-file load of ``bucket`` and ``prefix`` would choose the file.

    ``files`` has ``object_id``, ``bucket``, ``name``, ``size_bytes`` and
    ``modified_at``. Of equally new files the smallest name, then the smallest
    id is chosen.
    """
    order = F.struct((-F.unix_micros("modified_at")).alias("age"), "name", "object_id")
    candidates = files.where((F.col("bucket") == bucket) & L.under_prefix(prefix) & L.is_loadable())
    chosen = candidates.agg(F.min_by("object_id", order)).first()[0]
    return files.withColumn("newest", F.lit(False) if chosen is None else F.col("object_id") == chosen)
