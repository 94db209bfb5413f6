"""Incremental ingest of new CSV files into a table, each file once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .sources import ANY_AGE


def ingest_new_files(spark: SparkSession, source_dir: str, schema: T.StructType, target_path: str,
                     checkpoint: str, sep: str = ",") -> StreamingQuery:
    """Append every new CSV file under ``source_dir`` to a Parquet folder.

    The file source records the files it has read in the checkpoint and
    the file sink commits each batch in its log, so a restart neither
    repeats nor skips a file. File age is not limited: a new file with an
    old modification time is still read. New data needs new file names. A file
    whose header differs from ``schema`` is refused.
    """
    stream = (spark.readStream.schema(schema).option("header", "true").option("sep", sep)
              .option("escape", '"').option("mode", "FAILFAST").option("enforceSchema", "false").option("maxFileAge", ANY_AGE)
              .option("recursiveFileLookup", "true").csv(source_dir))
    return (stream.writeStream.format("parquet").option("path", target_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
