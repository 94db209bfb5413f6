"""Polled listings of the landing store: each object is loaded once, however often it is listed.

A poll lists everything that lies in the store, so most rows of a listing were
in the one before. What has been seen is kept as state for each object, in the
query's checkpoint. State that no listing has renewed for a given time expires.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ..plans.loads import _LOADABLE_SQL, _PARSED_CTE, _STUDENT_VALIDITY, CheckedObjects, lines_of
from ..sources import csv_text as C
from ..sources import landing as L
from . import sinks
from .jobs import BUCKET, STUDENT_PREFIX, start_query


class SeenObjects(StatefulProcessor):
    """The days on which an object was listed; ``is_new`` marks the first batch that holds it.

    Days are kept as a set, so a listing that is delivered again changes nothing.
    """

    def __init__(self, expire_ms: int | None = None) -> None:
        self.expire_ms = expire_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", "days array<date>", self.expire_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = set(self.days.get()[0]) if self.days.exists() else set()
        days, name = set(before), None
        for row in rows:
            days.add(row["day"])
            name = row["name"]
        self.days.update((sorted(days),))
        yield Row(object_id=key[0], name=name, first_listed=min(days), times_listed=len(days), is_new=not before)

    def close(self) -> None:
        pass


def ingest_listings(listings: DataFrame, read_lines: Callable[[], DataFrame], target: str, checkpoint: str,
                    expire_ms: int | None = None, bucket: str = BUCKET, prefix: str = STUDENT_PREFIX) -> StreamingQuery:
    """Load every object of a stream of listings from the first listing that holds it.

    ``listings`` has the listing's ``day`` beside the object's columns. Below
    ``target`` lie ``rows`` (of valid objects), ``verdicts`` (one for each
    object, invalid ones with a reason) and ``objects`` (when and how often
    each was listed, and whether the batch was the first to hold it); see
    ``listed_objects``.
    """
    wanted = listings.where((F.col("bucket") == bucket) & L.under_prefix(prefix) & L.is_loadable()).select("object_id", "name", "day")
    seen = wanted.groupBy("object_id").transformWithState(
        SeenObjects(expire_ms), "object_id long, name string, first_listed date, times_listed long, is_new boolean",
        "Update", "ProcessingTime" if expire_ms else "None")

    spark = listings.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored first and read in the caller's session: in the stream's own one, every join and
        # aggregation below would have as many tasks as the state has partitions, however few objects are new.
        sinks.write_batch(batch, f"{target}/objects", batch_id)
        new = sinks.read_batch(spark, f"{target}/objects", batch_id).where("is_new").select("object_id", "name")
        checked = CheckedObjects(new, lines_of(read_lines(), new), C.STUDENT_COLUMNS)
        sinks.write_batch(checked.valid_rows().withColumnRenamed("object_id", "source_object_id").drop("line_no"), f"{target}/rows", batch_id)
        sinks.write_batch(checked.verdicts, f"{target}/verdicts", batch_id)

    # State of this kind is only kept in RocksDB; a query takes its settings along when it starts.
    conf, name = listings.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return start_query(seen, checkpoint, mode="update", batch_fn=per_batch)
    finally:
        conf.set(name, before)


def listed_objects(objects: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every listed object with its first day, the number of days and the rows it brought."""
    rows = verdicts.select("object_id", F.when(F.col("valid"), F.col("data_lines")).otherwise(0).alias("rows_loaded"))
    return objects.join(rows, "object_id").select("object_id", "name", "first_listed", "times_listed", "rows_loaded")


# ------------------------------------------- check SQL (DuckDB dialect)

DAILY_LISTINGS_CHECK_SQL = _PARSED_CTE + _STUDENT_VALIDITY + f"""
, days AS (SELECT CAST(unnest(generate_series(DATE '2025-06-20', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
listed AS (SELECT o.object_id, o.name, day FROM landing_objects o JOIN days
             ON epoch_us(updated_at) <= epoch_us(CAST(day + 1 AS TIMESTAMP))
            AND (deleted_at IS NULL OR epoch_us(deleted_at) > epoch_us(CAST(day + 1 AS TIMESTAMP)))
           WHERE bucket = 'landing-zone-01' AND starts_with(name, 'students/') AND {_LOADABLE_SQL})
SELECT object_id, name, min(day) AS first_listed, count(*) AS times_listed,
       coalesce((SELECT data_lines FROM sv WHERE sv.object_id = listed.object_id AND valid), 0) AS rows_loaded
FROM listed GROUP BY object_id, name
"""
