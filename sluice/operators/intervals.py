"""Counting timestamped rows inside many half-open intervals.

``count_in_intervals`` answers "how many rows have ``start <= t < end``"
for every interval without a range join. With F(x) the number of rows
with ``t < x``, an interval holds ``F(end) - F(start)``. F is built from
per-day row counts (one row per calendar day, however many rows a day
holds) plus, for the few boundaries that do not fall on midnight, the
rows of that boundary's own day that precede it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def prefix_counts(points: DataFrame, t: str, boundaries: DataFrame, x: str) -> DataFrame:
    """``x, below`` where ``below`` counts the points with ``t < x``."""
    pts = points.where(F.col(t).isNotNull()).select(F.col(t).alias("_t"))
    per_day = pts.groupBy(F.date_trunc("day", "_t").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    xs = (boundaries.where(F.col(x).isNotNull()).select(F.col(x).alias("_x")).distinct()
          .withColumn("_xday", F.date_trunc("day", "_x")))
    # Whole days before each boundary's day: a running sum over a table with
    # one row per calendar day (counts) or boundary day (markers, sorted first).
    marks = xs.select(F.col("_xday").alias("_day")).distinct() \
        .select("_day", F.lit(0).cast("bigint").alias("_n"), F.lit(0).alias("_kind"))
    cal = per_day.select("_day", F.col("_n").cast("bigint"), F.lit(1).alias("_kind")).unionByName(marks)
    w = Window.orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    whole = (cal.withColumn("_whole", F.coalesce(F.sum("_n").over(w), F.lit(0)))
             .where(F.col("_kind") == 0).select(F.col("_day").alias("_xday"), "_whole"))
    # Rows of the boundary's own day that precede a boundary off midnight.
    partial_x = xs.where(F.col("_x") != F.col("_xday")).select("_x", F.col("_xday").alias("_pday"))
    partial = (pts.withColumn("_pday", F.date_trunc("day", "_t")).join(partial_x, "_pday")
               .where(F.col("_t") < F.col("_x"))
               .groupBy("_x").agg(F.count(F.lit(1)).alias("_part")))
    return (xs.join(whole, "_xday", "left").join(partial, "_x", "left")
            .select(F.col("_x").alias(x),
                    (F.coalesce(F.col("_whole"), F.lit(0)) + F.coalesce(F.col("_part"), F.lit(0))).cast("bigint").alias("below")))


def count_in_intervals(points: DataFrame, t: str, intervals: DataFrame, start: str, end: str,
                       out: str = "rows_in_interval") -> DataFrame:
    """Add ``out`` = number of points with ``start <= t < end`` to each interval."""
    bounds = intervals.select(F.col(start).alias("_b")).unionByName(intervals.select(F.col(end).alias("_b")))
    f = prefix_counts(points, t, bounds, "_b")
    fs = f.select(F.col("_b").alias(start), F.col("below").alias("_fs"))
    fe = f.select(F.col("_b").alias(end), F.col("below").alias("_fe"))
    # one row per distinct boundary on the right: as many as the intervals at most
    res = intervals.join(fs, start, "left").join(fe, end, "left")
    cnt = F.greatest(F.coalesce(F.col("_fe"), F.lit(0)) - F.coalesce(F.col("_fs"), F.lit(0)), F.lit(0))
    return res.withColumn(out, cnt.cast("bigint")).drop("_fs", "_fe")
