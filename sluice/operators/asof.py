"""Stabbing queries: the best interval containing each point in time.

Given intervals ``[start, end)`` (``end`` NULL means open-ended) carrying a
sortable payload, and points ``t``, find for every point the minimum
payload among the intervals that contain it.

Each interval is cut into its canonical dyadic blocks (at most two per
level of a binary hierarchy over 64-bit microsecond times), and the
payloads are pre-aggregated per block. A point meets exactly one block
per level, so it needs only one equi-join against the pre-aggregated
blocks and one grouped minimum: no range join, no cross product, and the
work grows with ``intervals * levels + points * levels``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LEVELS = 62  # block sizes 2^0 .. 2^61 microseconds cover any instant since 1970
OPEN_END = (1 << 62) - 1


def _shr(x: Column, k: Column) -> Column:
    """Floor division of a BIGINT by 2^k, with k a column."""
    return F.call_function("shiftright", x, k)


def _blocks(start: Column, end: Column) -> Column:
    """ARRAY<STRUCT<lvl INT, blk BIGINT>> of the canonical blocks of [start, end)."""
    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))

    def at_level(k: Column) -> Column:
        lo = -_shr(-start, k)              # first block fully inside (ceil)
        hi = _shr(end, k) - 1              # last block fully inside (floor)
        plo = -_shr(-start, k + 1)
        phi = _shr(end, k + 1) - 1

        def parent_inside(j: Column) -> Column:
            p = F.shiftright(j, 1)
            return (p >= plo) & (p <= phi)

        left = F.when((lo <= hi) & ~parent_inside(lo), F.struct(k.alias("lvl"), lo.alias("blk")))
        right = F.when((hi > lo) & ~parent_inside(hi), F.struct(k.alias("lvl"), hi.alias("blk")))
        return F.array(left, right)

    nested = F.transform(levels, at_level)
    return F.filter(F.flatten(nested), lambda s: s.isNotNull())


def stab_min(intervals: DataFrame, points: DataFrame, start: str, end: str, payload: str,
             t: str, point_key: str) -> DataFrame:
    """Minimum ``payload`` of the intervals containing each point.

    ``intervals`` has TIMESTAMP columns ``start``/``end`` and an orderable
    ``payload``; ``points`` has a TIMESTAMP ``t`` and a unique ``point_key``.
    Returns ``point_key, payload`` for every point that some interval
    contains (a point outside every interval has no row).
    """
    s = F.unix_micros(F.col(start))
    e = F.coalesce(F.unix_micros(F.col(end)), F.lit(OPEN_END).cast("bigint"))
    pieces = (intervals.where(F.col(start).isNotNull() & (e > s))
              .select(F.explode(_blocks(s, e)).alias("b"), F.col(payload).alias("_payload"))
              .select(F.col("b.lvl").alias("lvl"), F.col("b.blk").alias("blk"), "_payload")
              .groupBy("lvl", "blk").agg(F.min("_payload").alias("_payload")))
    tm = F.unix_micros(F.col(t))
    probes = (points.where(F.col(t).isNotNull())
              .select(point_key, F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("lvl"), tm.alias("_tm"))
              .select(point_key, "lvl", _shr(F.col("_tm"), F.col("lvl")).alias("blk")))
    hits = probes.join(pieces, ["lvl", "blk"])
    return hits.groupBy(point_key).agg(F.min("_payload").alias(payload))
