"""Where rows meet: broadcast joins that are decided by a measured size, and inputs in too few parts.

A planner's estimate may be far off, and adaptive execution sees the size of a
side only after both sides have been shuffled. Where one side is known to have
few rows, such as one for each file, it is measured first; the large side then
stays where it was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df``, marked for broadcast if its rows take ``max_bytes`` at most as text.

    Measuring computes ``df`` once more, so it should be stored or cheap. A
    larger side is joined by a shuffle.
    """
    size = df.select(F.octet_length(F.to_json(F.struct("*"))).cast("long").alias("size")).agg(F.sum("size")).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def spread(stored: DataFrame) -> DataFrame:
    """Stored rows in at least as many parts as there are cores.

    One small file is read by one task, which would then also do all that
    follows. Larger inputs come in more parts and stay as they are.
    """
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(cores, *stored.columns[:2]) if stored.rdd.getNumPartitions() < cores else stored
