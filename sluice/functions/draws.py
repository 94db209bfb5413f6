"""Repeatable integer draws.

A draw depends only on a key and a seed, never on partitioning, task
order or reruns: the first 8 hex digits of MD5("<seed>:<key>") read as an
unsigned 32-bit integer h, mapped to ``lo + h mod (hi - lo + 1)`` so both
ends are possible. Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_prefix_value(key, seed: int | str = 0) -> Column:
    """Value of the first 8 hex digits of MD5('<seed>:<key>') as BIGINT."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def draw_int(key, lo: int, hi: int, seed: int | str = 0) -> Column:
    """A repeatable draw in ``lo..hi`` (both included) for each key."""
    if hi < lo:
        raise ValueError("hi must be >= lo")
    span = hi - lo + 1
    return (F.lit(lo).cast("bigint") + F.pmod(hash_prefix_value(key, seed), F.lit(span).cast("bigint"))).cast("bigint")
