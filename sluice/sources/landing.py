"""Rules over the landing store's object listing.

A listing row is one object version: ``bucket, name, generation,
size_bytes, created_at, updated_at, deleted_at``. A version is *live*
while ``deleted_at`` is NULL. An object is *loadable* when it has content
(``size_bytes > 0``) and no ``/``-separated name segment starts with
``_`` or ``.`` (job markers such as ``_SUCCESS`` and partial uploads under
``.tmp/`` are never data). Prefix matching is plain, case-sensitive text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN_SEGMENT = r"(^|/)[_.]"


def is_live(deleted_at: str = "deleted_at") -> Column:
    return F.col(deleted_at).isNull()


def is_loadable(name: str = "name", size: str = "size_bytes") -> Column:
    return (F.col(size) > 0) & ~F.col(name).rlike(HIDDEN_SEGMENT)


def under_prefix(prefix: str, name: str = "name") -> Column:
    return F.col(name).startswith(prefix)


def top_prefix(name: str = "name") -> Column:
    """Name up to and including its first '/', or the whole name."""
    return F.regexp_extract(F.col(name), r"^[^/]*/?", 0)


def live_as_of(t) -> Column:
    """Version visible at instant ``t``: updated at or before, not yet deleted."""
    tc = F.col(t) if isinstance(t, str) else t
    return (F.col("updated_at") <= tc) & (F.col("deleted_at").isNull() | (F.col("deleted_at") > tc))


def candidates(objects: DataFrame, bucket: str, prefixes) -> DataFrame:
    """Loadable versions of ``bucket`` under any of ``prefixes`` (live or not)."""
    if isinstance(prefixes, str):
        prefixes = [prefixes]
    cond = None
    for p in prefixes:
        c = under_prefix(p)
        cond = c if cond is None else cond | c
    return objects.where((F.col("bucket") == bucket) & cond & is_loadable())


def list_objects(objects: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Live, loadable objects under a prefix, nested folders included."""
    return (candidates(objects, bucket, prefix).where(is_live())
            .select("object_id", "name", "size_bytes", "updated_at"))


def newest_order() -> Column:
    """Ascending key whose minimum is the newest version (ties: smallest name)."""
    return F.struct((-F.unix_micros("updated_at")).alias("neg_updated"), F.col("name").alias("name"))


def newest_per(df: DataFrame, keys, cols) -> DataFrame:
    """The newest row (latest updated_at, ties to smallest name) per key.

    A grouped ``min_by`` with partial aggregation: a hot key is reduced on
    the map side before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.min_by(packed, newest_order()).alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in cols])


def choose_newest(objects: DataFrame, bucket: str, prefix: str) -> dict:
    """The newest live loadable object under a prefix, as a dict.

    Raises ``ValueError`` when nothing is listed. Only one row reaches
    the driver.
    """
    listed = list_objects(objects, bucket, prefix)
    row = listed.select(F.min_by(F.struct("object_id", "name", "updated_at"), newest_order()).alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError(f"no loadable object under {bucket}/{prefix}")
    return row["p"].asDict()
