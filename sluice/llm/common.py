"""Helpers that the training-data operators share.

Operators accept documents with any extra columns. Where an operator must
carry whole rows through its own steps it packs them into one struct column,
so names of its working columns never clash with columns of the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import checkpoint_root

# Words are separated by ASCII white space only.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"

# A join side is broadcast only after its rows have been measured to be at most this large.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later steps read the stored rows, so nothing is recomputed with another
    outcome after an executor is lost. Spark removes the files when the result
    is no longer referenced and ``cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def measured(df: DataFrame) -> DataFrame:
    """Store ``df`` and mark it for broadcast if its measured size allows that.

    Larger sides are joined by a shuffle, whose skewed partitions adaptive
    execution splits.
    """
    stored = materialise(df)
    strings = [name for name, kind in stored.dtypes if kind == "string"]
    width = F.lit(16 * len(stored.columns))
    for name in strings:
        width = width + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    size = stored.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(stored) if size <= BROADCAST_MAX_BYTES else stored


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda a referenced expression would be computed again for every
    element; a bound variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES, -1))


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def unpacked(df: DataFrame, like: DataFrame, row: str = "row") -> DataFrame:
    """The rows packed in ``row``, with the columns of ``like``."""
    return df.select(*[F.col(row).getField(name).alias(name) for name in like.columns])
