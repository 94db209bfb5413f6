"""Mix document sources so that each fills its share of the training words.

Sources get weights and share a number of words in proportion to them, but a
source is repeated at most ``MAX_REPEATS`` times; what it cannot take is
shared among the others. A source's target over its size is its repetition
rate: every document is taken floor(rate) times, and once more with a
probability equal to the fraction, drawn from a hash of the document.

Null texts have size zero; documents of a null source form a source of their
own, last in order. Repeated rows are taken alike. A source without words has
target zero and is not taken. The same documents give the same mix again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import documents, materialise, measured, packed, unpacked, words_of

WEIGHTS = (5, 2, 1)  # given to the sources in order, over and over
SHARE = 1.5  # words of the mix for each word of the input
MAX_REPEATS = 2.0
SEEDS = 16  # draws to choose from; the one whose words come nearest the target is used


def targets(sizes: DataFrame) -> DataFrame:
    """``origin``, ``source_size`` and ``target`` for each source of ``sizes`` (``origin``, ``size``).

    Sources fill up in the order of what they can take for their weight. All
    those before the first whose fair share fits are full; the rest share what
    is left. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("origin").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    room = MAX_REPEATS * F.col("source_size")
    by_room = Window.orderBy(room / F.col("weight"), F.col("origin").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)
    levels = sources.withColumn("level", F.when(level * F.col("weight") <= room, level))
    return levels.select("origin", "source_size", F.least(
        room, F.coalesce(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")).alias("target"))


def _draw(identity: Column, seed: Column) -> Column:
    """A number from 0 to 1, the same for the same document and seed."""
    return F.xxhash64(identity, seed).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _rates(sized: DataFrame) -> DataFrame:
    """For each source its target, its repetition rate and the seed of its draws."""
    goals = measured(targets(sized))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = goals.select(F.col("origin").alias("of_origin"), "source_size", "target", rate.alias("rate"))
    drawn = sized.join(goals, F.col("origin").eqNullSafe(F.col("of_origin")))
    fraction = F.col("rate") - F.floor("rate")
    words = [F.sum(F.when(_draw(F.col("identity"), F.lit(seed)) < fraction, F.col("size")).otherwise(0)) for seed in range(SEEDS)]
    missed = lambda total, seed: F.struct(F.abs(total - F.max(fraction * F.col("source_size"))).alias("by"), F.lit(seed).alias("seed"))
    return measured(drawn.groupBy("of_origin").agg(
        *[F.max(name).alias(name) for name in ("source_size", "target", "rate")],
        F.array_min(F.array(*[missed(total, seed) for seed, total in enumerate(words)]))["seed"].alias("seed")))


def _sized(docs: DataFrame, *carry: Column) -> DataFrame:
    return docs.select(*carry, F.col("source").alias("origin"), F.xxhash64("doc_id", "text").alias("identity"))


def _with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    fraction = F.col("rate") - F.floor("rate")
    once_more = (_draw(F.col("identity"), F.col("seed")) < fraction).cast("int")
    return docs.join(rates, F.col("origin").eqNullSafe(F.col("of_origin"))).withColumn(
        "copies", F.floor("rate").cast("int") + once_more)


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents: each row as often as it is taken, with its columns unchanged."""
    size = F.size(words_of(F.col("text"))).cast("long").alias("size")
    rates = _rates(materialise(_sized(docs, size)))
    taken = _with_copies(_sized(docs, packed(docs).alias("row")), rates).where("copies > 0")
    return unpacked(taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def mixing_report(docs: DataFrame) -> DataFrame:
    """For each document its size, its source's size and target, and the words that the mix takes of it."""
    sized = materialise(_sized(docs, F.col("doc_id"), F.size(words_of(F.col("text"))).cast("long").alias("size")))
    return _with_copies(sized, _rates(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing_report(documents(spark, data_dir))
