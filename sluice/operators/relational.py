"""Relational building blocks: averages, per-group numbering and top-N,
newest row per key, maxima and duplicate detection.

Every operator is skew-aware: a single key may hold a large share of all
rows, so work on a group is either pre-aggregated on the map side
(averages, newest row, distinct values), cut to N rows per map partition
before the shuffle (top-N), or spread over a range-partitioned sort
(full numbering).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_averages(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """``GROUP BY keys`` with unrounded ``avg`` per measure.

    ``measures`` maps output name to input column. NULLs are skipped, an
    all-NULL group gives NULL, NULL keys form one group and repeated rows
    all count. ``avg`` is algebraic, so a hot key is combined map-side.
    """
    return df.groupBy(*keys).agg(*[F.avg(src).cast("double").alias(out) for out, src in measures.items()])


def group_medians(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """``keys`` and the exact median of ``value``, for groups that have one.

    Equal values are counted first, so a group costs one row per distinct
    value, and these are sorted on disk rather than kept in a buffer.
    """
    group = Window.partitionBy(*keys)
    placed = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, value, F.sum("_rows").over(group.orderBy(value)).alias("_upto"), F.sum("_rows").over(group).alias("_all"))
    low = F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col(value))).cast("double")
    high = F.min(F.when(2 * F.col("_upto") > F.col("_all"), F.col(value))).cast("double")
    return placed.groupBy(*keys).agg(((low + high) / 2).alias(name))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 3,
                    rank_col: str = "_rn", keep_rank: bool = False) -> DataFrame:
    """At most ``n`` rows per group by ``row_number`` over ``order``.

    Planned as a partial ``WindowGroupLimit`` before the shuffle and a
    final one after it, so a hot group sends at most n rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))
    return out if keep_rank else out.drop(rank_col)


def dense_top_n(df: DataFrame, keys: Sequence[str], value: str, n: int = 3, rank_col: str = "rank",
                descending: bool = True) -> DataFrame:
    """Rows whose ``value`` is among the group's ``n`` best distinct values.

    NULL ranks after every value, as one more distinct value. Distinct
    values are found with a partial aggregation and ranked with a group
    limit; the (at most n per group) winners are joined back, keeping
    every tie and every repeated row.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    distinct_vals = df.select(*keys, value).distinct()
    w = Window.partitionBy(*keys).orderBy(order)
    winners = (distinct_vals.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
               .where(F.col(rank_col) <= F.lit(n)))
    key_cols = list(keys) + [value]
    # NULL-safe keys: replace NULL with a marker pair so a plain equi-join works.
    def tag(d: DataFrame) -> DataFrame:
        return d.withColumns({f"_k{i}": F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))
                              for i, c in enumerate(key_cols)})
    left = tag(df)
    right = tag(winners).select(*[f"_k{i}" for i in range(len(key_cols))], rank_col)
    joined = left.join(right, [f"_k{i}" for i in range(len(key_cols))])
    return joined.drop(*[f"_k{i}" for i in range(len(key_cols))])


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """``row_number()`` per group over ``order``, without a per-group task.

    A window would put each whole group in one task. Instead rows are
    globally sorted by ``(keys, order)`` with range partitioning (which
    splits a hot group across partitions), each row gets its position in
    its partition, and a small table of per-partition group counts turns
    positions into group-wide numbers. The sorted data is checkpointed so
    that the positions read twice are the same positions.
    """
    spark = df.sparkSession
    from ..session import checkpoint_root
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ordered = (df.repartitionByRange(n_parts, *sort_cols)
               .sortWithinPartitions(*sort_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    ordered = ordered.checkpoint(eager=True)
    tagged = ordered.withColumns({f"_g{i}": F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v"))
                                  for i, k in enumerate(keys)})
    gkeys = [f"_g{i}" for i in range(len(keys))]
    counts = tagged.groupBy("_pid", *gkeys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*gkeys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    joined = tagged.join(offsets.select("_pid", *gkeys, "_first", "_before"), ["_pid", *gkeys])
    rn = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.withColumn(name, rn).drop("_pid", "_pos", "_first", "_before", *gkeys)


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str] | None = None,
                   pick: str = "min") -> DataFrame:
    """One whole row per key: the row with the smallest (or largest) ``order``.

    ``order`` is an orderable column, usually a struct of tie-break fields
    arranged so that the wanted row is the minimum. Grouped ``min_by`` is
    combined map-side, so a hot key never gathers in one task.
    """
    cols = list(cols or [c for c in df.columns])
    packed = F.struct(*[F.col(c) for c in cols])
    fn = F.min_by if pick == "min" else F.max_by
    out = df.groupBy(*keys).agg(fn(packed, order).alias("_pick"))
    return out.select(*[F.col("_pick")[c].alias(c) for c in cols])


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows that occur two or more times, with their counts.

    Grouping treats NULL as equal to NULL, exactly as row equality needs.
    """
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= 2)


def nearest_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], stretch: Column, value: Column,
                  name: str, following: bool = False) -> DataFrame:
    """Add the nearest non-NULL ``value`` before each row of its group, or after it.

    ``stretch`` cuts a group into runs of neighbouring rows, such as days. A
    window looks within a stretch, and a table with one row per stretch
    carries values on to the next, so no task holds a whole hot group.
    """
    rows = df.withColumn("_stretch", F.struct(*keys, stretch.alias("_of")))
    direction = (lambda c: F.col(c).desc()) if following else F.col
    within = Window.partitionBy("_stretch").orderBy(*map(direction, order)).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*[F.col("_stretch")[k] for k in keys]).orderBy(direction("_stretch._of")).rowsBetween(
        Window.unboundedPreceding, -1)
    outermost = F.min_by if following else F.max_by
    ends = rows.groupBy("_stretch").agg(outermost(value, F.when(value.isNotNull(), F.struct(*order))).alias("_end"))
    carried = ends.select("_stretch", F.last("_end", ignorenulls=True).over(across).alias("_carried"))
    found = rows.withColumn(name, F.last(value, ignorenulls=True).over(within)).join(carried, "_stretch")
    return found.withColumn(name, F.coalesce(name, "_carried")).drop("_stretch", "_carried")
