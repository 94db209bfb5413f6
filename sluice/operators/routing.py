"""Routing rows to branches and merging the branches back.

A workflow that picks one branch per run becomes, at table level, a
label on every row: the first matching case wins, the default takes the
rest. Each branch can then be computed on its own rows and the results
recombined with ``unionByName`` -- empty branches included, duplicates
kept -- so every input row comes out exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ZONE, in_interval, is_local_weekend


def route(df: DataFrame, cases: Sequence[tuple[str, Column]], default: str, label: str = "branch") -> DataFrame:
    """Label each row with the first case whose condition holds, else ``default``."""
    expr = None
    for name, cond in cases:
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) if expr is None else \
            expr.when(F.coalesce(cond, F.lit(False)), F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(label, expr)


def split_branches(df: DataFrame, names: Sequence[str], label: str = "branch") -> dict[str, DataFrame]:
    """One DataFrame per branch name (a filter each; no shuffle)."""
    return {n: df.where(F.col(label) == n) for n in names}


def merge_branches(*dfs: DataFrame) -> DataFrame:
    """Recombine branch results by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def run_branches(df: DataFrame, branches: dict[str, Callable[[DataFrame], DataFrame]],
                 label: str = "branch") -> DataFrame:
    """Apply each branch's step to its own rows and merge the results."""
    parts = split_branches(df, list(branches), label)
    return merge_branches(*[fn(parts[name]) for name, fn in branches.items()])


def branch_value(values: dict[str, Column], label: str = "branch") -> Column:
    """Each row's value for its own branch: branches that differ in one column need no split."""
    return F.coalesce(*[F.when(F.col(label) == name, value) for name, value in values.items()])


def filter_parity(df: DataFrame, col: str, parity: str = "even") -> DataFrame:
    """Rows whose value is even (or odd) by the non-negative remainder; NULL is neither."""
    want = 0 if parity == "even" else 1
    return df.where(F.col(col).isNotNull() & (F.pmod(F.col(col), F.lit(2)) == want))


def keep_weekend(df: DataFrame, ts: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows whose instant falls on a local Saturday or Sunday in ``zone``."""
    return df.where(F.coalesce(is_local_weekend(ts, zone), F.lit(False)))


def slice_interval(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``start <= ts < end``; the filter reaches the Parquet scan."""
    return df.where(in_interval(ts, start, end))
