"""Array expressions over integer lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parity_of(n) -> Column:
    """'even' or 'odd' by the non-negative remainder; NULL stays NULL."""
    c = _col(n)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(F.pmod(c, F.lit(2)) == 0, "even").otherwise("odd")


def parity_range(n, parity=None) -> Column:
    """Ascending integers ``i`` with ``0 <= i < n`` of one parity.

    ``parity`` is 0 (even), 1 (odd) or None for "the parity of n itself".
    n = 0 or 1 gives an empty array; n is expected to be small (a draw).
    """
    c = _col(n).cast("bigint")
    want = F.pmod(c, F.lit(2).cast("bigint")) if parity is None else F.lit(int(parity)).cast("bigint")
    seq = F.sequence(F.lit(0).cast("bigint"), F.greatest(c, F.lit(0).cast("bigint")))
    return F.filter(seq, lambda x: (x < c) & (F.pmod(x, F.lit(2).cast("bigint")) == want))


def fixed_parity_list(parity: str, below: int) -> Column:
    """The constant even or odd list below ``below`` as ARRAY<BIGINT>."""
    start = 0 if parity == "even" else 1
    return F.array(*[F.lit(i).cast("bigint") for i in range(start, below, 2)])


def filter_parity_elements(arr, parity: str = "even") -> Column:
    """Structs (position, value) of the elements of one parity.

    Positions are 1-based; NULL elements are neither even nor odd.
    """
    want = 0 if parity == "even" else 1
    indexed = F.transform(_col(arr), lambda x, i: F.struct((i + 1).cast("int").alias("position"), x.alias("value")))
    return F.filter(indexed, lambda s: s["value"].isNotNull() & (F.pmod(s["value"], F.lit(2).cast("bigint")) == want))
