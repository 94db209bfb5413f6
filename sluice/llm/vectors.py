"""Near-duplicate vectors by lattice hashing.

Each of several tables projects a vector at random onto eight dimensions and
rounds it to the nearest point of the E8 lattice, the densest packing there.
Vectors that point in nearly the same direction mostly round to one point; to
catch those that a boundary separates, a vector also enters the cells of the
next nearest points. Vectors that share a cell are compared exactly.

Equal vectors are compared once, for all their copies. A cell with many
vectors is cut into blocks and every two blocks meet by themselves,
so no worker holds a whole cell. A pair that meets in several places counts only
in the first, so links are counted without listing pairs.

Vectors that are null or zero, or hold null or non-finite components, link
with nothing. So do vectors of different lengths. Repeated rows are vectors of
their own; null ids are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import materialise, measured
from sluice.llm.graph import connected

MIN_COSINE = 0.95
TABLES = 4
CELLS = 3  # cells that a vector enters in each table: its own and neighbours
WIDTH = 1.7  # size of a cell, in the units of a projected vector
SEED = 17
BLOCK = 1024  # vectors of a cell that meet at once, from each side
MEETING = ["cell", "left", "right", "size"]


def _nearest_integers(points: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates of even sum."""
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    rest = points[odd] - rounded[odd]
    worst = np.abs(rest).argmax(axis=1)
    rounded[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return rounded


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row, in units of one half.

    E8 holds the integer points of even sum, and those moved by one half in
    every coordinate.
    """
    whole, moved = _nearest_integers(points), _nearest_integers(points - 0.5) + 0.5
    closer = ((points - moved) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return (2 * np.where(closer[:, None], moved, whole)).astype(np.int64)


def _shortest_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, in units of one half."""
    steps = [np.eye(8, dtype=np.int64)[i] * 2 * a + np.eye(8, dtype=np.int64)[j] * 2 * b
             for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    signs = 1 - 2 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate([np.array(steps), signs[signs.prod(axis=1) == 1]])


def cells(unit: np.ndarray, tables: int = TABLES, entered: int = CELLS, width: float = WIDTH, seed: int = SEED) -> np.ndarray:
    """For unit vectors, the numbers of the cells entered in each table: an array of vectors x tables x cells."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    mix = rng.integers(1, 1 << 62, 8, dtype=np.int64) | 1
    steps = _shortest_steps()
    result = np.empty((len(unit), tables, entered), np.int64)
    for table in range(tables):
        points = unit @ rng.standard_normal((unit.shape[1], 8)) / width + rng.random(8)
        own = nearest_lattice_points(points)
        # A neighbour is near if the step to it points along what rounding left over.
        gain = (2 * points - own) @ steps.T
        gain -= (steps ** 2).sum(axis=1) / 2
        order = np.argpartition(-gain, entered - 1, axis=1)[:, :entered - 1] if entered > 1 else np.empty((len(unit), 0), int)
        near = np.concatenate([own[:, None], own[:, None] + steps[order]], axis=1)
        result[:, table] = (near * mix).sum(axis=2) + table
    return result


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each class of equal vectors, once for each cell that it enters."""
    for batch in batches:
        for _, same in batch.groupby(batch["vector"].map(len)):
            vectors = np.stack(same["vector"].to_numpy()).astype(np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            entered = cells(unit).reshape(len(unit), -1)
            n = entered.shape[1]
            for start in range(0, len(unit), 4096):
                part = slice(start, start + 4096)
                rows = np.repeat(np.arange(len(unit))[part], n)
                yield pd.DataFrame({
                    "cell": entered[part].ravel(), "class": same["class"].to_numpy()[rows], "copies": same["copies"].to_numpy()[rows],
                    "unit": [unit[i].tobytes() for i in rows], "entered": [entered[i].tobytes() for i in rows]})


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the edges a-b connect it with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the vectors of each meeting; the rows of one meeting follow each other."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        places = rows[MEETING].to_numpy()
        cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist()]
        found = [_compared(rows[a:b], places[a]) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        rest = rows[cuts[-1]:]
        if found:
            yield pd.concat(found)
    if rest is not None and len(rest) > 1:
        yield _compared(rest, rest[MEETING].to_numpy()[0])


def _compared(block: pd.DataFrame, place: np.ndarray) -> pd.DataFrame:
    """Links between the vectors of a meeting: for each vector the copies linked and a reachable vector."""
    cell, left, right, _ = place.tolist()
    names = block["class"].to_numpy()
    order = np.argsort(names)
    names, copies, part = names[order], block["copies"].to_numpy()[order], block["part"].to_numpy()[order]
    unit = np.frombuffer(b"".join(block["unit"]), np.float64).reshape(len(block), -1)[order]
    first, second = np.flatnonzero(part == left), np.flatnonzero(part == right)
    near = unit[first] @ unit[second].T >= MIN_COSINE
    i, j = np.nonzero(np.triu(near, 1) if left == right else near)
    a, b = first[i], second[j]
    # Of all cells that both vectors enter, the pair counts in the one listed first for the smaller vector.
    a, b = np.minimum(a, b), np.maximum(a, b)
    entered = np.frombuffer(b"".join(block["entered"]), np.int64).reshape(len(block), -1)[order] if len(a) else None
    here = np.ones(len(a), bool)
    for start in range(0, len(a), 1 << 16):
        p, q = entered[a[start:start + (1 << 16)]], entered[b[start:start + (1 << 16)]]
        shared = np.zeros(p.shape, bool)
        for column in range(q.shape[1]):
            shared |= p == q[:, column, None]
        here[start:start + (1 << 16)] = p[np.arange(len(p)), shared.argmax(axis=1)] == cell
    a, b = a[here], b[here]
    linked = np.bincount(a, copies[b], len(block)) + np.bincount(b, copies[a], len(block))
    root = _smallest_reachable(len(block), a, b)
    found = linked > 0
    return pd.DataFrame({"class": names[found], "linked": linked[found].astype(np.int64), "root": names[root[found]]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """For every vector its links, the smallest id that links can reach, and whether that is its own."""
    exact = F.col("embedding").cast("array<double>")
    rows = materialise(vectors.select(
        "vec_id", F.when(_usable(exact), F.xxhash64(exact)).alias("class"), exact.alias("vector")))
    classes = materialise(rows.where("class is not null").groupBy("class").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"), F.first("vector").alias("vector")))
    entries = classes.select("class", "copies", "vector").mapInPandas(
        _entries, "cell long, class long, copies long, unit binary, entered binary")
    crowded = measured(entries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    entries = entries.join(crowded, "cell", "left").withColumn("part", F.pmod(F.xxhash64("class", "cell"), blocks).cast("int"))
    meetings = entries.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "cell", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
        F.octet_length("unit").alias("size"), "class", "copies", "unit", "entered", "part")
    meetings = meetings.repartition(*MEETING).sortWithinPartitions(*MEETING)
    links = materialise(meetings.mapInPandas(_links, "class long, linked long, root long"))
    linked = links.groupBy("class").agg(F.sum("linked").alias("linked"))
    groups = connected(links.select(F.col("class").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("class"), "root")
    classes = classes.drop("vector").join(linked, "class", "left").join(groups, "class", "left").withColumn(
        "root", F.coalesce("root", "class"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select(
        "class", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(classes, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
