"""The tree of beginnings that conversations share.

Conversations that start with the same turns can share the work a model does
for those turns. Every distinct sequence of first turns is a node of the tree;
its figures say how many conversations pass through it and how many bytes of
text need not be processed again.

Conversations become paths of fixed-size turn keys. Spark sorts the distinct
paths over its partitions, so each task holds the paths of a range of
beginnings, however many conversations share one. Tasks pack portions of them
into double-array tries: the child of node ``p`` by turn ``t`` lies at
``base[p] + t``, where ``check`` names ``p``. A node at the edge of a portion
may go on in the next one; only such nodes are merged between tasks.

Rows without a conversation id belong to no conversation and are left out.
A null role or text is empty. Turns come in order of ``turn``, null first, then
of role and text. Repeated rows are repeated turns. No rows give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sluice.llm.common import materialise, measured

KEY_BYTES = 20  # a turn's MD5 sum and the length of its text
PORTION_TURNS = 200_000  # turns that a task packs into one trie; bounds its memory
_TRIES = 64  # free places that are tried before a node's children go to the end
_NODES = ("node binary, up binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as the hexadecimal key of its role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    key = F.concat(F.md5(content), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turns = (rows.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .select("conv_id", F.row_number().over(order).alias("place"), key.alias("key")))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "key"))).alias("turns"))
    return listed.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.key").alias("turns"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree over ``conv_id`` and ``turns``, as ``conversation_turns`` returns them.

    ``conv_id`` is the smallest conversation through the node, ``depth`` the
    number of turns, ``n_leaves`` counts childless nodes at or below it and
    ``saved_tokens`` sums, over the same nodes, the bytes of the last turn times
    all conversations but the first. ``ends_sha256`` is the SHA-256 sum of the
    ids, in order and separated by commas, of the conversations that end there.
    """
    # Copies are counted before paths are sorted; a list of ids spans 65,536 numbers at most.
    counted = conversations.groupBy(F.unhex(F.array_join("turns", "")).alias("path"), F.shiftright("conv_id", 16).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    counted = counted.withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
    ordered = materialise(counted.repartitionByRange("path").sortWithinPartitions("path", "block")
                          .withColumn("part", F.spark_partition_id()))
    by_part = Window.orderBy("part")  # one row per partition
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", _shared_turns(F.lag("last").over(by_part), F.col("first")).alias("before"),
        _shared_turns(F.col("last"), F.lead("first").over(by_part)).alias("after"))
    # Three numbers per partition: small enough to broadcast at any size of the input.
    parts = materialise(ordered.join(F.broadcast(edges), "part").select("path", "n", "least", "ids", "before", "after")
                        .mapInPandas(_portions, _NODES))

    shared = parts.where("node IS NOT NULL").groupBy("node").agg(
        F.max("up").alias("up"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    nodes = parts.where("node IS NULL").unionByName(shared)
    parents = measured(shared.select(F.col("node").alias("up"), F.col("conv_id").alias("parent")))
    below = nodes.where("up IS NOT NULL").join(parents, "up").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    return nodes.where("up IS NULL").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_nodes(conversation_turns(spark.read.parquet(f"{data_dir}/conversations.parquet")))


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many turns two paths have in common at their start; -1 if there is no other path."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other))
    differ = np.flatnonzero(np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size))
    return int(differ[0] if len(differ) else size) // KEY_BYTES


@F.pandas_udf(LongType())
def _shared_turns(ones: pd.Series, others: pd.Series) -> pd.Series:
    return pd.Series([shared_turns(one, other) for one, other in zip(ones, others)], dtype="int64")


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Distinct paths with their number of conversations, smallest id and digest of ids; then what lies at the edges."""
    path = None
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.path == path:
                n += row.n
                least = min(least, row.least)
                digest.update(b"," + row.ids.encode())
                continue
            if path is not None:
                yield path, n, least, digest.hexdigest(), before, after
            path, n, least, before, after = bytes(row.path), row.n, row.least, row.before, row.after
            digest = hashlib.sha256(row.ids.encode())
    if path is not None:
        yield path, n, least, digest.hexdigest(), before, after


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of a partition's sorted paths, a trie for each portion."""
    held, turns, before = [], 0, None
    for found in chain(_paths(batches), [None]):
        if held and (found is None or turns >= PORTION_TURNS):
            after = held[-1][5] if found is None else shared_turns(held[-1][0], found[0])
            yield _trie_nodes(held, held[0][4] if before is None else before, after)
            held, turns, before = [], 0, after
        if found is not None:
            held.append(found)
            turns += len(found[0]) // KEY_BYTES


def dense_turns(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The turns of all paths as numbers from 1, each path's start and size, and the text bytes behind each number.

    Numbers follow the first occurrence, level by level, so a node's children mostly get neighbouring ones.
    """
    sizes = np.array([len(path) // KEY_BYTES for path in paths], np.int64)
    starts = np.cumsum(sizes) - sizes
    keys = np.frombuffer(b"".join(paths), [("high", ">u8"), ("low", ">u8"), ("bytes", ">u4")])
    levels = np.argsort(np.arange(len(keys)) - np.repeat(starts, sizes), kind="stable")
    distinct, first, which = np.unique(keys[levels], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(1, len(first) + 1)
    turns = np.empty(len(keys), np.int64)
    turns[levels] = rank[which]
    lengths = np.zeros(len(first) + 1, np.int64)
    lengths[rank] = distinct["bytes"]
    return turns, starts, sizes, lengths


class DoubleArray:
    """A trie in two arrays: the child of node ``p`` by turn ``t`` is ``base[p] + t`` if ``check`` there names ``p``."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0  # the root
        self.low = self.end = 1  # nothing is free below the one or taken from the other on

    def _reserve(self, size: int) -> None:
        more = max(size - len(self.check), 0)
        if more:
            more = max(more, len(self.check))
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def add_children(self, parent: int, turns: np.ndarray) -> None:
        """Give a node's children, by ascending turns, the first places that fit."""
        offsets = turns - turns[0]
        self._reserve(self.end + int(offsets[-1]) + 1)
        tries = max(1, min(_TRIES, (1 << 20) // len(turns)))
        free = self.low + np.flatnonzero(self.check[self.low:min(self.end, self.low + 16 * _TRIES)] < 0)[:tries]
        free = free[free + offsets[-1] < len(self.check)]
        fits = np.flatnonzero((self.check[free[:, None] + offsets] < 0).all(axis=1))
        start = int(free[fits[0]]) if len(fits) else self.end
        self.base[parent] = start - turns[0]
        self.check[start + offsets] = parent
        self.end = max(self.end, start + int(offsets[-1]) + 1)

    def add_only_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give nodes with one child each the first free places."""
        self._reserve(self.end + len(parents))
        free = self.low + np.flatnonzero(self.check[self.low:self.end + len(parents)] < 0)[:len(parents)]
        self.base[parents] = free - turns
        self.check[free] = parents
        if len(free):
            self.low, self.end = int(free[-1]) + 1, max(self.end, int(free[-1]) + 1)

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The nodes that turns lead to."""
        found = self.base[nodes] + turns
        if (self.check[found] != nodes).any():
            raise KeyError("a turn has no node")
        return found


def pack(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> DoubleArray:
    """A trie over all paths, built level by level."""
    trie, span = DoubleArray(), int(turns.max(initial=0)) + 1
    for live, at, step in _levels(trie, turns, starts, sizes):
        parents, children = np.divmod(np.unique(at * span + step), span)
        cuts = np.flatnonzero(np.diff(parents, prepend=-1, append=-1))
        only = np.diff(cuts) == 1
        for begin, end in zip(cuts[:-1][~only], cuts[1:][~only]):
            trie.add_children(int(parents[begin]), children[begin:end])
        trie.add_only_children(parents[cuts[:-1][only]], children[cuts[:-1][only]])
    return trie


def _levels(trie: DoubleArray, turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """For every depth the paths that go on, the nodes where they stand and their next turns."""
    live, depth = np.flatnonzero(sizes), 0
    at = np.zeros(len(live), np.int64)
    while len(live):
        step = turns[starts[live] + depth]
        yield live, at, step
        at = trie.child(at, step)
        depth += 1
        more = sizes[live] > depth
        live, at = live[more], at[more]


def _trie_nodes(paths: list[tuple], before: int, after: int) -> pd.DataFrame:
    """The nodes of one portion.

    The first path shares ``before`` turns with the path ahead of the portion
    and the last one ``after`` turns with the path behind it. Nodes on these
    stretches, and the root, are named, so that their parts can be merged; a
    node belongs to the portion where it occurs first.
    """
    keys, counts, least, digests = (list(column) for column in zip(*(path[:4] for path in paths)))
    turns, starts, sizes, lengths = dense_turns(keys)
    trie = pack(turns, starts, sizes)
    size, counts, least = trie.end, np.array(counts, np.int64), np.array(least, np.int64)
    depth, text, through = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    smallest, ends = np.full(size, np.iinfo(np.int64).max), np.zeros(len(keys), np.int64)
    through[0], smallest[0] = counts.sum(), least.min()
    levels, edge = [], {0: [0], len(keys) - 1: [0]}
    for live, at, step in _levels(trie, turns, starts, sizes):
        nodes = trie.child(at, step)
        depth[nodes], text[nodes] = len(levels) + 1, lengths[step]
        np.add.at(through, nodes, counts[live])
        np.minimum.at(smallest, nodes, least[live])
        ends[live] = nodes
        for path, seen in edge.items():
            if sizes[path] > len(levels):
                seen.append(int(nodes[np.searchsorted(live, path)]))
        levels.append(np.unique(nodes))

    own = np.ones(size, bool)
    own[edge[0][:before + 1]] = False
    names = _names(keys[0], edge[0][:max(before, 0) + 1]) | _names(keys[-1], edge[len(keys) - 1][:max(after, 0) + 1])
    used = np.concatenate([np.zeros(1, np.int64), *levels])
    parent = trie.check[:size]
    children = np.bincount(parent[used[1:]][own[used[1:]]], minlength=size)
    leaf = np.zeros(size, np.int64)
    leaf[used] = np.bincount(parent[used[1:]], minlength=size)[used] == 0
    if after == sizes[-1]:
        leaf[ends[-1]] = 0  # the next path goes on from here
    saved = text * (through - own)
    for level in reversed(levels):
        np.add.at(leaf, parent[level], leaf[level])
        np.add.at(saved, parent[level], saved[level])

    digest = dict(zip(ends.tolist(), digests))
    above = pd.array(smallest[parent[used]], "Int64")
    above[0] = pd.NA
    return pd.DataFrame({
        "node": [names.get(node) for node in used.tolist()],
        "up": [None, *map(names.get, parent[used[1:]].tolist())],
        "depth": depth[used], "conv_id": smallest[used], "parent_conv_id": above, "n_convs": through[used],
        "n_children": children[used], "n_leaves": leaf[used], "saved_tokens": saved[used],
        "ends_sha256": [digest.get(node) for node in used.tolist()]})


def _names(path: bytes, nodes: list[int]) -> dict[int, bytes]:
    """The nodes at the start of a path, named by a digest of the turns up to them."""
    digest, names = hashlib.sha256(), {}
    for depth, node in enumerate(nodes):
        digest.update(path[(depth - 1) * KEY_BYTES:depth * KEY_BYTES] if depth else b"")
        names[node] = digest.digest()
    return names
