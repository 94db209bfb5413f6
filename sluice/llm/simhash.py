"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so similar texts get fingerprints that differ in few bits. To
find all pairs within ``max_distance`` bits without comparing all pairs, each
distinct fingerprint is sent to every value within half that distance; two
fingerprints in range meet at one value at least. Few distinct fingerprints
can lie so close to one value, so no meeting place grows with the data.

Null texts count as empty. Texts without words have fingerprint zero, which is
compared like any other. Documents are identified by id and text together, so
repeated rows, repeated ids and null ids are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, materialise, packed, unpacked
from sluice.llm.graph import connected

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_BLOCK = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and spaces only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([words]), 1
    else:
        shingles, n = zip(*(words[i:] for i in range(shingle_words))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        block = hashes[i:i + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a column of texts, as signed longs with the same bits."""
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bits = np.fromiter((fingerprint(text, shingle_words) for text in texts), np.uint64, len(texts))
            yield pd.Series(bits.view(np.int64))
    return of_batch(text)


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a``, ``b`` that join all of ``print`` values at most ``max_distance`` bits apart.

    Of the values that meet at one place every one is joined to the smallest;
    with an even distance they are all in range of each other, so this keeps
    every connection.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = [sum(1 << bit for bit in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    places = prints.select("print", F.explode(F.transform(
        F.array(*map(F.lit, signed)), lambda mask: mask.bitwiseXOR(F.col("print")))).alias("place"))
    met = places.groupBy("place").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
    pairs = met.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def group_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` (of id and text), ``print`` and ``group``.

    ``group`` is the smallest fingerprint that can be reached over links.
    """
    stored = materialise(docs.select(
        "doc_id", F.struct(F.xxhash64("doc_id", "text").alias("x"), F.xxhash64("text", "doc_id").alias("y")).alias("key"),
        fingerprints(F.col("text"), shingle_words).alias("print")))
    groups = connected(close_fingerprints(stored.select("print").distinct(), max_distance))
    groups = groups.select(F.col("node").alias("print"), F.col("root").alias("group"))
    return stored.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The fingerprint and group of every document; a group is named by its smallest id."""
    grouped = group_documents(docs)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with its columns unchanged."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = group_documents(docs).groupBy("group").agg(F.min(order).alias("first"))
    first = first.select(F.col("first.key.x").alias("x"), F.col("first.key.y").alias("y"))
    rows = docs.select(packed(docs).alias("row"), F.xxhash64("doc_id", "text").alias("x"), F.xxhash64("text", "doc_id").alias("y"))
    kept = rows.join(first, ["x", "y"], "left_semi").groupBy("x", "y").agg(F.first("row").alias("row"))
    return unpacked(kept, docs)


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_groups(documents(spark, data_dir))
