"""Sorted arrays in the shared checkpoint folder, which workers map into memory.

A task writes the array of one bucket; any worker can then look values up by
binary search without loading the file. The checkpoint folder must be mounted
on all machines.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import SparkSession

from sluice.session import scratch_path


def new_folder(spark: SparkSession, label: str) -> str:
    """A new folder for arrays, as a local path."""
    place = urlparse(scratch_path(spark, label))
    if place.scheme not in ("", "file"):
        raise ValueError("this operator needs a checkpoint folder that is mounted on all machines")
    os.makedirs(place.path)
    return place.path


def save(folder: str, name: str, bucket: int, values: np.ndarray) -> None:
    """Store a bucket's array; a repeated task replaces the file at once and with the same content."""
    path = os.path.join(folder, f"{name}-{bucket}.npy")
    with open(f"{path}.{uuid.uuid4().hex}", "wb") as out:
        np.save(out, values)
    os.replace(out.name, path)


def load(folder: str, name: str, bucket: int) -> np.ndarray | None:
    path = os.path.join(folder, f"{name}-{bucket}.npy")
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places where it does."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    return ((int(buckets[rows[0]]), rows) for rows in np.split(order, cuts) if len(rows))


def find(stored: np.ndarray | None, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in a sorted array, and where."""
    if stored is None or not len(stored):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
    return stored[at] == wanted, at


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


def _next_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


def save_hashes(folder: str, name: str, bucket: int, hashes: np.ndarray) -> None:
    """Store sorted 64-bit hashes in less than five bytes each.

    The first bits, of which there are more in larger arrays, choose a cell of
    at most 16 hashes on average. Of the rest 32 bits are kept, so about one
    look-up in 300 million finds a hash that is not there.
    """
    bits = max(0, len(hashes).bit_length() - 4)
    save(folder, f"{name}-cells", bucket, np.searchsorted(_cells(hashes, bits), np.arange(2 ** bits + 1)).astype(np.uint32))
    save(folder, name, bucket, _next_bits(hashes, bits))


def find_hashes(folder: str, name: str, bucket: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in an array of ``save_hashes``, and where."""
    stored = load(folder, name, bucket)
    if stored is None or not len(stored):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    starts = load(folder, f"{name}-cells", bucket)
    bits = (len(starts) - 1).bit_length() - 1
    cells, wanted = _cells(wanted, bits), _next_bits(wanted, bits)
    low, end = starts[cells].astype(np.int64), starts[cells + 1].astype(np.int64)
    high = end
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) // 2
        less = (low < high) & (stored[np.minimum(middle, len(stored) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    at = np.minimum(low, len(stored) - 1)
    return (low < end) & (stored[at] == wanted), at
