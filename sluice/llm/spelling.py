"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Words are compared by how often each letter occurs in them. One inserted,
deleted or replaced letter changes the squared distance of two such counts by
at most two, so a matrix product over a block of words finds all candidates at
once, whose letters are then compared in order.

Letters are dealt into four classes. One edit touches at most two of them, so
near words agree in the counts of two classes at least. Blocks hold words of
one length, or of two adjacent ones, that agree in two classes; a large block
is cut into tiles, and every pair of tiles is a task's work of its own.

Words are runs of Latin letters, with A to Z in lower case. Null and empty
texts have none, and a null document id changes nothing. Repeated documents
count again. Without near words a word is its own root.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, materialise, measured

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT = 5, 3
FORM_RATIO = 2  # a form occurs at least so many times as often as its variant
TILE_WORDS = 2048
_CHUNK_WORDS = 256  # small blocks are multiplied together
_ROWS_HELD = 4_000  # rows whose letter counts a task holds at once, besides those of an unfinished block

# Frequent letters come first, so that each class gets some of them.
_LETTERS = "etaoinshrdlucmfwypvbgkqjxz" + "".join(map(chr, range(0xC0, 0x100)))
_CLASSES = 4
_SETS = [(0, 1), (2, 3), (0, 2), (1, 3), (0, 3), (1, 2)]  # the first two suffice for an inserted letter
_INSERTION_SETS = 2
_PLACES = np.zeros(256, np.int64)
_PLACES[[ord(letter) for letter in _LETTERS]] = np.arange(len(_LETTERS))
# Random weights, by letter and class, whose sums tell letter counts apart.
_WEIGHTS = np.zeros((len(_LETTERS), _CLASSES), np.uint64)
_WEIGHTS[np.arange(len(_LETTERS)), np.arange(len(_LETTERS)) % _CLASSES] = np.random.default_rng(1).integers(1, 1 << 63, len(_LETTERS))


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all other letters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; counted where the texts are read, before any shuffle."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD.pattern), 0)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has each letter, a row for each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = _PLACES[np.frombuffer(b"".join(words), np.uint8)]
    letters += np.repeat(np.arange(len(words)) * len(_LETTERS), sizes)
    return np.bincount(letters, minlength=len(_LETTERS) * len(words)).reshape(-1, len(_LETTERS))


def _signatures(counts: np.ndarray) -> np.ndarray:
    """A hash of the letter counts in each class, a column for each class."""
    return counts.astype(np.uint64) @ _WEIGHTS


def _deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word once for every block that it belongs to."""
    mixed = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for begin in range(0, len(batch), 2_000):
            part = batch.iloc[begin:begin + 2_000]
            words = [word.encode("latin-1") for word in part["word"]]
            prints = _signatures(_letter_counts(words))
            size = np.fromiter(map(len, words), np.uint64, len(words))
            for chosen, (one, other) in enumerate(_SETS):
                for longer in range(2 if chosen < _INSERTION_SETS else 1):
                    block = (prints[:, one] * mixed ^ prints[:, other]) * mixed + (size - np.uint64(longer)) * np.uint64(8) + np.uint64(chosen)
                    yield pd.DataFrame({"block": block.view(np.int64), "chosen": chosen, "longer": bool(longer),
                                        "word": part["word"].to_numpy(), "n": part["n"].to_numpy()})


def one_edit(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """Which pairs differ by exactly one letter; the first word is never the longer one."""
    width = max(map(len, other)) + 1
    a, b = (np.array(words, f"S{width}").view(np.uint8).reshape(-1, width) for words in (one, other))
    same_size = np.fromiter(map(len, one), np.int64, len(one)) == np.fromiter(map(len, other), np.int64, len(other))
    differ = a != b
    # Behind the first difference the longer word goes on one letter ahead.
    behind = np.logical_or.accumulate(differ, axis=1)[:, :-1]
    inserted = ~(behind & (a[:, :-1] != b[:, 1:])).any(axis=1)
    return np.where(same_size, differ.sum(axis=1) == 1, inserted)


class _Rows:
    """Rows of words in blocks, with the letter counts that comparisons need."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.unit, self.across, self.tile, self.chosen, self.longer = (
            rows[name].to_numpy() for name in ("unit", "across", "tile", "chosen", "longer"))
        self.words = [word.encode("latin-1") for word in rows["word"]]
        counts = _letter_counts(self.words)
        self.prints, self.sizes = _signatures(counts), counts.sum(axis=1)
        exact = np.float32 if self.sizes.max(initial=0) < 4096 else np.float64  # products of counts must stay whole numbers
        letters = counts[:, counts.any(axis=0)].astype(exact)
        half, one = (letters * letters).sum(axis=1, keepdims=True) / 2, np.ones((len(letters), 1), exact)
        # The product of a left and a right row is minus half their squared distance.
        self.left, self.right = np.hstack([letters, -half, one]), np.hstack([letters, one, -half])

    def near(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of near words in some whole blocks; words that meet in several blocks are near in the first only."""
        products = self.left[begin:end] @ self.right[begin:end].T
        unit = self.unit[begin:end]
        i, j = np.divmod(np.flatnonzero((products >= -1) & (unit[:, None] == unit)), end - begin)
        i, j = i[i < j] + begin, j[i < j] + begin
        fits = ~(self.longer[i] & self.longer[j]) & (~self.across[i] | (self.tile[i] != self.tile[j]))
        i, j = i[fits], j[fits]
        swap = self.sizes[i] > self.sizes[j]
        i, j = np.where(swap, j, i), np.where(swap, i, j)
        same, replaced = self.prints[i] == self.prints[j], self.sizes[i] == self.sizes[j]
        first = np.ones(len(i), bool)
        for chosen, (one, other) in enumerate(_SETS):
            meet = same[:, one] & same[:, other] & (replaced | (chosen < _INSERTION_SETS))
            first &= ~meet | (self.chosen[i] <= chosen)
        i, j = i[first], j[first]
        step = max(1, (1 << 22) // (int(self.sizes[begin:end].max()) + 1))
        near = [one_edit([self.words[x] for x in i[at:at + step]], [self.words[x] for x in j[at:at + step]]) for at in range(0, len(i), step)]
        near = np.concatenate([np.zeros(0, bool), *near])
        return i[near], j[near]


def _best(rows: pd.DataFrame, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """How many near words each word has among the pairs, and the most frequent of them."""
    i, j = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*pairs) if pairs else ([], [])))
    word, form = rows["word"].to_numpy(), rows["n"].to_numpy()
    found = pd.DataFrame({"word": word[np.append(i, j)], "form": word[np.append(j, i)], "form_n": form[np.append(j, i)]})
    found = found.sort_values(["form_n", "form"], ascending=[False, True])
    return found.groupby("word", as_index=False, sort=False).agg(form=("form", "first"), form_n=("form_n", "first"), n_near=("form", "size"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words within the blocks of a partition, which come one after the other."""
    held = None
    parts = (batch.iloc[at:at + _ROWS_HELD] for batch in batches for at in range(0, len(batch), _ROWS_HELD))
    for batch in chain(parts, [None]):
        if batch is not None:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if held is None or not len(held):
            continue
        rows, pairs, begin = _Rows(held), [], 0
        ends = np.flatnonzero(rows.unit[1:] != rows.unit[:-1]) + 1  # the last block may go on in the next batch
        for end in ends if batch is not None else [*ends, len(held)]:
            if end - begin >= _CHUNK_WORDS or end == len(held):
                pairs.append(rows.near(begin, end))
                begin = end
        yield _best(held, pairs)
        held = held.iloc[begin:]


def near_words_of(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and the most frequent near word ``form`` with its ``form_n``, for words that have any.

    ``words`` has distinct words in Latin letters and their numbers ``n``.
    """
    dealt = materialise(words.select("word", "n").mapInPandas(_deal, "block long, chosen int, longer boolean, word string, n long"))
    sizes = dealt.groupBy("block").count().where(F.col("count") > TILE_WORDS)
    large = measured(sizes.select("block", F.ceil(F.col("count") / TILE_WORDS).cast("int").alias("tiles")))
    placed = dealt.join(large, "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    placed = placed.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    # A word of a large block meets its own tile and, in another place each, every other tile.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    units = met.select(F.when(F.col("tiles") == 1, F.col("block")).otherwise(F.xxhash64("block", low, high)).alias("unit"),
                       (low != high).alias("across"), "tile", "chosen", "longer", "word", "n")
    pairs = units.repartition("unit").sortWithinPartitions("unit").mapInPandas(_compare, "word string, form string, form_n long, n_near long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    found = pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow from ``form``; every turn doubles the steps taken."""
    roots = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialise(roots.join(ahead, "root", "left"))
        if further.where("next IS NOT NULL").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word with its form and root.

    ``form`` is the most frequent near word, the first in code-point order of
    equals, if it occurs at least ``FORM_RATIO`` times as often; ``root`` is
    where the forms end. Each form is more frequent, so they always do.
    """
    stored = materialise(words.select("word", "n"))
    joined = stored.join(near_words_of(stored), "word", "left")
    fits = F.col("form_n") >= FORM_RATIO * F.col("n")
    judged = materialise(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                       F.when(fits, F.col("form")).alias("form"), F.when(fits, F.col("form_n")).alias("form_n")))
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the longer words that occur repeatedly in ``docs``."""
    return spelling_variants(count_words(docs).where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)))


def document_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_spellings(documents(spark, data_dir))
