"""Score documents with an n-gram language model counted from the corpus.

The model counts n-grams of up to ``ORDER`` words, with interpolated modified
Kneser-Ney smoothing: a word's probability after others is its discounted count
there, and the discounted mass goes to its probability after one word less.
Shorter n-grams count the different words that they follow. Every text is a
sequence of lower-case words closed by an end token, which also stands before
the first word, as often as a context is long.

Tasks count their share of the corpus and send sorted counts to buckets. Each
bucket adds them up and stores them as sorted arrays of hashes or numbers in
the shared checkpoint folder, which must be mounted on all machines. Workers
map the arrays into memory and look up whole batches by binary search, so a
model may be larger than a worker's memory. The number of buckets follows the
number of tokens, which bounds a bucket's memory. N-grams are looked up by
their hashes. What follows a context is stored only where that is more than a
single n-gram seen once; all other contexts are known as n-grams themselves.

Null texts count as empty: their only token is the end. Documents with a null
id are learned from. Repeated rows count as often as they occur. A corpus
without training texts gives every token the same probability.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import by_bucket, find, find_hashes, load, new_folder, save, save_hashes
from sluice.llm.common import documents, materialise

FOLDS, HELD_OUT_FOLD = 5, 1
ORDER = 3  # words of the longest n-grams
BUCKET_TOKENS = 2_000_000  # tokens whose counts one bucket adds up
PORTION = 1 << 22  # characters of text tokenised together
HELD_WORDS = 2_000_000  # distinct words that a task counts before it sends them

_END = b"\n"  # no word contains it
_COUNTS = "bucket int, keys binary, counts binary"
_GRAMS = "bucket int, n long, grams binary, ones array<long>"


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct tokens, each token's place among them, and the number of tokens in each text.

    The end token is the first of the distinct ones.
    """
    split = [text.encode("utf-8", "surrogatepass").lower().split() for text in texts]
    flat = [word for words in split for word in (*words, _END)]
    places, distinct = pd.factorize(np.array([_END, *flat], dtype=object))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes, places[1:], np.fromiter(map(len, split), np.int64, len(split)) + 1


def _portions(texts: pd.Series) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text or "")
        size += len(portion[-1])
        if size >= PORTION:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _dealt(buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row for each bucket with its keys, in order, and their counts."""
    order = np.lexsort((keys, buckets))
    buckets, keys, counts = buckets[order], keys[order], counts[order]
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    first = buckets[np.concatenate([[0], cuts])] if len(buckets) else buckets
    return pd.DataFrame({"bucket": first.astype(np.int32), "keys": [k.tobytes() for k in np.split(keys, cuts)][:len(first)],
                         "counts": [c.astype(np.int64).tobytes() for c in np.split(counts, cuts)][:len(first)]})


def _gathered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _added(np.frombuffer(b"".join(rows["keys"]), np.uint64), np.frombuffer(b"".join(rows["counts"]), np.int64))


class Model:
    """Where the arrays are and the few numbers that hold for all of them."""

    def __init__(self, folder: str, buckets: int, order: int):
        self.folder, self.buckets, self.order = folder, buckets, order
        self.starts = np.zeros(buckets + 1, np.int64)  # the number of the first word of each bucket
        self.tokens = 0
        self.followed = 0  # the sum of what single words count
        self.word_classes = np.zeros(4, np.int64)
        self.discounts = np.zeros((order + 1, 4))  # by the number of words

    def array(self, name: str, bucket: int) -> np.ndarray | None:
        return load(self.folder, name, bucket)

    def word_bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Buckets hold ranges of hashes; within a bucket frequent words have the lower numbers."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words, or -1 for words that the model has not seen."""
        result = np.full(len(hashes), -1)
        for bucket, rows in by_bucket(self.word_bucket(hashes)):
            found, at = find(self.array("words", bucket), hashes[rows])
            if found.any():
                result[rows[found]] = self.starts[bucket] + self.array("places", bucket)[at[found]]
        return result

    def of_words(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Values stored by word number; zero for unseen words."""
        result = None
        for bucket, rows in by_bucket(np.searchsorted(self.starts, numbers, side="right") - 1):
            if bucket >= 0:
                values = self.array(name, bucket)
                result = np.zeros((len(numbers), *values.shape[1:]), values.dtype) if result is None else result
                result[rows] = values[numbers[rows] - self.starts[bucket]]
        return np.zeros(len(numbers)) if result is None else result

    def gram_counts(self, size: int, contexts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The counts of n-grams of ``size`` words; zero for unseen ones."""
        result = np.zeros(len(keys), np.int64)
        for bucket, rows in by_bucket(self.context_bucket(contexts)):
            found, at = find_hashes(self.folder, f"grams{size}", bucket, keys[rows])
            if found.any():
                result[rows[found]] = self.array(f"gram_counts{size}", bucket)[at[found]]
        return result

    def after(self, size: int, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of the counts after each context, and how much of it is discounted; zeros where nothing is stored."""
        total, spare = np.zeros(len(contexts)), np.zeros(len(contexts))
        for bucket, rows in by_bucket(self.context_bucket(contexts)):
            found, at = find_hashes(self.folder, f"contexts{size}", bucket, contexts[rows])
            if found.any():
                total[rows[found]] = self.array(f"totals{size}", bucket)[at[found]]
                spare[rows[found]] = self.array(f"classes{size}", bucket)[at[found]] @ self.discounts[size][1:]
        return total, spare

    def context_bucket(self, contexts: np.ndarray) -> np.ndarray:
        return (contexts % np.uint64(self.buckets)).astype(np.int64)

    def dealt(self, words: list[np.ndarray], counts: np.ndarray) -> pd.DataFrame:
        """One row for each bucket with its distinct n-grams, in order, and their counts.

        N-grams with the same context share a bucket; single words go where their number is.
        """
        if len(words) > 1:
            buckets = self.context_bucket(_key(words[:-1]))
        else:
            buckets = np.searchsorted(self.starts, words[0], side="right") - 1
        order = np.lexsort((*words[::-1], buckets))
        words = [w[order] for w in words]
        first = np.flatnonzero(np.concatenate([[True], np.any([w[1:] != w[:-1] for w in words], axis=0)]))
        counts, buckets = np.add.reduceat(counts[order], first), buckets[order][first]
        table = np.array([*(w[first] for w in words), counts], np.uint32)
        rows = [(bucket, len(at), _compressed(table[:, at]), None) for bucket, at in by_bucket(buckets)]
        return pd.DataFrame(rows, columns=["bucket", "n", "grams", "ones"])


def _compressed(table: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, the first row ascending: steps in place of its numbers, and bytes of like weight together."""
    table = np.ascontiguousarray(np.concatenate([np.diff(table[:1], prepend=np.uint32(0)), table[1:]]))
    return pa.compress(table.view(np.uint8).reshape(len(table), -1, 4).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, rows: int, n: int) -> np.ndarray:
    data = pa.decompress(data, 4 * rows * n, codec="zstd", asbytes=True)
    table = np.frombuffer(data, np.uint8).reshape(rows, 4, n).transpose(0, 2, 1).copy().view(np.uint32)[..., 0]
    table[0] = np.cumsum(table[0], dtype=np.uint32)
    return table


def _extended(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of n-grams, from those of their contexts and the numbers of their last words."""
    values = (contexts + words.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def _key(words: list[np.ndarray]) -> np.ndarray:
    keys = np.zeros(len(words[0]), np.uint64)
    for column in words:
        keys = _extended(keys, column)
    return keys


def _with_preceding(words: np.ndarray, sizes: np.ndarray, order: int, end: int) -> list[np.ndarray]:
    """The words before each word of some texts, farthest first, and last the words themselves."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return [np.where(place >= back, np.roll(words, back), end) for back in range(order - 1, -1, -1)]


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _gathered_grams(rows: pd.DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    table = np.concatenate([_restored(data, size + 1, n) for data, n in zip(rows["grams"], rows["n"])], axis=1)
    return table[:-1], table[-1].astype(np.int64)


def _ones(rows: pd.DataFrame, counts: np.ndarray, longer: int) -> list[int]:
    """How many counts are 1, 2, 3 and 4, after the same numbers for the ``longer`` n-grams that came with the rows."""
    before = sum((np.asarray(n) for n in rows["ones"] if n is not None), np.zeros(4 * longer, np.int64))
    return [*before.tolist(), *(int((counts == n).sum()) for n in (1, 2, 3, 4))]


def _discounts(of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 1, 2, and 3 or more, by how many counts are 1, 2, 3 and 4."""
    n = np.maximum(of_counts.astype(float), 1e-9)
    share = n[0] / (n[0] + 2 * n[1])
    off = [0.0] + [k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.clip(off, 0, [0, 1, 2, 3])  # small corpora can have odd counts of counts


def _by_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 3)


def _add_up(rows: DataFrame, work, result: str) -> DataFrame:
    """Run ``work`` on the gathered counts of each bucket, and keep what it reports."""
    return materialise(rows.groupBy("bucket").applyInPandas(work, result))


def train(texts: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count the column ``text`` into arrays in ``folder``."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    model = Model(folder, max(1, -(-size // (6 * BUCKET_TOKENS))), order)

    def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for portion in _portions(batch["text"]):
                hashes, places, _ = _tokens(portion)
                counts = np.concatenate([counts, np.bincount(places, minlength=len(hashes))])
                words, counts = _added(np.concatenate([words, hashes]), counts)
                if len(words) > HELD_WORDS:
                    yield _dealt(model.word_bucket(words), words, counts)
                    words, counts = words[:0], counts[:0]
        yield _dealt(model.word_bucket(words), words, counts)

    def store_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = _gathered(rows)
        by_count = np.argsort(-counts, kind="stable")
        save(folder, "words", key[0], hashes)
        save(folder, "places", key[0], np.argsort(by_count).astype(np.uint32))
        save(folder, "word_counts", key[0], _narrow(counts[by_count]))
        return pd.DataFrame({"bucket": [key[0]], "words": [len(hashes)], "tokens": [counts.sum()]})

    stored = _add_up(texts.mapInPandas(word_counts, _COUNTS), store_words, "bucket int, words long, tokens long").collect()
    sizes = np.zeros(model.buckets, np.int64)
    for row in stored:  # a row for each bucket
        sizes[row.bucket] = row.words
        model.tokens += row.tokens
    model.starts = np.concatenate([[0], np.cumsum(sizes)])

    def gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for portion in _portions(batch["text"]):
                hashes, places, sizes = _tokens(portion)
                numbers = model.numbers(hashes)
                yield model.dealt(_with_preceding(numbers[places], sizes, order, numbers[0]), np.ones(len(places), np.int64))

    def store_grams(size: int):
        def of_bucket(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            """Store n-grams and what follows each context; pass on the n-grams without their first words."""
            words, counts = _gathered_grams(rows, size)
            contexts = _key(words[:-1])
            keys = _extended(contexts, words[-1])
            by_key = np.argsort(keys)
            first = np.flatnonzero(np.concatenate([[True], np.diff(keys[by_key]) != 0]))
            counts, at = np.add.reduceat(counts[by_key], first), by_key[first]
            save_hashes(folder, f"grams{size}", key[0], keys[at])
            save(folder, f"gram_counts{size}", key[0], _narrow(counts))
            contexts, example, place = np.unique(contexts[at], return_index=True, return_inverse=True)
            totals = np.bincount(place, counts).astype(np.int64)
            classes = np.bincount(3 * place + _by_class(counts) - 1, minlength=3 * len(contexts)).reshape(-1, 3)
            end = model.numbers(_tokens([""])[0])[0]  # before a text's first word it is no n-gram of its own
            stored = (totals > 1) | (words[-2, at[example]] == end)
            save_hashes(folder, f"contexts{size}", key[0], contexts[stored])
            save(folder, f"totals{size}", key[0], _narrow(totals[stored]))
            save(folder, f"classes{size}", key[0], _narrow(classes[stored]))
            shorter = model.dealt(list(words[1:, at]), np.ones(len(at), np.int64))
            return shorter.assign(ones=[_ones(rows, counts, order - size)] + [None] * (len(shorter) - 1))
        return of_bucket

    def store_following(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _gathered_grams(rows, 1)
        table = np.zeros(model.starts[key[0] + 1] - model.starts[key[0]], np.int64)
        np.add.at(table, words[0].astype(np.int64) - model.starts[key[0]], counts)
        save(folder, "following", key[0], _narrow(table))
        return pd.DataFrame({"followed": [table.sum()], "ones": [_ones(rows, table, order - 1)],
                             "classes": [np.bincount(_by_class(table), minlength=4).tolist()]})

    grams = texts.mapInPandas(gram_counts, _GRAMS)
    for size in range(order, 1, -1):
        grams = grams.groupBy("bucket").applyInPandas(store_grams(size), _GRAMS)
    totals = _add_up(grams, store_following, "followed long, ones array<long>, classes array<long>").agg(
        F.sum("followed"), *[F.sum(F.col("classes")[i]) for i in range(4)], *[F.sum(F.col("ones")[i]) for i in range(4 * order)]).first()
    totals = np.array([n or 0 for n in totals])
    model.followed, model.word_classes = int(totals[0]), totals[1:5]
    for size, of_counts in zip(range(order, 0, -1), totals[5:].reshape(order, 4)):
        model.discounts[size] = _discounts(of_counts)
    return model


def _word_scores(model: Model, following: np.ndarray) -> np.ndarray:
    """The probability of words by how many different words they follow."""
    uniform = 1 / (model.starts[-1] + 1)  # unseen words count as one word
    if not model.followed:
        return np.full(len(following), uniform)
    discounts = model.discounts[1]
    spare = (discounts * model.word_classes).sum() / model.followed
    return (following - discounts[_by_class(following)]) / model.followed + spare * uniform


def _scores(model: Model, texts: list[str]) -> pd.DataFrame:
    hashes, places, sizes = _tokens(texts)
    numbers = model.numbers(hashes)
    counts = model.of_words("word_counts", numbers).astype(np.int64)
    base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.starts[-1] + 1)))
    chance = _word_scores(model, model.of_words("following", numbers).astype(np.int64))[places]
    words = _with_preceding(numbers[places], sizes, model.order, numbers[0])
    begin = np.cumsum(sizes) - sizes
    known = (counts > 0)[places]
    for size in range(2, model.order + 1):
        contexts = _key(words[-size:-1])
        _, first, inverse = np.unique(_extended(contexts, words[-1]), return_index=True, return_inverse=True)
        together = model.gram_counts(size, contexts[first], _extended(contexts[first], words[-1][first]))
        together = together[inverse]
        seen = together - model.discounts[size][_by_class(together)]
        distinct, inverse = np.unique(contexts, return_inverse=True)
        total, spare = (values[inverse] for values in model.after(size, distinct))
        once = np.roll(known, 1)  # a known context without stored counts was followed once
        once[begin] = False
        once &= total == 0
        total[once], spare[once] = 1, model.discounts[size][1]
        known = together > 0
        chance = np.where(total > 0, (seen + spare * chance) / np.maximum(total, 1), chance)  # an unseen context tells nothing
    score = np.log10(chance)
    return pd.DataFrame({
        "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64)[places], begin),
        "base_score": np.add.reduceat(base[places], begin), "score": np.add.reduceat(score, begin)})


def score_texts(text: Column, model: Model) -> Column:
    """For each text a struct of its tokens, those known to the model, and its scores."""
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_scores(model, portion) for portion in _portions(batch)]
            yield pd.concat(parts, ignore_index=True)
    return of_batch(text)


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Train on four fifths of the documents, by their ids, and score all of them.

    ``score`` is the model's log10 probability of the text and ``base_score``
    that of a smoothed unigram model, for comparison. The model's files are
    removed when the scores are stored.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))
    folder = new_folder(docs.sparkSession, "language-model")
    try:
        model = train(docs.where(~held_out).select("text"), folder, order)
        scored = materialise(docs.select("doc_id", held_out.alias("held_out"), score_texts(F.col("text"), model).alias("s")))
    finally:
        shutil.rmtree(folder)
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
                         "s.base_score", "s.score")


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(documents(spark, data_dir))
