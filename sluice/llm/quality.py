"""Quality rules for documents with thresholds learned from the corpus.

Every document gets a few counts (words, symbols, repeated lines, repeated
word windows). Fixed rules reject texts that are too short or mostly repeated.
For the rest, each language and source sets its own limits: mergeable quantile
sketches (``percentile_approx``) describe how a measure is spread among the
documents of the group, and a document fails when it lies far outside.

Null texts count as empty and are rejected; null languages and sources form
groups of their own. Repeated rows are judged one by one, alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, let, materialise, measured, packed, unpacked, words_of

SYMBOLS = r"[#*$%&|<>]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A limit lies this many spreads (distance from the median to a quartile) from the median.
SPREADS = 6.0
SKETCH_ACCURACY = 2000

# Measures under adaptive limits, with the least spread that a group is taken to have: a group of
# near-identical documents must not reject a document for a hair's difference. Where repetition is
# unusual, a document may repeat up to 42 % of its words and lines.
MEASURES = {"symbols_per_word": 0.02, "duplicate_lines": 0.07, "repeated_share": 0.07, "word_length": 0.5}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice.

    Each window becomes one long: its hash above, its position in the low bits.
    After sorting, equal windows are neighbours. Long texts leave few bits for
    the hash, so neighbours with equal hashes are compared by their words.
    """
    n = F.size(words)
    bits = F.ceil(F.log2(n + F.lit(1))).cast("int")
    shift = lambda value, by: F.call_function("shiftleft", value, by)
    unshift = lambda value, by: F.call_function("shiftrightunsigned", value, by)

    def tagged(i: Column) -> Column:
        window = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return shift(window, bits).bitwiseOR(i.cast("long"))

    def repeated(tags: Column) -> Column:
        start = lambda tag: tag.bitwiseAND(shift(F.lit(1).cast("long"), bits) - 1).cast("int")

        def same(tag: Column, other: Column) -> Column:
            equal = unshift(tag.bitwiseXOR(other), bits) == 0
            for k in range(3):
                equal = equal & (F.get(words, start(tag) + k) == F.get(words, start(other) + k))
            return F.coalesce(equal, F.lit(False))

        found = F.filter(tags, lambda tag, i: same(tag, F.get(tags, i - 1)) | same(tag, F.get(tags, i + 1)))
        starts = F.transform(found, start)
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.array(s, s + 1, s + 2)))))

    tags = F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), tagged))
    return F.when(n < 3, F.lit(0)).otherwise(let(tags, repeated))


def counts(text: Column) -> Column:
    """A struct of the counts of one text, all longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    lines = let(lines, lambda a: F.struct(F.size(a).alias("all"), F.size(F.array_distinct(a)).alias("distinct")))
    by_words = let(words_of(text), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")))
    return let(F.struct(by_words.alias("w"), lines.alias("l")), lambda s: F.struct(
        s["w"]["n"].cast("long").alias("n_words"),
        s["w"]["chars"].cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (s["l"]["all"] - s["l"]["distinct"]).cast("long").alias("n_dup_lines"),
        s["w"]["repeated"].cast("long").alias("n_repeat_words"),
        s["l"]["all"].cast("long").alias("n_lines")))


def _measures(c: Column) -> dict[str, Column]:
    per = lambda part, whole: c[part] / F.greatest(c[whole], F.lit(1))
    return {"symbols_per_word": per("n_symbols", "n_words"), "duplicate_lines": per("n_dup_lines", "n_lines"),
            "repeated_share": per("n_repeat_words", "n_words"), "word_length": per("word_chars", "n_words")}


def _failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])


def _limits(counted: DataFrame) -> DataFrame:
    """The highest and lowest usual value of each measure, for each language and source."""
    c = F.col("counts")
    spread = counted.where(~_failed(c)).groupBy("language", "origin").agg(*[
        F.percentile_approx(value, [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias(name)
        for name, value in _measures(c).items()])
    bounds = []
    for name, least in MEASURES.items():
        low, middle, high = (F.col(name)[i] for i in range(3))
        bounds.append((middle + SPREADS * F.greatest(high - middle, F.lit(least))).alias(f"most_{name}"))
        bounds.append((middle - SPREADS * F.greatest(middle - low, F.lit(least))).alias(f"least_{name}"))
    return measured(spread.select(F.col("language").alias("of_language"), F.col("origin").alias("of_origin"), *bounds))


def _counted(docs: DataFrame, carry: Column) -> DataFrame:
    return docs.select(carry.alias("row"), F.col("lang").alias("language"), F.col("source").alias("origin"),
                       counts(F.col("text")).alias("counts"))


def _judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``."""
    c, usual = F.col("counts"), F.lit(True)
    for name, value in _measures(c).items():
        usual = usual & (value <= F.col(f"most_{name}")) & (value >= F.col(f"least_{name}"))
    same_group = F.col("language").eqNullSafe(F.col("of_language")) & F.col("origin").eqNullSafe(F.col("of_origin"))
    return counted.join(limits, same_group, "left").select(
        "row", "counts", _failed(c).alias("base_failed"),
        F.when(_failed(c), F.lit(False)).otherwise(F.coalesce(usual, F.lit(True))).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged.

    The texts are counted twice, once for the limits and once for the
    verdicts: that costs less than storing or shuffling them.
    """
    limits = _limits(materialise(_counted(docs, F.lit(None).cast("long"))))
    return unpacked(_judged(_counted(docs, packed(docs)), limits).where("kept"), docs)


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of every document."""
    counted = materialise(_counted(docs, F.col("doc_id")))
    return _judged(counted, _limits(counted)).select(
        F.col("row").alias("doc_id"), *[F.col("counts")[name].alias(name) for name in COUNTS], "base_failed", "kept")


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(documents(spark, data_dir))
