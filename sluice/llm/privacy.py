"""Find and remove personal data, and the words that would give it away.

Addresses and numbers are found by pattern. Removing them may not be enough: a
word that hardly ever occurs except beside a certain address tells a reader
which address was there. How much word ``t`` discloses of entity ``c`` is
their pointwise mutual information over the corpus, as a share of all the
information in ``c``:

    log(p(c|t) / p(c)) / -log(p(c))

``p(c|t)`` is the share of the word's occurrences that lie close to a mention
of ``c``, and ``p(c)`` the share of all words that do. The measure is 1 when the
word occurs nowhere else. The share of a word is smoothed, so that one seen once
or twice counts as less certain. Words are replaced by a general label above one
threshold and removed above another, wherever they occur in any text.

Null texts count as empty. Documents are identified by id and text together,
so repeated rows, repeated ids and null ids are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import spans
from sluice.llm.common import documents, let, materialise, measured, packed, unpacked, words_of

KINDS = ("email", "ip", "card", "phone")
LABELS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]")
# Kinds of words that disclose an entity, after KINDS.
WORD_KINDS = ("general", "removed")
WORD_LABELS = ("[WORD]", "")

_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A local part can start only where its run of characters starts, or right after another match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

WORD = r"\p{L}[\p{L}\p{N}]*+"
NEAR = 60  # code points on either side of a mention
BESIDE = NEAR // 5 + 1  # stretches that can reach into them, as the shortest span has five
BLOCK = 1024  # code points; at least NEAR
GENERAL_AT, REMOVED_AT = 0.95, 0.99

_NEAR_TYPE = "array<struct<entity:string,words:array<struct<start:int,end:int,word:string>>>>"


def personal_data(text: Column) -> Column:
    """The spans of addresses and numbers in one text."""
    text = F.coalesce(text, F.lit(""))
    digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
    emails = F.when(F.contains(text, F.lit("@")), spans.find(text, EMAIL, 0)).otherwise(spans.no_spans())
    ips = F.filter(spans.find(text, IP, 1), lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
    cards = F.filter(spans.find(text, CARD, 2), lambda s: digits(s).between(12, 19)
                     & F.call_function("luhn_check", F.regexp_replace(s["value"], "[^0-9]", "")))
    phones = F.filter(spans.find(text, PHONE, 3), lambda s: digits(s).between(9, 15))
    return F.concat(emails, ips, cards, phones)


def _placed(found: Column) -> Column:
    """The spans in order, the stretches of text that they cover, and each span's place among the stretches."""
    def placed(v: Column) -> Column:
        opens = lambda i: v["spans"][i]["start"] >= v["reach"][i]
        place = spans.running(F.size(v["spans"]), lambda last, i: last + F.when(opens(i), 1).otherwise(0))
        first = F.filter(F.sequence(F.lit(0), F.size(v["spans"]) - 1), opens)
        stretches = let(first, lambda a: F.transform(a, lambda i, k: F.struct(
            v["spans"][i]["start"].alias("start"),
            v["reach"][F.coalesce(F.get(a, k + 1), F.size(v["spans"]))].alias("end"))))
        return F.struct(v["spans"].alias("spans"), stretches.alias("stretches"), place.alias("place"))

    return let(F.sort_array(found), lambda ordered: let(
        F.struct(ordered.alias("spans"), spans.reach(ordered).alias("reach")), placed))


def _near(text: Column, found: Column) -> Column:
    """For each span its value and the words around it with their places.

    The text is cut into blocks and the spans are sorted, so that each looks at
    its neighbourhood only, however long the text is.
    """
    def near_all(t: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            block = F.floor(start / BLOCK).cast("int")
            both = F.concat(F.get(t["blocks"], block), F.coalesce(F.get(t["blocks"], block + 1), F.lit("")))
            return F.when(start < end, F.substring(both, start % BLOCK + 1, end - start)).otherwise("")

        def words(part: Column, start: Column, end: Column) -> Column:
            whole = lambda s: ((s["start"] > 0) | (start == 0)) & ((s["end"] < end - start) | (end == t["size"]))
            return F.transform(F.filter(spans.find(part, WORD), whole), lambda s: F.struct(
                (s["start"] + start).alias("start"), (s["end"] + start).alias("end"), F.lower(s["value"]).alias("word")))

        def around(s: Column, beside: Column) -> Column:
            first, last = F.greatest(s["start"] - NEAR, F.lit(0)), F.least(s["end"] + NEAR, t["size"])
            clear = lambda w: ~F.exists(beside, lambda other: (other["start"] < w["end"]) & (w["start"] < other["end"]))
            return let(F.struct(cut(first, s["start"]).alias("before"), cut(s["end"], last).alias("after")), lambda c: F.struct(
                s["value"].alias("entity"),
                F.filter(F.concat(words(c["before"], first, s["start"]), words(c["after"], s["end"], last)), clear).alias("words")))

        def of_span(s: Column, i: Column) -> Column:
            beside = F.slice(t["found"]["stretches"], F.greatest(t["found"]["place"][i + 1] - BESIDE, F.lit(1)), F.lit(2 * BESIDE + 1))
            return let(beside, lambda near: around(s, near))

        return F.transform(t["found"]["spans"], of_span)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    prepared = F.struct(blocks.alias("blocks"), F.length(text).alias("size"), _placed(found).alias("found"))
    return F.when(F.size(found) > 0, let(prepared, near_all)).otherwise(F.array().cast(_NEAR_TYPE))


def _keys() -> list[Column]:
    return [F.xxhash64("doc_id", "text").alias("x"), F.xxhash64("text", "doc_id").alias("y")]


def _scan(docs: DataFrame) -> DataFrame:
    """Each document's key, id and spans, its number of words and what stands near its spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = let(personal_data(text), lambda found: F.struct(found.alias("spans"), _near(text, found).alias("near")))
    return materialise(docs.select(*_keys(), "doc_id", F.size(words_of(text)).alias("n_words"), scanned.alias("found")))


def disclosing_words(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """``entity``, ``word`` and ``disclosure``, for all words seen beside an entity."""
    near = scanned.select(F.explode("found.near").alias("n")).select("n.entity", F.explode("n.words.word").alias("word"))
    pairs = near.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together"))
    pairs = measured(pairs)
    wanted = measured(pairs.select("word").distinct())
    words = docs.select(F.explode(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower)).alias("word"))
    overall = words.join(wanted, "word").groupBy("word").agg(F.count(F.lit(1)).alias("overall"))
    mentions = near.groupBy("entity").agg(F.count(F.lit(1)).alias("beside"))
    all_words = scanned.agg(F.greatest(F.sum("n_words"), F.lit(2)).alias("all_words"))
    # Half an occurrence on either side: a word seen once, beside the entity, counts as three quarters there.
    share = (F.least("together", "overall") + 0.5) / (F.col("overall") + 1)
    rarity = F.least(F.col("beside") / F.lit(all_words.first()[0] or 2), F.lit(0.5))
    return pairs.join(overall, "word").join(mentions, "entity").select(
        "entity", "word", (1 - F.log(share) / F.log(rarity)).alias("disclosure"))


def _word_spans(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """By document key, the spans of words that disclose an entity, wherever they stand.

    Texts are cut into blocks that end between words, and words are located
    only in blocks that hold a disclosing one.
    """
    kind = F.when(F.col("disclosure") >= REMOVED_AT, len(KINDS) + 1).otherwise(len(KINDS))
    told = disclosing_words(docs, scanned).where(F.col("disclosure") >= GENERAL_AT)
    told = measured(told.groupBy("word").agg(F.max(kind).alias("kind")))
    blocks = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{BLOCK}}}[\p{{L}}\p{{N}}]*+"), F.lit(0))
    words = lambda part: F.array_distinct(F.transform(F.regexp_extract_all(part, F.lit(WORD), F.lit(0)), F.lower))
    held = docs.select(*_keys(), F.posexplode(blocks).alias("block", "part")).select("x", "y", "block", F.explode(words(F.col("part"))).alias("word"))
    held = held.join(told, "word").groupBy("x", "y", "block").agg(F.collect_set(F.struct("word", "kind")).alias("told"))
    held = measured(held.groupBy("x", "y").agg(F.collect_list(F.struct("block", "told")).alias("held")))

    def located(t: Column) -> Column:
        def of_block(b: Column) -> Column:
            start, part = t["starts"][b["block"]], t["blocks"][b["block"]]
            beside = F.filter(t["found"], lambda s: (s["start"] < start + F.length(part)) & (start < s["end"]))

            def of_word(s: Column) -> Column:
                known = F.filter(b["told"], lambda w: w["word"] == F.lower(s["value"]))
                return F.transform(known, lambda w: spans.span(s["start"] + start, s["end"] + start, w["kind"], w["word"]))

            clear = lambda near: lambda w: ~F.exists(near, lambda other: (other["start"] < w["end"]) & (w["start"] < other["end"]))
            return let(beside, lambda near: F.filter(F.flatten(F.transform(spans.find(part, WORD), of_word)), clear(near)))

        return F.flatten(F.transform(F.col("held"), of_block))

    starts = lambda parts: spans.running(F.size(parts), lambda end, i: end + F.length(parts[i]))
    prepared = let(blocks, lambda parts: F.struct(parts.alias("blocks"), starts(parts).alias("starts"), personal_data(F.col("text")).alias("found")))
    found = docs.select(*_keys(), "text").join(held, ["x", "y"]).select("x", "y", let(prepared, located).alias("words"))
    return measured(found.dropDuplicates(["x", "y"]))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with labels in place of personal data and of words that disclose it.

    ``n_chars`` follows the new text; other columns are unchanged.
    """
    words = _word_spans(docs, _scan(docs))
    rows = docs.select(packed(docs).alias("row"), *_keys()).join(words, ["x", "y"], "left")
    text = F.col("row")["text"]
    found = F.concat(personal_data(text), F.coalesce("words", spans.no_spans()))
    clean = let(found, lambda s: spans.replace(text, s, LABELS + WORD_LABELS))
    cleaned = unpacked(rows.withColumn("row", F.col("row").withField("text", clean)), docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the spans found in every document."""
    scanned = _scan(docs)
    base = F.col("found.spans")
    return scanned.join(_word_spans(docs, scanned), ["x", "y"], "left").select(
        "doc_id", *[spans.count(base, i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(spans.listed(base, KINDS), 256).alias("base_sha256"),
        spans.listed(F.concat(base, F.coalesce("words", spans.no_spans())), KINDS + WORD_KINDS).alias("spans"))


def personal_data_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data_report(documents(spark, data_dir))
