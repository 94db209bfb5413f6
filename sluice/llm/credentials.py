"""Find secrets in documents, and parts of credentials that only matter together.

Assigned passwords and tokens, access keys and long hexadecimal strings are
reported wherever they stand. Other strings are too common to report alone: a
random-looking token, a user name, a service address. They are candidates, and
an interval join finds which of them lie within ``SCOPE`` code points of each
other in one text. A token is reported when an identifier is near, an
identifier when a secret is near, and an address when both are.

Null texts count as empty. Documents are identified by id and text together,
so repeated rows, repeated ids and null ids are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import spans
from sluice.llm.common import documents, materialise

KINDS = ("assign", "access", "hex")
# Candidates, after KINDS: who, with what, and where.
PART_KINDS = ("identifier", "token", "endpoint")
SCOPE = 200

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
MIN_ASSIGNED = 6

IDENTIFIER = r"""(?i:\b(?:user(?:name|_?id)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]++"""
# Long runs that mix letters and digits; a run without digits is given up at its first character.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
ENDPOINT = r"""\b[a-z][a-z0-9+]{1,9}+://[^\x20\x09-\x0D"'<>]++"""


def secrets(text: Column) -> Column:
    """The spans of secrets that are reported wherever they stand."""
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= MIN_ASSIGNED
    return F.concat(F.filter(spans.find(text, ASSIGN, 0), long_enough), spans.find(text, ACCESS, 1), spans.find(text, HEX, 2))


def candidates(text: Column) -> Column:
    """The spans of possible parts of a credential."""
    first = len(KINDS)
    addresses = F.when(F.contains(text, F.lit("://")), spans.find(text, ENDPOINT, first + 2)).otherwise(spans.no_spans())
    return F.concat(spans.find(text, IDENTIFIER, first), spans.find(text, TOKEN, first + 1), addresses)


def linked_candidates(scanned: DataFrame) -> DataFrame:
    """By document key, the candidates with complementary parts in scope.

    Every candidate is entered for the stretches of ``SCOPE`` code points that
    it covers, and every part for those that it may reach, so the join compares
    neighbours only; parts do not overlap within a kind, which bounds their
    number in a scope. Two that share several stretches meet in the first.
    """
    identifier, token, endpoint = range(len(KINDS), len(KINDS) + len(PART_KINDS))
    key = ["x", "y"]
    weak = scanned.where(F.size("weak") > 0).dropDuplicates(key)
    cell = lambda place: F.floor(place / SCOPE)
    asked = weak.select(*key, F.explode("weak").alias("s"))
    asked = asked.select("*", F.explode(F.sequence(cell(F.col("s.start")), cell(F.col("s.end")))).alias("cell"))
    parts = weak.select(*key, F.explode(F.concat("base", "weak")).alias("p"))
    parts = parts.select(*key, "p", F.explode(F.sequence(
        cell(F.col("p.start") - SCOPE), cell(F.col("p.end") + SCOPE))).alias("cell"))
    near = (F.col("p.start") <= F.col("s.end") + SCOPE) & (F.col("s.start") <= F.col("p.end") + SCOPE)
    once = F.col("cell") == F.greatest(cell(F.col("s.start")), cell(F.col("p.start") - SCOPE))
    met = asked.join(parts, [*key, "cell"]).where(once & near & (F.col("p") != F.col("s")))
    who = F.bool_or(F.col("p.kind").isin(KINDS.index("access"), identifier))
    secret = F.bool_or(F.col("p.kind").isin(KINDS.index("assign"), KINDS.index("hex"), token))
    overlaps = F.bool_or((F.col("p.kind") < len(KINDS)) & (F.col("p.start") < F.col("s.end")) & (F.col("s.start") < F.col("p.end")))
    kind = F.col("s.kind")
    complete = F.when(kind == identifier, F.col("secret")).when(kind == token, F.col("who")).otherwise(
        F.col("secret") & F.col("who"))
    found = met.groupBy(*key, "s").agg(who.alias("who"), secret.alias("secret"), overlaps.alias("known"))
    return found.where(complete & ~F.col("known")).groupBy(*key).agg(F.collect_list("s").alias("linked"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = materialise(docs.select(
        F.xxhash64("doc_id", "text").alias("x"), F.xxhash64("text", "doc_id").alias("y"), "doc_id",
        secrets(text).alias("base"), candidates(text).alias("weak")))
    base = F.col("base")
    return scanned.join(linked_candidates(scanned), ["x", "y"], "left").select(
        "doc_id", *[spans.count(base, i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(spans.listed(base, KINDS), 256).alias("base_sha256"),
        spans.listed(F.concat(base, F.coalesce("linked", spans.no_spans())), KINDS + PART_KINDS).alias("spans"))


def secret_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_report(documents(spark, data_dir))
