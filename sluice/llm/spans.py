"""Find, describe and replace stretches of text, in column expressions.

A span is a struct of ``start`` (code points before it), ``end`` (exclusive),
``kind`` (its place in a list of kinds) and ``value`` (its text).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.common import let

SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"


def span(start: Column, end: Column, kind: Column, value: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), kind.cast("int").alias("kind"),
                    value.alias("value"))


def no_spans() -> Column:
    return F.array().cast(SPANS)


def running(n: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Zero and ``n`` more numbers, each made by ``step`` from the one before and its place.

    Spark copies what an aggregation carries along at every step, so it should
    carry no texts or structs.
    """
    grow = lambda so_far, i: F.concat(so_far, F.array(step(F.element_at(so_far, -1), i).cast("int")))
    return F.when(n > 0, F.aggregate(F.sequence(F.lit(0), n - 1), F.array(F.lit(0)), grow)).otherwise(F.array(F.lit(0)))


def find(text: Column, pattern: str, kind: int = 0) -> Column:
    """All matches of ``pattern``, leftmost first and without overlaps.

    The text between the matches tells where each of them starts. The pattern
    must not match the empty string.
    """
    def located(m: Column) -> Column:
        matches, between = m["matches"], m["between"]
        ends = running(F.size(matches), lambda end, i: end + F.length(between[i]) + F.length(matches[i]))
        return let(ends, lambda end: F.transform(matches, lambda value, i: span(
            end[i + 1] - F.length(value), end[i + 1], F.lit(kind), value)))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(matches, lambda found: F.when(F.size(found) == 0, no_spans()).otherwise(
        let(F.struct(found.alias("matches"), F.split(text, pattern, -1).alias("between")), located)))


def reach(ordered: Column) -> Column:
    """How far the spans before each one reach, and last how far all do; ``ordered`` is sorted."""
    return running(F.size(ordered), lambda end, i: F.greatest(end, ordered[i]["end"]))


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace(text: Column, spans: Column, labels: Sequence[str]) -> Column:
    """``text`` with each span replaced by its kind's label; overlapping spans go together, under the first one's label."""
    names = F.array(*map(F.lit, labels))

    def replaced(v: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            before = v["reach"][i]
            return F.when((s["start"] < before), F.lit("")).otherwise(
                F.concat(F.substring(text, before + 1, s["start"] - before), names[s["kind"]]))
        rest = F.substring(text, F.element_at(v["reach"], -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(v["spans"], piece), ""), rest)

    return F.when(F.size(spans) == 0, text).otherwise(let(F.sort_array(spans), lambda ordered: let(
        F.struct(ordered.alias("spans"), reach(ordered).alias("reach")), replaced)))
