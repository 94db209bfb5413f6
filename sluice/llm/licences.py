"""Find licence statements in documents by their likeness to templates.

Texts and templates are reduced to lower-case words. Stretches of a text,
wherever they begin and end, are compared with the templates by the Dice
coefficient of their sets of word pairs: twice the pairs in common over the
pairs in both. A coefficient of ``MIN_DICE`` is out of reach when one side is
much longer than the other, so a stretch must hold enough of a template's pairs
close together. The best stretches begin and end with such a pair; of long
templates only every ``1 / STEPS`` of their pairs is tried as a beginning or end.
Of stretches that overlap the one most like its template is the statement.

Null and empty texts hold no licence. Every row is judged by itself, so
repeated rows, repeated ids and null ids are allowed.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, let

MIN_DICE = 0.8
STEPS = 64

# Common licence statements by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]

# Complete licence texts; their files are named by SPDX identifier.
TEMPLATES += [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]

_FOUND = "array<struct<dice:double,size:int,licence:string,start:int,end:int>>"


def word_pairs(text: str) -> set[str]:
    """The set of word pairs of a template."""
    words = re.findall("[a-z0-9]+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def found_licences(text: Column, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """For each licence statement in a text a struct of ``dice`` and ``licence``, the closest template's."""
    compared = [(name, sorted(word_pairs(template)), len(re.findall("[A-Za-z0-9]+", template))) for name, template in templates]
    reach = min_dice / (2 - min_dice)  # the smaller set's least share of the larger one
    known = sorted(set().union(*(own for _, own, _ in compared if len(own) <= STEPS)))  # long templates are looked up as a whole

    def stretches(pairs: Column, hits: Column, name: str, own: list[str], n_words: int) -> Column:
        """The stretches of a text that are like one template."""
        fewest, most, step = math.ceil(len(own) * reach - 1e-9), math.floor(n_words / reach), max(1, len(own) // STEPS)
        template = F.split(F.lit("\n".join(own)), "\n", -1)

        def compare(start: Column, end: Column) -> Column:
            held = F.array_distinct(F.slice(pairs, start + 1, end - start + 1))
            dice = 2.0 * F.size(F.array_intersect(held, template)) / (F.size(held) + len(own))
            return F.struct(dice.alias("dice"), (end - start).alias("size"), F.lit(name).alias("licence"), start.alias("start"), end.alias("end"))

        def from_hit(at: Column, k: Column) -> Column:
            ends = F.filter(F.slice(at, k + fewest, F.lit(most)), lambda end, i: (end - at[k] < most) & (i % step == 0))
            return F.array_max(F.transform(ends, lambda end: compare(at[k], end)))

        def all_of(at: Column) -> Column:
            close = lambda k: (k % step == 0) & (at[k + fewest - 1] - at[k] < most)
            begins = F.filter(F.sequence(F.lit(0), F.size(at) - fewest), close)
            return F.when(F.size(at) >= fewest, F.filter(F.transform(begins, lambda k: from_hit(at, k)), lambda m: m["dice"] >= min_dice))

        if len(own) <= STEPS:
            places = F.transform(F.filter(hits, lambda h: h["pair"].isin(own)), lambda h: h["at"])
            return F.when(F.size(hits) >= fewest, let(places, all_of))
        numbered = F.transform(pairs, lambda pair, i: F.struct(i.alias("at"), pair.alias("pair")))
        places = lambda common: F.transform(F.filter(numbered, lambda h: F.array_contains(common, h["pair"])), lambda h: h["at"])
        return F.when(F.size(pairs) >= fewest, let(F.array_intersect(pairs, template), lambda common: F.when(
            F.size(common) >= fewest, let(places(common), all_of))))

    def best(found: Column) -> Column:
        apart = lambda kept, m: ~F.exists(kept, lambda k: (k["start"] <= m["end"]) & (m["start"] <= k["end"]))
        return F.aggregate(F.sort_array(found, asc=False), F.array().cast(_FOUND),
                           lambda kept, m: F.when(apart(kept, m), F.concat(kept, F.array(m))).otherwise(kept))

    def judged(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda pair, i: F.struct(i.alias("at"), pair.alias("pair"))), lambda h: h["pair"].isin(known))
        return let(hits, lambda h: best(F.flatten(F.array_compact(F.array(*[stretches(pairs, h, *one) for one in compared])))))

    plain = F.btrim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[^A-Za-z0-9]+", " ")))
    pairs = let(F.split(plain, " ", -1), lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)))
    return F.transform(let(pairs, judged), lambda m: F.struct(m["dice"], m["licence"]))


def licence_report(docs: DataFrame) -> DataFrame:
    """For every document the number of licence statements, the licences named, and the closest likeness."""
    return docs.select("doc_id", let(found_licences(F.col("text")), lambda found: F.struct(
        F.size(found).cast("long").alias("n_statements"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["licence"]))), ",").alias("licences"),
        F.array_max(found)["dice"].alias("closest"))).alias("r")).select("doc_id", "r.*")


def licence_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return licence_report(documents(spark, data_dir))
