"""Small tables of documents that the tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# An extra column whose name some operators use for themselves.
CLASHING = SCHEMA + ", row string, counts long, words string, x long, kept boolean"


def table(spark, texts, schema=SCHEMA, source="a"):
    """A document for each text; a text may come as a tuple with its id."""
    rows = []
    for i, item in enumerate(texts):
        doc_id, text = item if isinstance(item, tuple) else (i, item)
        rows.append((doc_id, text, "en", source, len(text) if text else 0))
    extra = schema.count(",") - 4
    return spark.createDataFrame([r + (None,) * extra for r in rows], schema)


def prose(seed, n_words, vocabulary=400):
    """Made-up words in random order."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(["ba", "du", "ki", "lo", "me", "ra"]) for _ in range(1 + rnd.randrange(vocabulary) % 4)) for _ in range(n_words))


def odd_texts():
    """Null, empty, blank, repeated, tied and very long texts."""
    return [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "same words here"), (4, "same words here"), (None, "same words here"),
            (None, None), (7, "x" * 30_000), (8, prose(1, 20_000)), (9, "é ß 日本 🙂\x00\n"), (10, "- " * 500)]
