"""The main text of web pages, without what surrounds it.

A page is read as blocks of text between tags. Words score positive, tags and
the class names on them negative; the contiguous run of blocks with the
highest sum is the main text. How much a word or tag counts is learnt from
pages that label their main text themselves, with an ``article`` or ``main``
element: the score is the logarithm of how much more often a token occurs
inside than outside of it. Tags never score positive.

Elements that say by name that they are something else (menus, notices,
adverts, comments) are left out wherever they stand. Where the run touches a
labelled element it ends at that element's bounds.

Null pages, pages without words and pages with markup only have an empty text.
Markup that is cut off or never closed is read as browsers do. Repeated rows
and extra columns are kept as they are; a table without labelled pages is read
with the starting weights alone.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 5_000  # labelled pages, about, from which scores are learnt
MIN_PAGES = 5  # pages that must show a tag or class name before it gets a score of its own

# Elements and class names that hold something other than the main text.
ASIDE_TAGS = frozenset("aside button dialog footer form header menu nav select template".split())
ASIDE_NAMES = frozenset("""
    ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices pagination popup promo promotion related search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget widgets
""".split())
# Elements that run on within a line, elements without an end tag, and elements whose content is no markup.
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr output picture q rp rt ruby
    s samp small source span strike strong sub sup time tt u var wbr
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
# Elements that an element of the second kind ends if they are still open.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}, "option": {"option"}}

# Possessive repeats keep the search linear in a page's length; what is never closed runs to the page's end.
_MARKUP = re.compile(r"""<(?:
    !--(?:.*?-->|.*)
  | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)
  | [!?/][^>]*+(?:>|\Z)
)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
_QUALIFIED = re.compile(r"(?:has|is|no|with|without)[-_]")  # "has-sidebar" names something beside a sidebar

# What is assumed before any page is seen: tokens inside and outside, and each tag's share of them.
_START_TOKENS, _START_INSIDE, _START_OUTSIDE = 1000, 0.002, 0.02
_LEAST_COST = 0.05


class Element(NamedTuple):
    parent: int
    tag: str
    names: tuple[str, ...]


class Block(NamedTuple):
    element: int
    text: str
    before: list[str]  # tags and class names since the block before
    within: list[str]  # tags in its line


class Scores(NamedTuple):
    word: float
    unknown: float
    costs: dict[str, float]  # by tag, or by class name after a dot


def _names(attributes: str) -> tuple[str, ...]:
    """The words in an element's class, id, role and item property."""
    values = (" ".join(found[1:]) for found in _ATTRIBUTE.findall(attributes))
    words = (word for value in values for word in value.lower().split() if not _QUALIFIED.match(word))
    return tuple(part for word in words for part in re.split(r"[^a-z]+", word) if part)


def read(page: str) -> tuple[list[Element], list[Block]]:
    """The elements that can hold blocks, parents first, and the blocks of text in them."""
    elements, blocks, opened = [Element(0, "", ())], [], [0]
    count = Counter()  # open elements by tag
    pieces, before, within, at = [], [], [], 0

    def end_block() -> None:
        nonlocal before, within
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append(Block(opened[-1], text, before, within))
            before, within = [], []

    def close() -> str:
        tag = elements[opened.pop()].tag
        count[tag] -= 1
        return tag

    while found := _MARKUP.search(page, at):
        pieces.append(entities.unescape(page[at:found.start()]))
        at = found.end()
        if not found["tag"]:
            continue
        tag, inline = found["tag"].lower(), found["tag"].lower() in INLINE_TAGS
        if tag in RAW_TAGS:
            end = None if found["end"] else re.compile(rf"</{tag}(?![^\s/>])", re.I).search(page, at)
            at = at if found["end"] else end.start() if end else len(page)
        elif inline:
            if tag == "br":
                pieces.append(" ")
            if not found["end"]:
                within.append(tag)
        elif found["end"]:
            end_block()
            before.append(f"/{tag}")
            if count[tag]:
                while close() != tag:
                    pass
        else:
            end_block()
            while elements[opened[-1]].tag in ENDED_BY.get(tag, ()) or elements[opened[-1]].tag == "p":
                close()
            names = _names(found["attributes"]) if "=" in found["attributes"] else ()
            before += within + [tag] + [f".{name}" for name in names]
            within = []
            if tag not in VOID_TAGS:
                elements.append(Element(opened[-1], tag, names))
                opened.append(len(elements) - 1)
                count[tag] += 1
    pieces.append(entities.unescape(page[at:]))
    end_block()
    return elements, blocks


def labelled(elements: list[Element]) -> tuple[list[int], list[int], list[bool]]:
    """For every element the article and the ``main`` element around it, 0 for none, and whether it holds something else."""
    article, main, aside = [0], [0], [False]
    for at, element in enumerate(elements[1:], 1):
        up, tag, names = element.parent, element.tag, element.names
        whole = tag in ("html", "body")
        is_article = tag == "article" or "articlebody" in names
        is_main = tag == "main" or tag != "body" and names[:1] == ("main",)
        article.append(at if is_article else article[up])
        main.append(at if is_main else main[up])
        # A header inside an article is the article's own; a form may be wrapped around a whole page.
        told = {tag} & ASIDE_TAGS | (set() if whole or is_main else ASIDE_NAMES.intersection(names))
        known = bool(told - {"header"} if article[up] else told)
        opens = (is_article or is_main) and elements[up].tag == "form" and not aside[elements[up].parent]
        aside.append(known or aside[up] and not opens)
    return article, main, aside


def _homes(elements: list[Element], blocks: list[Block]) -> tuple[list[int], list[bool]]:
    """For every block the element that the page labels as main text around it, and whether it holds something else."""
    article, main, aside = labelled(elements)
    for marks in (article, main):
        homes = [0 if aside[block.element] else marks[block.element] for block in blocks]
        if any(homes):
            break
    return homes, [aside[block.element] for block in blocks]


def main_text(page: str | None, scores: Scores) -> str:
    """The main text of one page, a line for each block."""
    elements, blocks = read(page or "")
    homes, aside = _homes(elements, blocks)
    if any(homes):
        kept = [(home, block) for home, block in zip(homes, blocks) if home]
    else:
        kept = [(0, block) for other, block in zip(aside, blocks) if not other]
    cost = lambda tags: sum(scores.costs.get(tag, 0 if tag[0] == "." else scores.unknown) for tag in tags)
    best = total = 0.0
    start, region = 0, (0, 0)
    for at, (_, block) in enumerate(kept):
        total -= cost(block.before)
        if total <= 0:
            start, total = at, 0.0
        total += scores.word * (block.text.count(" ") + 1) - cost(block.within)
        if total > best:
            best, region = total, (start, at + 1)
    found = {home for home, _ in kept[slice(*region)]} - {0}
    return "\n".join(block.text for home, block in (kept if found else kept[slice(*region)]) if not found or home in found)


def count_tokens(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often tokens stand inside and outside the main text of labelled pages; a word's token is a blank."""
    inside, outside, seen = Counter(), Counter(), Counter()
    for batch in pages:
        for page in batch["html"]:
            elements, blocks = read(page)
            homes, _ = _homes(elements, blocks)
            if not any(homes):
                continue
            tokens, last = set(), 0
            for home, block in zip(homes, blocks):
                (inside if home else outside)[" "] += block.text.count(" ") + 1
                (inside if home else outside).update(block.within)
                # Tags between two blocks of an article are inside, those that lead into or out of it are not.
                (inside if home and home == last else outside).update(block.before)
                tokens.update(block.within, block.before)
                last = home
            seen.update(tokens | {" "})
    yield pd.DataFrame([(token, inside[token], outside[token], n) for token, n in seen.items()],
                       columns=["token", "inside", "outside", "pages"])


def learn_scores(pages: DataFrame) -> Scores:
    """Scores from labelled pages; about ``TRAINING_PAGES`` of them are chosen by the hash of their content."""
    named = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    share = min(1.0, TRAINING_PAGES / max(named.count(), 1))
    chosen = named.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < round(share * 1_000_000))
    counts = chosen.mapInPandas(count_tokens, "token string, inside long, outside long, pages long")
    counts = counts.groupBy("token").agg(*[F.sum(name).alias(name) for name in ("inside", "outside", "pages")])
    # The pages that are counted, and so the rows collected here, are bounded.
    return scores_of(counts.where(F.col("pages") >= MIN_PAGES).select("token", "inside", "outside").collect())


def scores_of(counts: list[tuple[str, int, int]]) -> Scores:
    """Logarithms of how much likelier each token is inside than outside, beginning from the starting weights."""
    tags = {token: (inside, outside) for token, inside, outside in counts if token != " "}
    words = next(((inside, outside) for token, inside, outside in counts if token == " "), (0, 0))
    inside = _START_TOKENS + words[0] + sum(n for token, (n, _) in tags.items() if token[0] != ".")
    outside = _START_TOKENS + words[1] + sum(n for token, (_, n) in tags.items() if token[0] != ".")

    def ratio(n_inside: int, n_outside: int, start_inside: float, start_outside: float) -> float:
        return math.log((n_inside + start_inside * _START_TOKENS) / inside) - math.log((n_outside + start_outside * _START_TOKENS) / outside)

    costs = {tag: max(_LEAST_COST, -ratio(*n, _START_INSIDE, _START_OUTSIDE)) for tag, n in tags.items()}
    unknown = math.log(_START_OUTSIDE / _START_INSIDE)
    return Scores(max(_LEAST_COST, ratio(*words, 0.9, 0.4)), unknown, costs)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the columns ``text`` and ``n_chars``, its code points."""
    scores = learn_scores(pages)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, scores) for page in batch], dtype="object")

    text = texts("html")
    rest = [F.col(f"`{name}`") for name in pages.columns if name not in ("text", "n_chars")]
    return pages.select(*rest, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
