"""Spelling variants, main texts and shared beginnings, compared with plain versions on small tables."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from sluice.llm import main_text, prefix_tree, spelling
from tests.llm.rows import CLASHING, odd_texts, table

TURNS = "conv_id long, turn long, role string, text string, turns string, path long"


def edits(word, letters="abcdexyzé"):
    for at in range(len(word) + 1):
        for letter in letters:
            yield word[:at] + letter + word[at:]
            yield word[:at] + letter + word[at + 1:]
        yield word[:at] + word[at + 1:]


def plain_variants(counts):
    near = {word: sorted(set(edits(word)) & set(counts) - {word}, key=lambda other: (-counts[other], other)) for word in counts}
    form = {word: found[0] for word, found in near.items() if found and counts[found[0]] >= 2 * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return rows


@pytest.mark.parametrize("tile", [2048, 7])
def test_variants_equal_an_edit_search(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    rnd = random.Random(5)
    counts = {"".join(rnd.choice("abcdexyzé") for _ in range(rnd.choice([2, 3, 4]))): rnd.choice([3, 6, 6, 20]) for _ in range(400)}
    counts |= {"x" * 5000: 4, "x" * 5001: 9, "abcab": 1, "bcaba": 50}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(row) for row in found.collect()} == plain_variants(counts)


def test_words_of_odd_documents(spark):
    docs = table(spark, odd_texts() + [(20, "Maßstab-MASSTAB École ÉCOLE x×y")] * 3, CLASHING)
    counts = {row.word: row.n for row in spelling.count_words(docs).collect()}
    assert [counts[word] for word in ("maßstab", "masstab", "École", "x×y", "same", "x" * 30_000)] == [3, 3, 6, 3, 3, 1]
    assert spelling.document_spellings(docs.limit(0)).count() == 0
    roots = {row.word: row.root for row in spelling.document_spellings(docs).collect()}
    assert roots["masstab"] == "masstab" and roots["École"] == "École"


PAGE = """<!DOCTYPE html><html class="has-sidebar"><head><title>Harbour</title><style>p{}</style><script>if (a < b) "</p>"</script></head>
<body class="page"><header><h2>The Daily Example</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you.</div>
%s<header><h1>A new   harbour</h1></header><p>The town builds a <b>new</b>&nbsp;harbour &amp; a pier.
<div class="ad">Buy more boats today, they are cheap and they float.</div>
<p>Work starts in May.<br>It ends in June.</p><ul><li>One crane</li><li>Two cranes</li></ul>%s
<section id="comments"><p>I have never seen such a fine harbour in all of my days here.</p></section>
<aside>Read also: ten harbours</aside><form><input name="q">Search</form><footer>&copy; The Daily Example"""
TEXT = "A new harbour\nThe town builds a new harbour & a pier.\nWork starts in May. It ends in June.\nOne crane\nTwo cranes"


def test_labelled_page_gives_the_article_alone():
    scores = main_text.scores_of([])
    assert main_text.main_text(PAGE % ("<article>", "</article>"), scores) == TEXT
    assert main_text.main_text(PAGE % ("<main>", "</main>"), scores).endswith("Two cranes")
    assert main_text.main_text(None, scores) == main_text.main_text("<p> </p><!-- only", scores) == ""


def made_up_page(seed, label):
    """A page of made-up words whose article is labelled or not, and the article's text."""
    rnd = random.Random(seed)
    words = lambda n: " ".join(rnd.choice(["boat", "crane", "pier", "rope", "sail", "tide"]) for _ in range(n))
    blocks = [words(rnd.randint(4, 9)), *(words(rnd.randint(8, 60)) for _ in range(rnd.randint(2, 9)))]
    links = "".join(f"<li><a href='/{i}'>{words(1)}</a></li>" for i in range(8))
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    return (f"<html><body><div><ul>{links}</ul></div><div>{words(5)}</div><{label}>{body}</{label}><div>{words(6)}</div></body></html>",
            "\n".join(blocks))


def test_scores_learnt_from_labels_find_unlabelled_articles(spark):
    labelled = [made_up_page(seed, "article") for seed in range(300)]
    unlabelled = [made_up_page(seed, "div") for seed in range(1000, 1200)]
    rows = [(i, None, page, text) for i, (page, text) in enumerate(labelled + unlabelled)] + [(None, "u", None, "")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, wanted string")
    found = main_text.extract_main_text(pages.withColumnRenamed("wanted", "token")).collect()
    assert len(found) == 502
    assert sum(row.text == row.token for row in found) >= 0.98 * len(found)
    assert all(row.text == row.token and row.n_chars == len(row.text) for row in found if "<article>" in (row.html or "<article>"))
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", ["<a " * 200_000, "<p title='" * 100_000, "<!--" * 200_000, "<div>" * 100_000 + "x", "</div>" * 100_000 + "x",
                                  "<b><p>" * 50_000, "&" * 500_000, "<script>" * 100_000, "<" * 500_000, '<a b="' * 100_000])
def test_broken_pages_take_linear_time(page):
    assert len(main_text.main_text(page, main_text.scores_of([]))) <= len(page)


def plain_tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        ends[turns].append(name)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, names in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(names) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda names: hashlib.sha256(",".join(map(str, sorted(names))).encode()).hexdigest()
    return Counter((min(names), len(path), min(members[path[:-1]]) if path else None, len(names), children[path], leaves[path],
                    saved[path], digest(ends[path])) for path, names in members.items())


@pytest.mark.parametrize("portion", [200_000, 5, 1])
def test_tree_equals_plain_version(spark, monkeypatch, portion):
    monkeypatch.setattr(prefix_tree, "PORTION_TURNS", portion)
    rnd = random.Random(portion)
    # Made-up turns; half of the conversations are copies of one.
    conversations = {c: tuple((rnd.choice(["user", ""]), rnd.choice(["hello", "hallo é", ""])) for _ in range(rnd.randint(1, 6))) for c in range(-9, 150)}
    conversations |= {c * 70_000: (("user", "hello"),) * 4 for c in range(3, 160)} | {7: (("user", "hello"),) * 300}
    rows = [(name, None if at == 0 else at, role or None, text or None, None, None)
            for name, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    found = prefix_tree.prefix_nodes(prefix_tree.conversation_turns(spark.createDataFrame(rows + [(None,) * 6], TURNS)))
    assert Counter(tuple(row) for row in found.collect()) == plain_tree(conversations)


def test_tree_of_nothing(spark):
    assert prefix_tree.prefix_nodes(prefix_tree.conversation_turns(spark.createDataFrame([], TURNS))).count() == 0
    turnless = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<string>")
    assert [tuple(row)[:7] for row in prefix_tree.prefix_nodes(turnless).collect()] == [(2, 0, None, 2, 0, 1, 0)]


def test_double_array_leads_to_every_turn():
    rnd = random.Random(3)
    paths = sorted({bytes(rnd.randrange(3) for _ in range(20 * rnd.randint(0, 5))) for _ in range(500)})
    turns, starts, sizes, _ = prefix_tree.dense_turns(paths)
    trie = prefix_tree.pack(turns, starts, sizes)
    places = {}
    for path, start, size in zip(paths, starts, sizes):
        node = 0
        for depth in range(size):
            child = trie.base[node] + turns[start + depth]
            assert trie.check[child] == node
            assert places.setdefault(int(child), path[:20 * depth + 20]) == path[:20 * depth + 20]
            node = child
