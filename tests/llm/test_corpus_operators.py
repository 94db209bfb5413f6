"""Duplicates, mixing, encoding and scoring against plain versions on small tables."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

from sluice.llm import arrays, graph, language_model, mixing, pieces, simhash, vectors
from tests.llm.rows import CLASHING, odd_texts, prose, table


def components(n, linked):
    """The smallest node that each node can reach."""
    label = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(i):
                if linked(i, j):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1400)]
    found = {r.node: r.root for r in graph.connected(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 1000 for i in range(1001, 1400)}}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    base = prose(1, 400).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 40)] + [prose(i, 50) for i in range(20)] + [None, "", "Ab c", "aB  c"]
    prints = [plain_fingerprint(t) for t in texts]
    expected = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    docs = table(spark, texts)
    for row in simhash.near_duplicate_groups(docs).collect():
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
        assert row.component_id == expected[row.doc_id]
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_drop_near_duplicates_keeps_one_of_repeated_rows(spark):
    docs = table(spark, odd_texts(), CLASHING)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count("same words here") == 1 and texts.count(None) + texts.count("") + texts.count(" \n\t ") == 1


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    rows = [(centres[i % 12] + rng.standard_normal(32) * (0.02 + 0.03 * (i % 7))).tolist() for i in range(240)]
    rows += [rows[0], [2 * x for x in rows[1]], None, [0.0] * 32, [float("nan")] + [1.0] * 31, [1.0] * 5, [1.0] * 5]
    usable = [v is not None and any(v) and not any(map(math.isnan, v)) for v in rows]

    def linked(i, j):
        if i == j or not (usable[i] and usable[j]) or len(rows[i]) != len(rows[j]):
            return False
        return np.dot(rows[i], rows[j]) / np.linalg.norm(rows[i]) / np.linalg.norm(rows[j]) >= vectors.MIN_COSINE

    links = [sum(linked(i, j) for j in range(len(rows))) for i in range(len(rows))]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(links)
    for i, smallest in enumerate(components(len(rows), linked)):
        assert found[i].component_id == smallest and found[i].kept == (i == smallest)


def test_lattice_points_are_nearest():
    points = np.random.default_rng(1).standard_normal((300, 8)) * 3
    found = vectors.nearest_lattice_points(points) / 2
    steps = vectors._shortest_steps() / 2
    distance = ((points - found) ** 2).sum(axis=1)
    assert len(np.unique(steps, axis=0)) == 240
    assert (distance <= ((points[:, None] - found[:, None] - steps) ** 2).sum(axis=2).min(axis=1) + 1e-9).all()


def test_mixing_targets_and_copies(spark):
    docs = table(spark, [(i + 100, prose(i, 100)) for i in range(300)], source="b")
    for source, n in (("a", 40), ("c", 600), (None, 100), ("empty", 0)):
        docs = docs.union(table(spark, [(1000 * n + i, prose(i, 50)) for i in range(n)] or [(99, None)], source=source))
    rows = mixing.mixing_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    names = ["a", "b", "c", "empty", None]
    size = {name: sum(r.size for r in {r.doc_id: r for r in rows if r.source == name}.values()) for name in names}
    weight = {name: mixing.WEIGHTS[i % 3] for i, name in enumerate(names)}
    full: set = set()
    while True:
        level = (1.5 * sum(size.values()) - sum(2 * size[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and level * weight[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for name in ("a", "b", "c", None):
        mine = [r for r in rows if r.source == name and r.source_size == size[name]]
        target = 2 * size[name] if name in full else level * weight[name]
        assert mine and all(r.target == pytest.approx(target) for r in mine)
        assert sum(r.taken for r in mine) == pytest.approx(target, rel=0.05)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in mine)
    again = {(r.doc_id, r.taken) for r in mixing.mixing_report(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.taken) for r in mixing.mixing_report(docs).collect()}


def test_mix_repeats_whole_rows(spark):
    docs = table(spark, [prose(i, 60) for i in range(200)], CLASHING)
    mixed, report = mixing.mix(docs), mixing.mixing_report(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in report.collect())


def test_pieces_equal_the_vocabulary_library(spark):
    texts = [text for _, text in odd_texts()] + ["  two  spaces ", "   ", "a\n b\tc\r\n", " " * 40 + "x", "日  日", "don't (stop) 3.14!", prose(4, 500)]
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    for row in pieces.encode_documents(table(spark, texts)).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "") and row.restored


def plain_scores(documents, order):
    """The same model with dictionaries."""
    tokens = {i: [*(text or "").encode().lower().split(), b"\n"] for i, text in documents}
    training = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for t in training for w in t)

    def with_preceding(text):
        padded = [b"\n"] * (order - 1) + text
        return [tuple(padded[i:i + order]) for i in range(len(text))]

    grams = {order: Counter(g for t in training for g in with_preceding(t))}
    for size in range(order - 1, 0, -1):
        grams[size] = Counter(g[1:] for g in grams[size + 1])

    def discount(values):
        n = [max(sum(v == k for v in values), 1e-9) for k in (1, 2, 3, 4)]
        share = n[0] / (n[0] + 2 * n[1])
        return [0.0] + [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0), k) for k in (1, 2, 3)]

    off = {size: discount(found.values()) for size, found in grams.items()}
    total, left = Counter(), Counter()
    for size, found in grams.items():
        for gram, n in found.items():
            total[size, gram[:-1]] += n
            left[size, gram[:-1]] += off[size][min(n, 3)]

    def probability(*gram):
        size, context = len(gram), gram[:-1]
        shorter = probability(*gram[1:]) if context else 1 / (len(counts) + 1)
        if not total[size, context]:
            return shorter
        n = grams[size][gram]
        return (n - off[size][min(n, 3)] + left[size, context] * shorter) / total[size, context]

    return counts, probability, {i: sum(math.log10(probability(*g)) for g in with_preceding(t)) for i, t in tokens.items()}


@pytest.mark.parametrize("order", [2, language_model.ORDER, 4])
def test_language_model(spark, order):
    documents = [(i, prose(i, 80, 30)) for i in range(60)] + [(60, None), (61, ""), (62, "Unseen zzz Ba BA ba")]
    counts, probability, scores = plain_scores(documents, order)
    rows = language_model.score_documents(table(spark, documents).repartition(3), order).collect()
    assert {r.held_out for r in rows} == {True, False}
    for row in rows:
        words = [*(documents[row.doc_id][1] or "").encode().lower().split(), b"\n"]
        assert row.score == pytest.approx(scores[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1))) for w in words))
    for context in ([b"ba"], [b"ba"] * (order - 1)):
        assert sum(probability(*context, w) for w in counts) + probability(*context, b"never seen") == pytest.approx(1)


def test_scores_depend_on_more_than_the_word_before(spark):
    texts = ["a b c", "d b e"] * 20
    held_out = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    docs = table(spark, texts + [(held_out[0], "a b c"), (held_out[1], "a b e")])
    scores = {r.doc_id: r.score for r in language_model.score_documents(docs).collect()}
    assert scores[held_out[0]] > scores[held_out[1]] + 0.5


@pytest.mark.parametrize("size", [0, 1, 7, 8, 15, 16, 1000, 70_000])
def test_stored_hashes_are_found_again(tmp_path, size):
    random = np.random.default_rng(size)
    hashes = np.unique(random.integers(0, 2 ** 64, 2 * size, np.uint64, endpoint=False)) if size else np.zeros(0, np.uint64)
    arrays.save_hashes(str(tmp_path), "some", 3, hashes[::2])
    found, at = arrays.find_hashes(str(tmp_path), "some", 3, hashes)
    assert found.tolist() == [i % 2 == 0 for i in range(len(hashes))]
    assert at[::2].tolist() == list(range(len(hashes[::2])))
    assert not arrays.find_hashes(str(tmp_path), "some", 4, hashes)[0].any()


def test_empty_stages_and_vectors(spark):
    empty = spark.createDataFrame([], CLASHING)
    assert simhash.drop_near_duplicates(empty).count() == mixing.mix(empty).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
