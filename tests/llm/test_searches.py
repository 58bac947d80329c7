"""Repeated passages, ranked search and hard negatives against brute force, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import column_order, cover_tree, impact_lists

DOCS = "doc_id long, text string, rest string, tiles int, spans string"


def _texts():
    """Invented words with shared passages, copies, odd characters, a long text and texts without words."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(60)
    texts = [prose(40) + passage + prose(30) for _ in range(12)] + [prose(80) for _ in range(8)]
    texts += [texts[0], texts[0], None, "", "a", "x" * 900, prose(5) + passage[:199], "ab" * 400, prose(6000) + passage, "Ünï\x00cödé " * 60]
    return texts


def _documents(spark, texts):
    rows = [(i, text, "other", 5, "column") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _without_repeats(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(byte for byte, out in zip(d, gone) if not out)
        yield len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("tile", [8192, 3])
@pytest.mark.parametrize("length", [200, 64])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, tile, length):
    """Small tiles split the places of a common passage, whose parts must still find each other."""
    monkeypatch.setattr(column_order, "TILE_ROWS", tile)
    texts = _texts()
    found = column_order.repeated_passages(_documents(spark, texts), length)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()}
    assert got == dict(enumerate(_without_repeats(texts, length)))


def test_no_documents_give_no_passages(spark):
    assert column_order.repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def _ranked(texts, queries, k):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    docs = [terms(text) for text in texts]
    filled, total = sum(1 for d in docs if d), sum(sum(d.values()) for d in docs)
    holders = Counter(word for d in docs for word in d)
    for query, text in enumerate(queries):
        points = []
        for i, doc in enumerate(docs):
            size = 25 + 75 * sum(doc.values()) * filled // total
            score = sum(
                n * math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[w] + 1))) * (10**9 * doc[w] // (1000 * doc[w] + 8 * size))
                for w, n in terms(text).items() if w in doc
            )
            if score:
                points.append((-score, i))
        yield from ((query, place + 1, i, -score) for place, (score, i) in enumerate(sorted(points)[:k]))


@pytest.mark.parametrize("k", [1, 10, 100])
@pytest.mark.parametrize("at_once", [2_000_000, 50])
def test_ranked_search_equals_brute_force(spark, monkeypatch, k, at_once):
    """Few terms at once make several passes of the same queries."""
    monkeypatch.setattr(impact_lists, "TERMS_AT_ONCE", at_once)
    texts = _texts()
    queries = [texts[1][:150].upper(), texts[3][50:300], "no such words 123", "", None, "x" * 900, "a A a a"]
    asked = spark.createDataFrame([(i, q, 1) for i, q in enumerate(queries)], "item_id long, text string, score int")
    found = impact_lists.search(_documents(spark, texts), asked.unionAll(asked), k)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(texts, queries, k))


def test_search_without_queries_or_documents_is_empty(spark):
    nothing, one = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert impact_lists.search(_documents(spark, ["a b"]), nothing).count() == 0
    assert impact_lists.search(spark.createDataFrame([], DOCS), one).count() == 0


def test_deep_tree_finds_the_best_of_each_window(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 4)
    rng = np.random.default_rng(5)
    # Rounded points repeat, so many scores tie.
    points, labels = np.round(rng.normal(size=(500, 3)) * 3), rng.integers(0, 3, 500)
    tree = cover_tree.CoverTree(points, np.arange(500)[::-1].copy(), labels)
    assert len(tree.centres) > 50
    windows = [(-math.inf, math.inf), (2, 9), (5, 5), (7, 3), (1000, 2000)]
    for query in points[:40]:
        found = tree.search(query, lambda rows: labels[rows] != 1, windows, 6)
        scores = points @ query
        for (low, high), (ids, best) in zip(windows, found):
            inside = [(-s, i) for s, i, label in zip(scores, tree.ids, labels) if low <= s <= high and label != 1]
            assert list(zip(-best, ids)) == sorted(inside)[:6]


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    points = [list(map(float, np.round(centres[i % 5] + rng.normal(size=6) * 0.4, 1))) for i in range(240)]
    rows = [(i, p, (i // 3) % 4, 1) for i, p in enumerate(points)]
    odd = [(300, None, 1, 1), (301, [0.0] * 5 + [math.nan], 1, 1), (302, [None] * 6, 1, 1), (303, points[0], None, 1), (None, points[0], 1, 1),
           (304, [], 1, 1), (305, [1.0, 2.0], 1, 1), (306, [0.0] * 6, 2, 1)]
    df = spark.createDataFrame(rows + odd + rows[:7], "vec_id long, embedding array<double>, label int, part int")
    got = sorted(map(tuple, cover_tree.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()))
    rows.append((306, [0.0] * 6, 2, 1))
    whole = {i: (np.floor(256 * np.array(p)).astype(int), label) for i, p, label, _ in rows}
    want = []
    for a in (i for i in whole if i % 20 == 0):
        ranked = sorted((-int(v @ whole[a][0]), i) for i, (v, _) in whole.items() if i != a)
        for score, p in [(-s, i) for s, i in ranked if whole[i][1] == whole[a][1]][:5]:
            close = [(i, -s) for s, i in ranked if whole[i][1] != whole[a][1] and 30 * score <= -100 * s <= 90 * score]
            want += [(a, p, rank + 1, i, score, s) for rank, (i, s) in enumerate(close[:10])]
    assert got == sorted(want) and got


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert cover_tree.hard_negatives(empty, F.col("vec_id") > 0).count() == 0
