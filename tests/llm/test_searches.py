"""Lexical and vector search against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from crashlens.llm import lexical_search, nearest_vectors
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(items: list[tuple], docs: list[tuple], best: int) -> list[tuple]:
    terms = lambda t: [x.translate(LOWER) for x in TERM.findall(t or "")]
    held = [(i, Counter(terms(t))) for i, t in docs]
    count, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df, out = Counter(t for _, c in held for t in c), []
    for item, text in items:
        found = []
        for doc, own in held:
            m = 75 + 25 * sum(own.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in terms(text) if own[t])
            found += [(-score, doc)] if score > 0 and doc is not None else []
        out += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(found)[:best])]
    return out


LOWER = {c: c + 32 for c in range(65, 91)}


def test_ranks_equal_scoring_each_item_alone(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    words = prose(1, 300).split() + prose(3, 40).split()
    items = [(i, " ".join(words[i * 7 % 300:i * 7 % 300 + 12] + words[:i % 5] * 2)) for i in range(30)]
    items += [(30, None), (31, ""), (3, "One, TWO \u00c9 two"), (None, "x\u6587 \u6587 x")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(map(str, ranked(items, [r[:2] for r in odd_rows], 5)))
    for group in (500, 9):
        monkeypatch.setattr(lexical_search, "ITEMS", group)
        assert sorted(str(tuple(r)) for r in lexical_search.search(frame, odd_docs, 5).collect()) == want
    assert lexical_search.search(frame, no_docs).count() == lexical_search.search(frame.limit(0), odd_docs).count() == 0


def test_shared_sums_hold_the_terms_of_each_item():
    items = [[1, 2, 3, 3, 4], [1, 2, 3, 3], [4, 2, 1], [9], [], [1, 2, 3, 3, 4]]
    graph = lexical_search.share_sums(items)

    def spread(operand: int) -> Counter:
        if operand < len(graph.leaves):
            return Counter(dict([graph.leaves[operand]]))
        a, b = graph.sums[operand - len(graph.leaves)]
        return spread(a) + spread(b)

    assert [sum(map(spread, own), Counter()) for own in graph.items] == [Counter(i) for i in items]
    assert graph.sums and graph.items[0] == graph.items[5] and len(graph.items[0]) == 1


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] * (1 + i % 3) + rng.normal(size=16) * 0.4).tolist() for i in range(900)]
    points += [points[0]] * 60
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 1.0]]
    frame = spark.createDataFrame([*enumerate(points), *enumerate(odd, 2000), (None, points[0])], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(frame, frame.where("vec_id % 20 = 0 OR vec_id > 1999"), 10).collect()
    x, met = np.array(points), 0
    queries = range(0, len(points), 20)
    for q in queries:
        scores = x @ x[q]
        scores[q] = -np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, *_ in own] == list(range(1, 11)) and all(abs(scores[v] - s) < 1e-9 for _, v, s in own)
        assert own == sorted(own, key=lambda r: (-round(r[2], 9), r[1]))
        met += len({v for _, v, _ in own} & set(np.lexsort([np.arange(len(x)), -scores.round(9)])[:10].tolist()))
    assert met >= 0.95 * 10 * len(queries)
    assert sorted((r.query_id, r.vec_id, r.score) for r in found if r.query_id > 1999) == [(2005, 2006, 4.0), (2006, 2005, 4.0)]
    assert nearest_vectors.nearest(frame.limit(0), frame).count() == nearest_vectors.nearest(frame, frame.limit(0)).count() == 0
