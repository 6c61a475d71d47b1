"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from conftest import prose

from partcatalog.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple[int, int, int, int]]:
    counts = [(i, Counter(plain_terms(text))) for i, text in docs if i is not None]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked: dict[int, set[str]] = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, terms in asked.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // total if total else 0
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in terms if t in c}
            scored.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items()), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out)


def invented(seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    known = prose(seed, 300).lower().replace(".", "").split()
    weights = [1 / (i + 1) for i in range(len(known))]
    docs = [(i, " ".join(rng.choices(known, weights, k=rng.randint(1, 120)))) for i in range(400)]
    docs += [(1000 + i, text) for i, text in docs[:40]]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "É1 x Y-z_w"), (None, known[0]), (7, "same id " + known[9])]
    items = [(i, " ".join(rng.choices(known, k=rng.randint(1, 40))).upper()) for i in range(20)]
    items += [(30, None), (31, " ,"), (32, "nowhere"), (33, "É1 x y"), (None, known[0]), (2, known[5])]
    return docs, items


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 500])
def test_ranking_equals_scoring_all(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "OPENED", 7)
    monkeypatch.setattr(lexical_search, "QUERIES", 15)  # two passes
    docs, items = invented(3)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = lexical_search.best_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 10)


def test_treap_holds_the_grid():
    rng = np.random.default_rng(1)
    grid = rng.integers(1, 50, (37, 90)) * (rng.random((37, 90)) < 0.1)
    rows, columns = np.nonzero(grid)
    treap = lexical_search.Treap(rows, columns, grid[rows, columns].astype(np.int64))
    names = np.arange(90)[::-1]
    for n in (1, 3, 20):
        own = rng.choice(37, n, replace=False)
        weights = rng.integers(0, 9, n)
        sums = weights @ grid[own]
        best = [c for c in np.lexsort((names, -sums)) if sums[c] > 0][:5]
        found, scores = treap.top(own, weights, names, 5)
        assert found.tolist() == best
        assert scores.tolist() == sums[best].tolist()


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, prose(1, 120), "x"), (2, None, "x")], "item_id long, text string, doc_id string")
    found = lexical_search.best_documents(odd_docs, items).collect()
    assert [(r.rank, r.doc_id) for r in found][:2] == [(1, 1), (2, 2)]
    assert lexical_search.best_documents(no_docs, items).count() == 0
    assert lexical_search.best_documents(odd_docs, items.limit(0)).count() == 0
