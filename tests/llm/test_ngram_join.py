"""The n-gram join against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from conftest import prose

from partcatalog.llm import ngram_join


def plain_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows: list[tuple[int, str | None]], size: int, percent: int) -> list[tuple[int, int, int]]:
    sets = [plain_set(text, size) for _, text in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((row[0], len(s), first) for row, s, first in zip(rows, sets, label, strict=True))


def edited(text: str, rng: random.Random, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def invented(seed: int) -> list[tuple[int, str | None]]:
    """Families of texts with few and many edits, some around a shared passage."""
    rng = random.Random(seed)
    shared = prose(seed, 150)
    rows: list[str | None] = [None, "", "  ", "One", "one", "two words", "Two  words", "a b c d", "a b c"]
    for family, length in enumerate((8, 12, 30, 60, 100, 200, 400)):
        base = prose(seed + family, length)
        rows += [base] + [edited(base, rng, rng.randint(0, 1 + length // 40)) for _ in range(12)]
        rows += [f"{shared} {prose(seed + 100 + family, length)}"]
    rng.shuffle(rows)
    return list(enumerate(rows, 5))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("block", [ngram_join.BLOCK, 2000])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = invented(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = ngram_join.ngram_groups(docs, size, percent).collect()
    assert sorted(map(tuple, found)) == plain_groups(rows, size, percent)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (80, 90, 95):
        for n in (1, 2, 5, 9, 10, 17, 18, 26, 27, 100, 539, 540, 2000):
            for _ in range(20):
                union = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2))
                alone = len(union) * (100 - percent) // 100
                cut = rng.permutation(len(union))[:alone]
                split = rng.integers(0, alone + 1)
                a, b = np.delete(union, cut[:split]), np.delete(union, cut[split:])
                assert np.intersect1d(ngram_join.range_keys(a, percent), ngram_join.range_keys(b, percent)).size


def test_odd_rows(odd_docs, no_docs):
    found = ngram_join.ngram_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in found}
    assert group == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, None: None, 10: 10, 11: 11}
    assert ngram_join.ngram_groups(no_docs).count() == 0
