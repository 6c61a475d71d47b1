"""Near-duplicate documents and repeated passages against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from conftest import SCHEMA, prose

from partcatalog.llm import passages, simhash
from partcatalog.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    texts = [r.text or "" for r in odd_docs.collect()]
    found = [r.fingerprint % (1 << 64) for r in simhash.fingerprints(odd_docs).collect()]
    assert found == [plain_fingerprint(t) for t in texts]


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40)
    values = np.concatenate([base ^ (np.int64(1) << rng.integers(0, 63, 40)) for _ in range(8)])
    bits = simhash.planes(values)
    found = 0
    for shift in (1, 40, 64, 80, 200):
        wanted = np.ones(len(values) - shift, bool)
        apart = np.bitwise_count((values[shift:] ^ values[:-shift]).view(np.uint64))
        for radius in (0, 1, 2, 3):
            close = simhash.close_at(bits, wanted, shift, radius)
            assert close.tolist() == np.flatnonzero(apart <= radius).tolist()
            found += len(close)
    assert found


def test_close_fingerprints_connect_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)  # so that buckets are dealt out in chunks
    rng = np.random.default_rng(4)
    values = [int(v) for v in rng.integers(-(2**63), 2**63 - 1, 30)]
    values += [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values[:3] for a, b in rng.integers(0, 63, (40, 2))]
    values = sorted(set(values))
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    groups = {r.node: r.component for r in connected_components(links).collect()}
    near = {v: [w for w in values if ((v ^ w) % (1 << 64)).bit_count() <= 3] for v in values}
    label, before = {v: v for v in values}, None
    while label != before:
        before, label = label, {v: min(label[w] for w in near[v]) for v in values}
    assert {v: groups.get(v, v) for v in values} == label


def test_near_duplicate_groups(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_docs.count()
    assert group[1] == group[2] == 1
    assert group[3] == group[4] == group[5] == 3
    assert group[10] == 10
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(61), 0) | {99: 99, 100: 99}


def test_repeated_passages(spark, odd_docs, no_docs):
    shared = prose(50, 90)
    words = shared.split()
    fuzzy = " ".join("changed" if i % 20 == 7 else w for i, w in enumerate(words))
    rows = [
        (20, prose(51, 200) + " " + shared + " " + prose(52, 100)),
        (21, prose(53, 150) + " " + shared),
        (22, fuzzy + " " + prose(54, 150)),
        (23, prose(55, 300)),
        (24, prose(56, 100) + " " + " ".join(words[:30])),  # shorter than a passage
    ]
    docs = odd_docs.unionByName(spark.createDataFrame([(i, t, None, None, None, None, 1) for i, t in rows], SCHEMA))
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {2, 21, 22}
    assert found[21].first_doc_id == 20
    assert dict(rows)[21].encode()[found[21].begin : found[21].end].decode() == shared
    assert found[22].n_words >= 85
    assert 0.9 <= found[22].similarity < 1
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert 2 not in left
    assert left[21].strip() == prose(53, 150)
    assert left[20] == dict(rows)[20]
    assert {None, 3, 4, 5, 7, 8, 23, 24} <= set(left)
    assert passages.repeated_passages(no_docs).count() == 0


def spans(found, doc_id: int, text: str) -> list[str]:
    """The distinct passages of a document, in order."""
    cuts = sorted({(r.begin, r.end) for r in found if r.doc_id == doc_id})
    return [text.encode()[a:b].decode() for a, b in cuts]


def test_all_passages_of_a_frame_are_found(spark):
    header, footer = prose(60, 60), prose(61, 60)
    texts = {i: f"{header} {prose(70 + i, n)} {footer}" for i, n in enumerate((300, 100, 250, 500))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert {i: spans(found, i, texts[i]) for i in texts} == {0: []} | dict.fromkeys((1, 2, 3), [header, footer])


def test_a_passage_after_a_gap_stands_alone():
    a = np.arange(400)
    b = a.copy()
    b[200:230] = -1  # 30 other words cost more than the 100 words after them give
    assert [p[:2] for p in passages.align(a[:330], b[:330], [(5, 5)])] == [(0, 200), (230, 330)]


def test_every_copy_of_a_passage_is_found(spark):
    notice, other = prose(80, 70), prose(81, 200)
    own = [prose(90 + i, 150) for i in range(4)]
    texts = {1: f"{other} {notice}", 2: f" {notice} ".join(own), 3: " ".join([notice] * 40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert spans(found, 2, texts[2]) == [notice] * 3
    left = {r.doc_id: r.text.split() for r in passages.remove_repeated_passages(docs).collect()}
    assert left == {1: texts[1].split(), 2: " ".join(own).split()}


def long_words(seed: int, n: int, letters: str) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(letters), rng.integers(8, 40))) for _ in range(n)]


@pytest.mark.parametrize("letters", ["éèàüñøabc", "漢字仮名交文書本日語"])
def test_passages_are_followed_to_their_ends(spark, letters):
    """Document 1 holds the first words of what 2 and 3 share, so these words
    link 3 to it and not to document 2."""
    texts = {}
    for k in range(6):
        shared = long_words(k, 245, letters)
        own = [long_words(100 + 10 * k + i, 150, letters) for i in range(5)]
        texts[10 * k + 1] = own[0] + shared[:45]
        texts[10 * k + 2] = own[1] + shared
        texts[10 * k + 3] = own[2] + shared + own[3]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in passages.remove_repeated_passages(docs).collect()}
    for k in range(6):
        own, later = texts[10 * k + 2], texts[10 * k + 3]
        assert left[10 * k + 2] == own
        assert left[10 * k + 3] == later[:150] + later[-150:]


def test_a_match_that_reaches_a_cut_is_not_judged():
    a = np.arange(300)
    assert passages.align(a, a, [(100, 100)]) == [(0, 300, 0, 300, 1.0)]
    for a_cut, b_cut in [((True, False), (False, False)), ((False, False), (False, True))]:
        with pytest.raises(passages.CutShortError):
            passages.align(a, a, [(100, 100)], a_cut, b_cut)


def test_columns_of_any_name_stay(spark):
    shared = prose(50, 90)
    rows = [(i, f"{prose(200 + i, 80)} {shared}", [1], i, "x") for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts array<int>, cut_id long, `a.b` string")
    left = passages.remove_repeated_passages(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text.strip(), r.cuts, r.cut_id, r["a.b"]) for r in left.collect()} == {
        1: (rows[0][1], [1], 1, "x"),
        2: (prose(202, 80), [1], 2, "x"),
    }
