"""Free-text search and part numbers written inside longer texts (made up)."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from partcatalog.operators import search


def small_catalog(spark, texts: list[tuple[int, int, str]], parts: list[tuple[int, str, bool]] = ()) -> dict:
    """Items as ``(version, part, search text)`` in three versions, the first inactive."""
    versions = [(v, v > 1, dt.datetime(2026, v, 1)) for v in (1, 2, 3)]
    items = [(i, v, p, i != 3) for i, (v, p, _) in enumerate(texts, start=1)]
    return {
        "pricebook_versions": spark.createDataFrame(versions, "pricebook_version_id bigint, is_active boolean, created_at timestamp"),
        "pricebook_items": spark.createDataFrame(
            items, "pricebook_item_id bigint, pricebook_version_id bigint, part_id bigint, is_valid_candidate boolean"
        ),
        "item_search_index": spark.createDataFrame(
            [(i, t) for i, (_, _, t) in enumerate(texts, start=1)], "pricebook_item_id bigint, search_text string"
        ),
        "parts": spark.createDataFrame(
            [(i, n, n.upper().replace(" ", ""), f) for i, n, f in parts],
            "part_id bigint, part_number string, part_number_normalized string, is_placeholder boolean",
        ),
    }


def expected_hits(texts, query: str, limit: int) -> list[tuple[int, float]]:
    words = {i: re.findall(r"\w+", t.lower()) for i, (v, _, t) in enumerate(texts, start=1) if v > 1}
    mean = sum(map(len, words.values())) / len(words)
    scores = {}
    for i, found in words.items():
        total = 0.0
        for token in set(re.findall(r"\w+", query.lower())) & set(found):
            n = sum(token in w for w in words.values())
            f = found.count(token)
            total += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(found) / mean)
        if total:
            scores[i] = round(total, 4)
    return sorted(scores.items(), key=lambda x: (-x[1], -texts[x[0] - 1][0], x[0]))[:limit]


def test_part_mentions_take_whole_and_longest_numbers(spark):
    parts = [(1, "4711", False), (2, "4711-a", False), (3, "123", False), (4, "N/A-X", True), (5, "99 / 100", False), (6, "ÄB12", False)]
    catalog = small_catalog(spark, [(2, 1, ""), (3, 1, ""), (2, 2, ""), (1, 5, "")], parts)
    texts = [
        (1, "need PN 4711-A now"), (2, "(4711)"), (3, "x4711 47110 4711é"), (4, "4711-A, 4711/B"), (5, "123 N/A-X"),
        (6, "a 99/100 b"), (7, None), (8, "no. äb12!"), (9, "-" * 3000 + "4711"),
    ]
    found = search.part_mentions(catalog, spark.createDataFrame(texts, "lookup_id bigint, text string")).collect()
    assert sorted((r.lookup_id, r.part_id) for r in found) == [(1, 2), (2, 1), (4, 1), (4, 2), (6, 5), (8, 6), (9, 1)]
    assert {r.part_id: (r.part_number, r.active_item_count) for r in found} == {
        1: ("4711", 2), 2: ("4711-a", 0), 5: ("99 / 100", 0), 6: ("ÄB12", 0),
    }
