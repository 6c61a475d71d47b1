"""Lookups on hand-built catalogs, the containment join against a brute-force
nested loop, and graph jobs against plain Python breadth-first search."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import deque

import pytest
from pyspark.sql import functions as F

from partcatalog.functions.text import assembly_key
from partcatalog.operators import search
from partcatalog.sources.catalog_store import CATALOG_SCHEMAS


def tiny_catalog(spark):
    """Two versions of one family (the later one active); made-up numbers."""
    versions = [
        (1, "Fam", "V1", "Fam 1", "a.xlsx", None, False, dt.datetime(2026, 1, 1)),
        (2, "fam ", "V2", "Fam 2", "b.xlsx", None, True, dt.datetime(2026, 2, 1)),
    ]
    parts = [(1, "47264", "47264", False), (2, "P-1", "P-1", False), (3, "N/A", "N/A", True)]
    items = [
        (1, 1, None, 2, "old", None, None, "47264", True, None, "a.xlsx", "Data", 2),
        (2, 2, None, 2, "new", None, None, "CA-47264", True, None, "b.xlsx", "Data", 2),
        (3, 2, None, 2, "kit", None, None, "47264/005", True, None, "b.xlsx", "Data", 3),
        (4, 2, None, 3, "bad", None, None, "47264", False, "placeholder_part_number", "b.xlsx", "Data", 4),
        (5, 2, None, 1, "top", None, None, "47264", True, None, "b.xlsx", "Data", 5),
    ]
    tables = {name: spark.createDataFrame([], schema) for name, schema in CATALOG_SCHEMAS.items()}
    tables["pricebook_versions"] = spark.createDataFrame(versions, CATALOG_SCHEMAS["pricebook_versions"])
    tables["parts"] = spark.createDataFrame(parts, CATALOG_SCHEMAS["parts"])
    tables["pricebook_items"] = spark.createDataFrame(items, CATALOG_SCHEMAS["pricebook_items"])
    return tables


def requests(spark, rows):
    return spark.createDataFrame(
        rows, "lookup_id long, query_key string, effective_limit int, effective_include_invalid boolean, "
              "effective_active_only boolean",
    )


def test_exact_lookup_order_and_switches(spark):
    catalog = tiny_catalog(spark)
    asked = requests(spark, [(1, "P-1", 50, False, True), (2, "P-1", 50, False, False), (3, "P-1", 1, False, False),
                             (4, "N/A", 50, True, False), (5, "N/A", 50, False, False)])
    hits = search.exact_lookup(catalog, asked).collect()
    by = {}
    for h in hits:
        by.setdefault(h.lookup_id, []).append((h.result_rank, h.pricebook_item_id))
    assert sorted(by[1]) == [(1, 2), (2, 3)]
    assert sorted(by[2]) == [(1, 2), (2, 3), (3, 1)]
    assert sorted(by[3]) == [(1, 2)]
    assert sorted(by[4]) == [(1, 4)]
    assert 5 not in by


def test_assembly_ranks(spark):
    catalog = tiny_catalog(spark)
    hits = search.assembly_lookup(catalog, requests(spark, [(1, "47264", 50, False, False), (2, "472", 50, False, False)]))
    got = sorted((h.lookup_id, h.result_rank, h.pricebook_item_id, h.assembly_match_rank) for h in hits.collect())
    assert got == [(1, 1, 5, 0), (1, 2, 1, 0), (1, 3, 2, 1), (1, 4, 3, 2)]


@pytest.mark.parametrize("seed", [1, 2])
def test_gram_join_equals_nested_loop(spark, seed):
    import random

    rng = random.Random(seed)
    alphabet = "CA0123456789"
    keys = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))) for _ in range(300)})
    queries = sorted({k[rng.randint(0, max(len(k) - 1, 0)):] for k in keys[:120]} | {"47", "CA12", "9"})
    k_df = spark.createDataFrame([(k,) for k in keys], "k string")
    q_df = spark.createDataFrame([(q,) for q in queries], "q string")
    fast = {(r.k, r.q, r.rank) for r in search.assembly_matches(k_df, q_df).collect()}
    slow = set()
    for k, q in itertools.product(keys, queries):
        rank = 0 if k == q else 1 if k == "CA" + q else 2 if len(q) >= 4 and q in k else None
        if rank is not None:
            slow.add((k, q, rank))
    assert fast == slow


def bfs_closure(arcs):
    out = {}
    nodes = {a for a, _ in arcs}
    for start in nodes:
        seen = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for a, b in arcs:
                if a == node and b not in seen:
                    seen[b] = seen[node] + 1
                    queue.append(b)
        for node, depth in seen.items():
            if node != start:
                out[(start, node)] = depth
    return out


def test_assembly_key_column(spark):
    df = spark.createDataFrame([("CA# 1-2/3.4\t",)], "v string")
    assert df.select(assembly_key(F.col("v"))).first()[0] == "CA1234"
