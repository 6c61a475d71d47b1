"""Documents whose word n-gram sets overlap almost entirely.

A set similarity join in two steps.  First, sets that may be similar are brought
together: a set is cut into ranges of n-gram hashes, more of them than the n-grams
in which two similar sets can differ, so similar sets agree on a whole range.  Then
each block of such sets gets inverted lists (n-gram to documents), and every
document searches them for those that occur often enough in its own lists: a heap
merges the short lists, and what they bring up is looked up in the long ones by
binary search (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.llm.components import connected_components
from partcatalog.llm.texts import ddl, id_and_text, map_texts, mix, record_batch, shingles, words
from partcatalog.session import checkpoint_dir

# A range of hashes speaks for a set only if it holds this many n-grams.
LEAST_IN_RANGE = 3
# N-grams that are searched together in one task; larger groups of candidates are
# dealt out as pairs of chunks.
BLOCK = 1 << 20
# Cost of a binary search against a step of the heap, which decides how many lists
# count as long.
PROBE_COST = 0.01

LINK = {"a": "long", "b": "long"}


def ngram_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is
    one run, and a text without words has none.  A-Z count as a-z."""
    hashes, _, _ = words(text.lower())
    return np.unique(shingles(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def set_key(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def required(percent: int, total: int | np.ndarray) -> int | np.ndarray:
    """N-grams that two sets with ``total`` members between them must share."""
    return -(-percent * total // (100 + percent))


def most_differing(percent: int, n: int) -> int:
    """N-grams that only one of two similar sets holds, at most, if one has ``n``."""
    total = n + 100 * n // percent
    return total - 2 * required(percent, total)


@cache
def _grade(percent: int, grade: int) -> tuple[int, int, np.ndarray]:
    """Smallest size of a grade and of the next one, and where the ranges of
    hashes begin for sets of the grade."""
    first, after = 1, 2
    for _ in range(grade):
        first, after = after, max(after + 1, -(-100 * after // percent) + 1, 3 * after // 2)
    ranges = 5 * (most_differing(percent, after - 1) + 1) // 4
    return first, after, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)


def range_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the ranges on which a similar set may agree with this one.

    Among similar sets, fewer ranges differ than are given here, so two of them
    share a key.  Sets of one grade use the same ranges; a set near the upper
    end of its grade also takes part in the next.
    """
    n = len(grams)
    if not n:
        return np.zeros(0, np.int64)
    grade = 0
    while _grade(percent, grade)[1] <= n:
        grade += 1
    differ = most_differing(percent, n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)))
    keys = []
    for g in (grade, grade + 1):
        first, _, begins = _grade(percent, g)
        if first > 100 * n // percent:
            break
        edges = np.concatenate(([0], np.searchsorted(grams, begins), [n]))
        full = np.flatnonzero(np.diff(edges) >= LEAST_IN_RANGE)[: differ + 1]
        if len(full) <= differ:
            full = np.arange(len(edges) - 1)
        place = mix(full.astype(np.uint64) + np.uint64(g << 40))
        keys.append(mix(sums[edges[full + 1]] - sums[edges[full]] + place))
    return np.concatenate(keys).view(np.int64)


def _to_first(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: where each key starts, and which rows hold
    another node than the first of their key."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return first, nodes != nodes[first]


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all sets.  Within a batch, the smallest set stands for a key and
    the others are linked to it at once, so that a key which many sets share
    reaches the shuffle once per batch."""
    for batch in batches:
        lists = batch.column(1)
        nodes = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
        pairs = np.unique(np.stack((lists.flatten().to_numpy(), nodes)), axis=1) if len(nodes) else np.zeros((2, 0), np.int64)
        first, later = _to_first(*pairs)
        linked = np.unique(np.stack((pairs[1, later], pairs[1, first[later]])), axis=1)
        alone = pairs[:, ~later]
        other = pa.array(np.concatenate((np.zeros(alone.shape[1], np.int64), linked[1])), mask=np.arange(alone.shape[1] + linked.shape[1]) < alone.shape[1])
        yield record_batch({"key": "long", **LINK}, [np.concatenate((alone[0], linked[0])), np.concatenate((alone[1], linked[0])), other])


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key: link every set to the first one under its key."""
    last = np.zeros((2, 0), np.int64)
    for batch in batches:
        made = batch.filter(batch.column(2).is_valid())
        yield record_batch(LINK, made.columns[1:])
        rows = batch.filter(batch.column(2).is_null())
        rows = np.concatenate((last, np.stack([c.to_numpy() for c in rows.columns[:2]])), axis=1)
        if rows.shape[1]:
            first, later = _to_first(*rows)
            last = rows[:, first[-1:]]
            yield record_batch(LINK, [rows[1, later], rows[1, first[later]]])


class InvertedLists:
    """Which sets of a block hold each n-gram."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.n = percent, len(sets)
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        grams, self.gram_of = np.unique(np.concatenate(sets), return_inverse=True)
        # A posting is the number of the n-gram and of the set in one integer.
        self.postings = np.sort(self.gram_of * self.n + np.repeat(np.arange(self.n), self.sizes))
        self.lengths = np.bincount(self.gram_of, minlength=len(grams))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def similar(self, query: int, wanted: np.ndarray) -> np.ndarray:
        """Sets similar to the set ``query``, of those that are ``wanted``."""
        own = self.gram_of[self.ends[query] - self.sizes[query] : self.ends[query]]
        lengths = self.lengths[own]
        order = np.argsort(lengths, kind="stable")
        own, lengths = own[order], lengths[order]
        size = len(own)
        least = int(required(self.percent, size + -(-self.percent * size // 100)))
        long = min(least - 1, int(least / (PROBE_COST * np.log2(lengths[-1] + 1) + 1)))
        short = []
        for gram, length in zip(own[: size - long].tolist(), lengths[: size - long].tolist(), strict=True):
            if length > 1:  # otherwise only the query itself holds it
                start = self.starts[gram]
                holders = self.postings[start : start + length] - gram * self.n
                short.append(holders[wanted[holders]].tolist())
        counted = [(d, sum(1 for _ in same)) for d, same in groupby(merge(*short))]
        found = np.array([c for c in counted if c[1] >= least - long], np.int64).reshape(-1, 2)
        near, shared = found[:, 0], found[:, 1]
        probes = (own[size - long :, None] * self.n + near).ravel()
        at = np.minimum(np.searchsorted(self.postings, probes), len(self.postings) - 1)
        shared = shared + (self.postings[at] == probes).reshape(long, len(near)).sum(axis=0)
        return near[shared >= required(self.percent, size + self.sizes[near])]

    def forest(self) -> Iterator[tuple[int, int]]:
        """Links that connect all similar sets.  A set that is connected already
        is not looked for again, so a group of copies never gives all its pairs."""
        left = np.ones(self.n, bool)
        for root in range(self.n):
            reached = [root] if left[root] else []
            left[root] = False
            while reached:
                query = reached.pop()
                for found in self.similar(query, left).tolist():
                    left[found] = False
                    reached.append(found)
                    yield query, found


def _search_batches(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (group, pair, node, text) sorted by group and pair: links between
    the similar sets of each.  Small groups share a block of inverted lists."""

    def links(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.array(list(InvertedLists(sets, percent).forest()), np.int64).reshape(-1, 2)
        return record_batch(LINK, list(np.array(nodes, np.int64)[pairs.T]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[int] = []
        sets: list[np.ndarray] = []
        grams, last = 0, None
        for batch in batches:
            for *group, node, text in zip(*[c.to_pylist() for c in batch.columns[:3]], batch.column(3), strict=True):
                if group != last and grams >= BLOCK:
                    yield links(nodes, sets)
                    nodes, sets, grams = [], [], 0
                found = ngram_set(text.as_py(), size)
                nodes.append(node)
                sets.append(found)
                grams, last = grams + len(found), group
        if nodes:
            yield links(nodes, sets)

    return work


def _similar_links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between set keys that connect all similar sets of ``docs``.
    ``sets`` holds (node, n_grams, keys) of every document."""
    keyed = sets.select("node", "keys").mapInArrow(_key_batches, ddl({"key": "long", **LINK}))
    may_link = keyed.repartition("key").sortWithinPartitions("key", "a").mapInArrow(_link_batches, ddl(LINK))
    groups = connected_components(may_link)

    weights = sets.groupBy("node").agg(F.max("n_grams").alias("n")).join(groups, "node")
    chunks = weights.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).cast("long").alias("chunks"))
    own = F.pmod(F.xxhash64("node"), F.col("chunks"))
    dealt = groups.join(chunks, "component").select(
        "node", "component", "chunks", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other")
    )
    pair = F.least("own", "other") * F.col("chunks") + F.greatest("own", "other")

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [set_key(ngram_set(text.as_py(), size)) for text in batch.column(0)]
            yield record_batch({"node": "long", "text": "binary"}, [nodes, batch.column(0)])

    texts = id_and_text(docs).select("text").mapInArrow(keys_of, "node long, text binary")
    one_each = texts.groupBy("node").agg(F.min("text").alias("text"))  # copies meet before the shuffle
    return (
        one_each.join(dealt, "node")
        .select("component", pair.alias("pair"), "node", "text")
        .repartition("component", "pair")
        .sortWithinPartitions("component", "pair", "node")
        .mapInArrow(_search_batches(size, percent), ddl(LINK))
    )


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs``.

    A document's set holds its distinct runs of ``size`` words.  Two documents
    are linked if their sets share at least ``percent`` % of what they hold
    together; ``component_id`` is the smallest doc_id reachable over links,
    itself included.  Null texts and texts without words have an empty set and
    are linked to nothing.  Rows with a null doc_id are kept and take part in no
    minimum; rows that share a doc_id are documents of their own.  An empty table
    gives no rows.
    """
    checkpoint_dir(docs.sparkSession)

    def measure() -> Callable[[bytes], tuple]:
        def of_text(text: bytes) -> tuple:
            grams = ngram_set(text, size)
            return len(grams), set_key(grams), range_keys(grams, percent)

        return of_text

    marked = map_texts(docs, measure, {"n_grams": "long", "node": "long", "keys": "array<long>"}).checkpoint()
    links = _similar_links(docs, marked.where("n_grams > 0"), size, percent)
    groups = connected_components(links)
    first = marked.where("n_grams > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    joined = first.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("node", "component_id")
    return marked.join(named, "node", "left").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.when(F.col("n_grams") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
