"""Ranked search of texts by the words they share, over a K2-treap.

The asked terms and the documents of a block span a grid whose cells hold impacts:
how much a term adds to a document's score.  The treap cuts the grid into quarters,
again and again, keeps only cells that are not empty, and stores the highest impact
below each.  A query follows the rows of all its terms at once.  Ranges of documents
are opened best first, by the sum of the impacts they can reach at most, until no
range can change the list of the best documents any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partcatalog.llm.texts import ddl, id_and_text, record_batch
from partcatalog.session import checkpoint_dir

# Influence of a document's length on its impacts, in percent, and how slowly
# repeated terms stop to count, in tenths.
LENGTH_PERCENT = 90
SATURATION_TENTHS = 8
# Queries searched in one pass, grid cells in one treap, ranges opened at once.
QUERIES = 10_000
CELLS = 1 << 22
OPENED = 64

TERM_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# A-Z become a-z; every other ASCII character that is no letter or digit ends a term.
FOLD = bytes(c if c in TERM_BYTES else 32 for c in bytes(range(256)).lower())

COUNTED = {"doc_id": "long", "length": "long", "terms": "array<int>", "times": "array<int>"}
HIT = {"item_id": "long", "doc_id": "long", "score": "long"}


def text_terms(text: bytes) -> list[bytes]:
    """All terms of a text: runs of letters, digits and non-ASCII characters."""
    return text.translate(FOLD).split()


def _spread(values: np.ndarray) -> np.ndarray:
    """Moves bit i of every value to bit 2 i."""
    v = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = (v | (v << np.uint64(shift))) & np.uint64(mask)
    return v


class Treap:
    """A grid of positive impacts as a quadtree with the highest impact of
    every cell.  Level 0 holds single entries; each level above halves rows and
    columns.  The children of a cell lie side by side in the level below, so a
    bit per quarter and the place of the first child find them."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, best = codes[order], impacts[order]
        self.best = [self._closed(best)]
        self.quarters = [np.zeros(1, np.uint8)]
        self.first = [np.zeros(1, np.int64)]
        while len(codes) > 1 or codes[0]:
            above = codes >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1])))
            best = np.maximum.reduceat(best, starts)
            filled = np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), starts)
            self.best.append(self._closed(best))
            self.quarters.append(self._closed(filled))
            self.first.append(self._closed(starts))
            codes = above[starts]

    @staticmethod
    def _closed(values: np.ndarray) -> np.ndarray:
        """One more entry, found at place -1: an empty cell."""
        return np.append(values, values.dtype.type(0))

    def top(self, rows: np.ndarray, weights: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` highest weighted sums over ``rows`` and their
        sums, above 0; equal sums by smaller ``names``."""
        order = count()
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        level, bar = len(self.best) - 1, 1
        inside = rows >> level == 0  # a term beyond the grid has no document here
        rows, weights = rows[inside], weights[inside]
        cells = np.zeros((1, len(rows)), np.int64)
        bounds = self.best[level][cells] @ weights
        ranges = [(-int(bounds[0]), next(order), level, np.zeros(1, np.int64), cells, bounds)]
        while ranges and -ranges[0][0] >= bar:
            _, _, level, begins, cells, bounds = heappop(ranges)
            open_still = bounds >= bar
            begins, cells, bounds = begins[open_still], cells[open_still], bounds[open_still]
            if not level:
                columns, scores = np.concatenate((columns, begins)), np.concatenate((scores, bounds))
                best = np.lexsort((names[columns], -scores))[:k]
                columns, scores = columns[best], scores[best]
                bar = max(1, int(scores[-1])) if len(scores) == k else 1
                continue
            quarters, first = self.quarters[level][cells], self.first[level][cells]
            lower = (rows >> (level - 1) & 1).astype(np.uint8) << 1
            halves = []
            for half in (0, 1):
                quarter = lower | np.uint8(half)
                before = np.bitwise_count(quarters & ((np.uint8(1) << quarter) - np.uint8(1)))
                halves.append(np.where(quarters >> quarter & 1, first + before, -1))
            cells = np.concatenate(halves)
            begins = np.concatenate((2 * begins, 2 * begins + 1))
            bounds = self.best[level - 1][cells] @ weights
            order_of = np.argsort(-bounds, kind="stable")
            order_of = order_of[bounds[order_of] >= bar]
            for i in range(0, len(order_of), OPENED):
                part = order_of[i : i + OPENED]
                heappush(ranges, (-int(bounds[part[0]]), next(order), level - 1, begins[part], cells[part], bounds[part]))
        return columns, scores


def impacts(times: np.ndarray, lengths: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """Impact of a term found ``times`` times in a document of ``lengths`` terms."""
    # Python integers: the product may exceed 64 bits in a large corpus.
    norm = np.array([LENGTH_PERCENT * n * n_docs // all_terms for n in lengths.tolist()], np.int64) + 100 - LENGTH_PERCENT
    return 1_000_000_000 * times // (1000 * times + SATURATION_TENTHS * norm)


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Length of every document and how often it holds each of the numbered terms."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1):
                found = text_terms(text.as_py())
                known = np.array([i for i in map(numbers.get, found) if i is not None], np.int32)
                own, n = np.unique(known, return_counts=True)
                lengths.append(len(found))
                terms.append(own)
                times.append(n.astype(np.int32))
            yield record_batch(COUNTED, [batch.column(0), lengths, terms, times])

    return id_and_text(docs).where("doc_id is not null").mapInArrow(work, ddl(COUNTED))


def _search_block(queries: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, all_terms: int, k: int):
    """Best documents of every query among the rows of a task, in treaps of at
    most ``CELLS`` cells (or one document)."""

    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, lengths = table.column("doc_id").to_numpy(), table.column("length").to_numpy()
        terms = table.column("terms").chunk(0)
        sizes = np.diff(terms.offsets.to_numpy())
        rows = terms.flatten().to_numpy().astype(np.int64)
        times = table.column("times").chunk(0).flatten().to_numpy().astype(np.int64)
        # Terms are numbered from rare to frequent, so documents that share
        # their rarest term become neighbours.
        rarest = rows[np.cumsum(sizes) - sizes]
        order = np.argsort(rarest, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        treap = Treap(rows, np.repeat(place, sizes), impacts(times, np.repeat(lengths, sizes), n_docs, all_terms))
        names = ids[order]
        out: list[list[np.ndarray]] = [[], [], []]
        for item_id, own, weights in queries:
            columns, scores = treap.top(own, weights, names, k)
            for column, values in zip(out, (np.full(len(columns), item_id), names[columns], scores), strict=True):
                column.append(values)
        return record_batch(HIT, [np.concatenate(c) if c else [] for c in out])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            cells += len(batch.column("terms").flatten())
            if cells >= CELLS:
                yield search(held)
                held, cells = [], 0
        if held:
            yield search(held)

    return work


def _search(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """Best documents per block of documents for one pass of queries."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    counted = _count_terms(docs, numbers).checkpoint()
    n_docs, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    frequency = np.zeros(len(numbers), np.int64)
    for row in holders.collect():  # at most one row per asked term
        frequency[row.term] = row["count"]
    renamed = np.argsort(np.argsort(frequency, kind="stable"))
    queries = []
    for item_id, terms in items.items():
        own = np.array([numbers[t] for t in terms if frequency[numbers[t]]], np.int64)
        if len(own):
            weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency[own].tolist()]
            queries.append((item_id, renamed[own], np.array(weights, np.int64)))

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers the terms of every document from rare to frequent."""
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times")
            sizes = np.diff(terms.offsets.to_numpy())
            rows, of_doc = renamed[terms.flatten().to_numpy()], np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((rows, of_doc))
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            made = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (rows[order], times.flatten().to_numpy()[order])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=list(COUNTED))

    search = _search_block(queries, n_docs, all_terms, k)
    return counted.where(F.size("terms") > 0).mapInArrow(lambda batches: search(rename(batches)), ddl(HIT))


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for every
    row (item_id, text) of ``queries``, equal scores by smaller doc_id.

    Every term that a query and a document share adds its rarity times its
    impact, once per query.  Documents that share no term are not listed, so
    null and empty texts on either side give no rows.  Rows with a null doc_id or
    item_id take no part and do not count as documents; rows that share a doc_id
    are documents of their own, and rows that share an item_id are one query.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    asked = queries.select(F.col("item_id").cast("long").alias("doc_id"), "text").where("item_id is not null and text is not null")
    passes = -(-asked.count() // QUERIES)
    found = spark.createDataFrame([], ddl(HIT))
    for i in range(passes):
        items: dict[int, set[bytes]] = {}
        for row in id_and_text(asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == i)).collect():
            items.setdefault(row.doc_id, set()).update(text_terms(bytes(row.text)))
        if items:
            found = found.unionByName(_search(docs, items, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
