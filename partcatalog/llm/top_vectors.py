"""Exact top-k search by inner product, without random access.

Within a block of vectors, every dimension is a sorted list.  A query reads the
lists step by step from its best end and keeps a lower and an upper bound of
every vector's score.  It stops once only a few vectors can still reach the
k-th lower bound; their exact scores are then computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partcatalog.llm.texts import ddl, record_batch

# Vectors and queries that meet in one task.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 512
# List entries read per step, and candidates whose scores are resolved at once.
STEP = 512
RESOLVE = 256
HIT = {"query_id": "long", "vec_id": "long", "score": "long"}


class SortedLists:
    """The sorted lists of one block of integer vectors, in both directions."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        order = np.argsort(vectors, axis=0, kind="stable").T
        self.order = np.stack((order, order[:, ::-1]))
        self.values = np.stack([np.take_along_axis(vectors.T, o, axis=1) for o in self.order]).astype(np.float64)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Indexes of vectors that include the ``k`` best and all ties."""
        n = len(self.vectors)
        used = np.flatnonzero(query)
        if n <= max(k, RESOLVE) or not len(used):
            return np.arange(n)
        weights = query[used].astype(np.float64)[:, None]
        down = (query[used] > 0).astype(np.int64)  # read from the end that adds most
        least = self.values[down, used, -1:] * weights
        lower, seen = np.zeros(n), np.zeros((len(used), n), np.float32)
        rows = np.arange(len(used))[:, None]
        left = np.arange(n)
        for i in range(0, n, STEP):
            ids = self.order[down, used, i : i + STEP]
            gain = self.values[down, used, i : i + STEP] * weights - least  # an unread entry adds 0 at least
            lower += np.bincount(ids.ravel(), gain.ravel(), n)
            seen[rows, ids] = 1
            frontier = gain[:, -1]
            bar = np.partition(lower, n - k)[n - k]
            # Single precision is rounded up by a margin, so no bound is too low.
            upper = lower + (frontier.sum() - frontier.astype(np.float32) @ seen) + 1e-5 * frontier.sum() + 1
            left = np.flatnonzero(upper >= bar)
            if len(left) <= max(RESOLVE, k):
                break
        return left


def _search(k: int):
    def work(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            """Ids and vectors; of rows that share an id, the smallest vector."""
            ids, rows = table.column("vec_id").to_numpy(), table.column("vector").to_pylist()
            out = np.zeros((len(rows), width), np.int64)
            for row, values in zip(out, rows, strict=True):
                row[: len(values)] = values
            if len(np.unique(ids)) < len(ids):
                order = np.lexsort((*out.T[::-1], ids))
                first = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
                ids, out = ids[first], out[first]
            return ids, out

        width = max([0, *(len(v) for t in (vectors, queries) for v in t.column("vector"))])
        hits: list[list[np.ndarray]] = [[], [], []]
        if vectors.num_rows and queries.num_rows:
            ids, own = matrix(vectors)
            lists = SortedLists(own)
            for query_id, query in zip(*matrix(queries), strict=True):
                near = lists.candidates(query, k + 1)  # the query itself may be among them
                near = near[ids[near] != query_id]
                scores = lists.vectors[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                for out, values in zip(hits, (np.full(len(best), query_id), ids[near][best], scores[best]), strict=True):
                    out.append(values)
        return pa.Table.from_batches([record_batch(HIT, [np.concatenate(h) if h else [] for h in hits])])

    return work


def _every(blocks: int) -> Column:
    """Repeats a row for each block number."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query, the ``k`` other
    vectors with the highest inner product, ties to the smaller vec_id.

    ``vectors`` holds ``vec_id`` and ``vector`` (array of whole numbers); null
    vectors take no part, and shorter vectors count as filled up with zeros.  Of
    rows that share a vec_id, only the smallest vector takes part.
    Queries and vectors are dealt into blocks that meet pairwise.
    """
    usable = vectors.select("vec_id", "vector", is_query.alias("asks")).where("vector is not null and vec_id is not null")
    n, asking = usable.agg(F.count("vec_id"), F.count_if("asks")).first()
    vector_blocks, query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1
    place = F.xxhash64("vec_id")
    left = usable.select(
        F.pmod(place, F.lit(vector_blocks)).cast("int").alias("vector_block"),
        _every(query_blocks).alias("query_block"), "vec_id", "vector",
    )
    right = usable.where("asks").select(
        _every(vector_blocks).alias("vector_block"),
        F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"), "vec_id", "vector",
    )
    keys = ("vector_block", "query_block")
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), ddl(HIT))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_numbers(values: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component x, or null if the array or a
    component is null, infinite or not a number."""
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(finite, F.transform(values, lambda x: F.floor(scale * x.cast("double")).cast("long")))
