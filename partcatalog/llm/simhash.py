"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of word shingles are compared bit-sliced: the fingerprints of a
candidate list are stored as 64 vertical bit planes, so that one bitwise
operation works on 64 pairs at once.  Carry-save counters add up the
differing bits, and words of 64 pairs in which every pair has passed the
allowed distance are abandoned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.llm.components import connected_components
from partcatalog.llm.texts import map_texts, record_batch
from partcatalog.session import checkpoint_dir

SEED = 42
# Fingerprints of one bucket that are compared in one task; larger buckets are
# dealt out as pairs of chunks.
CHUNK = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash (as a signed 64-bit integer) of the XXH64 hashes of a text's
    word shingles; 0 for a text without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, last, strict=False)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint long)`` of every document.  A-Z count as a-z;
    words are separated by ASCII white space; a null text counts as empty."""

    def measure() -> Callable[[bytes], tuple]:
        return lambda text: (fingerprint(text, shingle_words),)

    return map_texts(docs, measure, {"fingerprint": "long"})


def planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: row b holds bit b of every value, 64 values a word."""
    spare = -len(values) % 64 + 64
    padded = np.concatenate((values.astype(np.uint64), np.zeros(spare, np.uint64)))
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_at(bits: np.ndarray, wanted: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Indexes i for which ``wanted[i]`` and the values i and i + shift differ
    in at most ``radius`` bits."""
    padded = np.zeros((bits.shape[1] - 1) * 64, np.uint8)
    padded[: len(wanted)] = wanted
    alive = np.packbits(padded, bitorder="little").view(np.uint64)
    at = np.flatnonzero(alive)
    alive = alive[at]
    skip, turn = divmod(shift, 64)
    width = (radius + 1).bit_length()
    counters = [np.zeros(len(at), np.uint64) for _ in range(width)]
    for b in range(64):
        row = bits[b]
        low = np.minimum(at + skip, len(row) - 1)
        other = row[low]
        if turn:
            high = np.minimum(at + skip + 1, len(row) - 1)
            other = (other >> np.uint64(turn)) | (row[high] << np.uint64(64 - turn))
        carry = row[at] ^ other
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        alive &= ~carry
        if b % 8 == 7:
            over = _above(counters, radius)
            alive &= ~over
            left = alive != 0
            if not left.all():
                at, alive = at[left], alive[left]
                counters = [c[left] for c in counters]
                if not len(at):
                    return np.zeros(0, np.int64)
    hit = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(hit)
    return at[word] * 64 + bit


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose counter exceeds ``radius``."""
    more, same = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            same = same & counters[k]
        else:
            more |= same & counters[k]
            same = same & ~counters[k]
    return more


def forest(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``radius`` bits of each other under
    equal, sorted ``keys``: one spanning forest, never all pairs."""
    parent = np.arange(len(keys))
    a_out, b_out = [], []
    bits = planes(values)
    shift = 1
    while shift < len(keys):
        wanted = keys[shift:] == keys[:-shift]
        if not wanted.any():
            break
        wanted &= parent[shift:] != parent[:-shift]
        hits = close_at(bits, wanted, shift, radius) if wanted.any() else ()
        for i in hits:
            a, b = i, i + shift
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                a_out.append(i)
                b_out.append(i + shift)
        if len(hits):
            while (up := parent[parent]).tobytes() != parent.tobytes():
                parent = up
        shift += 1
    return values[np.array(a_out, np.int64)], values[np.array(b_out, np.int64)]


def _link_batches(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4

        def links(part: list[np.ndarray]) -> pa.RecordBatch:
            new = np.any([c[1:] != c[:-1] for c in part[:3]], axis=0)
            group = np.concatenate(([0], np.cumsum(new)))[: len(part[0])]
            a, b = forest(group, part[3], radius)
            return record_batch({"a": "long", "b": "long"}, [a, b])

        for batch in batches:
            held = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns, strict=True)]
            same = np.all([c == c[-1] for c in held[:3]], axis=0)
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:
                yield links([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if len(held[0]):
            yield links(held)

    return work


def close_fingerprints(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at
    most ``radius`` bits apart.

    The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within
    the radius agree on at least two blocks, so each pair of blocks is one
    bucket key and no close pair is missed.  Buckets above ``CHUNK`` values are
    dealt out as pairs of chunks.
    """
    n = radius + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(n)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    fp = F.col("fingerprint")
    keys = F.array(*[fp.bitwiseAND(F.lit(signed[i] | signed[j])) for i, j in combinations(range(n), 2)])
    rows = distinct.select("fingerprint", F.posexplode(keys).alias("blocks", "bits"))
    sizes = rows.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = rows.join(sizes, ["blocks", "bits"]).withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("long"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    dealt = dealt.select("blocks", "bits", "fingerprint", "chunks", own.alias("own"), other.alias("other"))
    pair = F.least("own", "other") * F.col("chunks") + F.greatest("own", "other")
    dealt = dealt.select(F.col("blocks").cast("long").alias("blocks"), "bits", pair.alias("pair"), "fingerprint")
    return (
        dealt.repartition("blocks", "bits", "pair")
        .sortWithinPartitions("blocks", "bits", "pair", "fingerprint")
        .mapInArrow(_link_batches(radius), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint long, component_id)`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, itself
    included.  Documents without words share fingerprint 0.  Rows with a null
    doc_id are kept; they take part in no minimum.  An empty table gives none.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(distinct, radius)
    first = distinct.where(F.col("first_id").isNotNull())
    by_id = (
        links.join(first.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a")), "a")
        .join(first.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b")), "b")
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )
    groups = connected_components(by_id)
    named = distinct.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
