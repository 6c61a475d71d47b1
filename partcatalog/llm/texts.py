"""Helpers shared by the text operators: one output row per document, and
word hashes computed over whole byte arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}

# Bytes per slice when whole texts are scanned; bounds memory for long texts.
SLICE = 1 << 22
# Texts whose results are held at once, however many rows Spark hands over together.
HELD_TEXTS = 1024
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class Memo(dict):
    """Remembers what ``compute`` gives for recent keys, between ``limit`` and
    twice as many: when it is full, its keys become the older generation."""

    def __init__(self, compute: Callable, limit: int) -> None:
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key: object) -> object:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value


def record_batch(columns: dict[str, str], values: list) -> pa.RecordBatch:
    """A record batch of ``columns`` (name to Spark type) from one sequence each."""
    arrays = [
        v if isinstance(v, pa.Array) else pa.array(v, ARROW_TYPES[kind])
        for v, kind in zip(values, columns.values(), strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``HELD_TEXTS`` at once; none of the batches is empty."""
    for whole in batches:
        for i in range(0, whole.num_rows, HELD_TEXTS):
            yield whole.slice(i, HELD_TEXTS)


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``; a null text counts as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def map_texts(
    docs: DataFrame, measure: Callable[[], Callable[[bytes], tuple]], columns: dict[str, str], carry: bool = False
) -> DataFrame:
    """One row per document: ``doc_id`` and ``columns``.

    ``measure()`` is called once per task and returns a function from the
    bytes of a whole text to the values of ``columns``.  With ``carry``, a
    column ``document`` holds the whole row of ``docs``, whatever its columns;
    the text is read from there, so that a task holds it once.
    """
    out = {"doc_id": "long", **columns}
    schema = StructType.fromDDL(ddl(out))
    if carry:
        row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row)
        schema = schema.add(texts.schema["document"])
    else:
        texts = id_and_text(docs)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = measure()
        for batch in small_batches(batches):
            found = batch.column(1).field("text").cast(pa.binary()) if carry else batch.column(1)
            rows = [of_text(t.as_py() or b"") for t in found]
            made = record_batch(out, [batch.column(0), *map(list, zip(*rows, strict=True))])
            if carry:
                made = pa.RecordBatch.from_arrays([*made.columns, batch.column(1)], names=[*out, "document"])
            yield made

    return texts.mapInArrow(work, schema)


def hash_below(size: int, n: Column | int) -> Column:
    """Whether a row's doc_id has one of the ``size`` smallest hashes among ``n``
    rows, or one little above them.  It leaves a sample of known size to sort
    instead of up to ``size`` rows of every partition."""
    share = (size + 8 * size**0.5 + 20) / n
    return F.xxhash64("doc_id").cast("double") <= share * 2.0**64 - 2.0**63


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; ``data`` has 8 spare bytes at its end."""
    view = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        chunk = view[at]
        short = np.minimum(left, 8)
        chunk = chunk & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - short.astype(np.uint64) * np.uint64(8)))
        h[rows] = mix(h[rows] * np.uint64(0x9E3779B97F4A7C15) + chunk)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return h


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word (a run of bytes other than
    ASCII white space), in order.  Equal words have equal hashes."""
    hashes, firsts, lasts = [], [], []
    begin = 0
    while begin < len(text):
        end = min(len(text), begin + SLICE)
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        data = np.frombuffer(text[begin:end] + b" " + bytes(8), np.uint8)
        space = SPACE[data[:-8]]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            hashes.append(_hash_spans(data, starts, ends))
            firsts.append(starts + begin)
            lasts.append(ends + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(lasts)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words (none if fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = hashes[:n].copy()
    for k in range(1, size):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return h
