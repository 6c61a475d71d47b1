"""Token ids as flat binary files for training.

A folder holds, for each part, ``part-N.tokens`` (unsigned little-endian
integers, 2 or 4 bytes each), ``part-N.ends`` (a 64-bit offset after each
document, counted from the part's start) and ``part-N.docs`` (64-bit doc_ids).
``index.json`` lists the parts with the tokens that lie before each of them, so
a document's global position is its part's base plus its own offset, and any
piece can be memory-mapped.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog.llm.texts import ddl, id_and_text, record_batch
from partcatalog.llm.word_tokens import share_vocabulary, word_tokens

END_ID = 2
PART = {"part": "long", "documents": "long", "tokens": "long"}
DOCUMENT = {"doc_id": "long", "start": "long", "n_tokens": "long", "ids": "binary"}
# Tokens handed to Spark per batch when files are read.
READ_TOKENS = 1 << 21


def mounted_path(folder: str) -> str:
    """The path of a shared folder that all machines mount; memory-mapping
    needs one, so addresses of object stores are refused."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder, not {folder}")
    return unquote(url.path)


def _write(path: str, data: np.ndarray | list[int], kind: str) -> None:
    np.asarray(data, kind).tofile(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode all documents in ascending doc_id order into ``folder``, which
    must not exist yet.

    Each document is its token ids and ``end_id``; a null text is only
    ``end_id``.  Null doc_ids come first and are stored as the smallest 64-bit
    integer; equal doc_ids are ordered by a hash of the text.  A retried task writes the same
    bytes again and renames its finished files into place.
    """
    spark = docs.sparkSession
    path = mounted_path(folder)
    os.makedirs(path)
    vocabulary = share_vocabulary(spark, tokenizer_path)
    largest = max(*json.loads(vocabulary.value)["model"]["vocab"].values(), end_id)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_tokens(vocabulary.value)
        part = TaskContext.get().partitionId()
        base, draft = f"{path}/part-{part:06d}", f"{path}/draft-{uuid.uuid4().hex}"
        ids, sizes = [], []
        with open(f"{draft}.tokens", "wb") as out:
            for batch in batches:
                ids.append(batch.column(0).fill_null(-(2**63)).to_numpy(zero_copy_only=False))
                for text in batch.column(1):
                    tokens = np.frombuffer(memo.encode(text.as_py()) + end, "<u4")
                    out.write(tokens.astype(kind).tobytes())
                    sizes.append(len(tokens))
        _write(f"{draft}.ends", np.cumsum(np.array(sizes, np.uint64), dtype=np.uint64), "<u8")
        _write(f"{draft}.docs", np.concatenate(ids) if ids else [], "<i8")
        for kind_of_file in ("tokens", "ends", "docs"):
            os.replace(f"{draft}.{kind_of_file}", f"{base}.{kind_of_file}")
        yield record_batch(PART, [[part], [len(sizes)], [sum(sizes)]])

    # Range bounds come from a sample of the keys, so a hash stands for the text.
    order = ("doc_id", F.xxhash64("text"), "text")
    ordered = id_and_text(docs).repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    parts = sorted(ordered.mapInArrow(work, ddl(PART)).collect())  # one row per file
    bases = [0, *accumulate(p.tokens for p in parts)]
    index = {"dtype": kind, "parts": [{"part": p.part, "documents": p.documents, "base": b} for p, b in zip(parts, bases, strict=False)]}
    with open(f"{path}/index.json", "w", encoding="utf-8") as file:
        json.dump(index, file)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in token files:
    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  Parts are memory-mapped."""
    path = mounted_path(folder)
    with open(f"{path}/index.json", encoding="utf-8") as file:
        index = json.load(file)
    kind = index["dtype"]
    parts = [(p["part"], p["base"]) for p in index["parts"] if p["documents"]]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name = f"{path}/part-{part:06d}"
                tokens = np.memmap(f"{name}.tokens", kind, "r")
                ends = np.fromfile(f"{name}.ends", "<u8").astype(np.int64)
                docs = np.fromfile(f"{name}.docs", "<i8")
                starts = np.concatenate(([0], ends[:-1]))
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_TOKENS, "right")))
                    own = slice(first, last)
                    ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[own], ends[own], strict=True)]
                    known = pa.array(docs[own], mask=docs[own] == -(2**63))
                    yield record_batch(DOCUMENT, [known, starts[own] + base, ends[own] - starts[own], ids])
                    first = last

    listed = spark.createDataFrame(parts, "part long, base long")
    return listed.repartition(max(1, len(parts))).mapInArrow(work, ddl(DOCUMENT))
