"""Byte-level BPE encoding and decoding by a table of ranks.

Encoding looks a whole pre-token up in a minimal perfect hash of the
vocabulary first.  Pre-tokens that are not in it are merged from bytes: a heap
holds the joinable neighbours of a linked list and yields the lowest rank next.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from partcatalog.llm.texts import Memo, ddl, id_and_text, record_batch

# How text is cut into pre-tokens: contractions, letters, numbers and other
# characters with at most one leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ".,;:!?#$%&*"
WIDE_SPACE = re.compile(r"\s\s\s")
# Pieces remembered per Python worker (up to twice as many).
MEMO_PIECES = 500_000
MASK = (1 << 64) - 1


class PerfectHash:
    """Maps ``keys`` one to one to the slots 0 to len(keys) - 1.

    Keys fall into buckets; a bucket stores the displacement that sends all of
    its keys to free slots, or the slot itself if it holds a single key.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.buckets = self.size // 2 + 1
        self.displace = [0] * self.buckets
        groups: dict[int, list[int]] = {}
        for h in map(xxhash.xxh3_64_intdigest, keys):
            groups.setdefault(h % self.buckets, []).append(h)
        free = [True] * self.size
        unused = 0
        for bucket, hashes in sorted(groups.items(), key=lambda g: -len(g[1])):
            if len(hashes) == 1:
                while not free[unused]:
                    unused += 1
                slots, self.displace[bucket] = [unused], -1 - unused
            else:
                d = 0
                while True:
                    slots = [self._slot(h, d) for h in hashes]
                    if all(free[s] for s in slots) and len(set(slots)) == len(slots):
                        break
                    d += 1
                self.displace[bucket] = d
            for s in slots:
                free[s] = False

    def _slot(self, h: int, d: int) -> int:
        return (((h ^ (d * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 & MASK) >> 20) % self.size

    def slot(self, key: bytes) -> int:
        """The slot of a key; any slot for bytes that are no key."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displace[h % self.buckets]
        return -1 - d if d < 0 else self._slot(h, d)


class Vocabulary:
    """Token bytes and ids of a rank file (base64 token and rank per line)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.pairs = [self.ranks.get(bytes((a, b))) for a in range(256) for b in range(256)]
        self.hash = PerfectHash(list(self.ranks))
        self.token_of = {rank: token for token, rank in self.ranks.items()}
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(self.ranks)
        for token, rank in self.ranks.items():
            self.slots[self.hash.slot(token)] = (token, rank)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.token_of.__getitem__, ids.tolist()))

    def whole(self, piece: bytes) -> int | None:
        """The id of a pre-token that is a token itself."""
        token, rank = self.slots[self.hash.slot(piece)]
        return rank if token == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbouring parts by lowest rank, leftmost first, until no
        joined pair is a token.  Parts are linked by the offset of the next."""
        n, rank_of = len(piece), self.ranks.get
        bits = n.bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # Rank, start and end of a joinable pair, in one number.
        pairs = self.pairs
        firsts = [pairs[a << 8 | b] for a, b in zip(piece, piece[1:], strict=False)]
        heap = [(r << bits | i) << bits | i + 2 for i, r in enumerate(firsts) if r is not None]
        heapq.heapify(heap)
        mask = (1 << bits) - 1
        while heap:
            pair = heapq.heappop(heap)
            i, end = pair >> bits & mask, pair & mask
            middle = after[i]
            if middle < 0 or middle >= end or after[middle] != end:
                continue  # one of the two has been joined to another part
            after[i], after[middle], before[end] = end, -1, i
            if end < n and (r := rank_of(piece[i : after[end]])) is not None:
                heapq.heappush(heap, (r << bits | i) << bits | after[end])
            if i and (r := rank_of(piece[before[i] : end])) is not None:
                heapq.heappush(heap, (r << bits | before[i]) << bits | end)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids


class Encoder:
    """Encodes whole texts; remembers the ids of recent space-separated pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(PATTERN).findall
        self.pieces = Memo(self._spaced, MEMO_PIECES)

    def _tokens(self, tokens: list[str]) -> bytes:
        ids: list[int] = []
        for data in map(str.encode, tokens):
            whole = self.vocabulary.whole(data)
            ids += self.vocabulary.merge(data) if whole is None else (whole,)
        return pack(f"<{len(ids)}i", *ids)

    def _spaced(self, piece: str) -> bytes:
        """Ids of a piece with the space before it."""
        letters = piece.rstrip(MARKS)
        if not letters.isalpha():
            first, *rest = self.split(" " + piece)
            if first[1:].isalpha():  # a word that goes on after a line end or a mark
                return self.pieces[first[1:]] + self._tokens(rest)
            return self._tokens([first, *rest])
        if len(letters) == len(piece):
            return self._tokens([" " + piece])
        return self.pieces[letters] + self._tokens([piece[len(letters) :]])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.  Pre-tokens start at single spaces, so the
        pieces between them are encoded apart; only runs of three or more white
        space characters could reach across, and such texts are split whole."""
        first, *rest = [text] if WIDE_SPACE.search(text) else text.split(" ")
        return np.frombuffer(self._tokens(self.split(first)) + b"".join(map(self.pieces.__getitem__, rest)), "<i4")


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary of a rank file for all executors (a fixed few MB)."""
    return spark.sparkContext.broadcast(Vocabulary(path))


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder per Python worker, so its memo lasts between tasks."""
    return Encoder(vocabulary)


def encode_documents(docs: DataFrame, ranks: Broadcast, decode: bool = False) -> DataFrame:
    """``(doc_id, ids array<int>)`` of every whole text, without special
    tokens.  Null and empty texts have no ids.  With ``decode``, the column
    ``decoded`` holds the bytes that the ids stand for."""
    columns = {"doc_id": "long", "ids": "array<int>"} | ({"decoded": "binary"} if decode else {})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py().decode()) for text in batch.column(1)]
            if ids:
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                made = [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                yield record_batch(columns, made + [list(map(ranks.value.decode, ids))] * decode)

    return id_and_text(docs).mapInArrow(work, ddl(columns))
