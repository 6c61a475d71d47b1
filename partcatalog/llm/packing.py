"""Packing documents into training windows without changing their order.

Documents are encoded and laid end to end.  Windows may end where a document
or a sentence ends; dynamic programming picks the cuts that minimise padding
plus a penalty for every document that is cut.  A monotone queue finds the best
earlier cut in constant time, so packing is linear in the text.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from partcatalog.llm.texts import ddl, id_and_text, record_batch, small_batches
from partcatalog.llm.token_files import END_ID
from partcatalog.llm.word_tokens import share_vocabulary, word_tokens

WINDOW = 4096
# Cost of a cut in padding tokens: at a sentence end, and inside a sentence.
SENTENCE_COST = 16
INNER_COST = 64
# Without a document or sentence end for this part of a window, windows may also
# end inside the sentence, at steps of this length.
INNER_PART = 8
# Tokens that are planned at once.
BLOCK_TOKENS = 1 << 20
PIECE = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
    "ids": "binary",
}


def choose_cuts(places: list[int], costs: list[int], window: int) -> list[int]:
    """The places at which windows end, minimising padding plus costs.

    ``places`` ascend from 0, at most ``window`` apart; the last one always
    ends a window.  Of equally good cuts, the earliest is taken.
    """
    back = [0] * len(places)
    queue = deque([(0, 0, 0)])  # (best cost + place, place, index), costs ascending
    for i in range(1, len(places)):
        place = places[i]
        while queue[0][1] < place - window:
            queue.popleft()
        value, _, back[i] = queue[0]
        value += window + costs[i]  # best cost up to here, plus this place
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, place, i))
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = back[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray, longest: int) -> tuple[list[int], list[int]]:
    """Places where a window may end, with their costs, at most ``longest`` apart."""
    sentences = np.flatnonzero(sentence_ids[ids]) + 1
    places = np.unique(np.concatenate(([0], sentences, doc_ends, [len(ids)])))
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > longest)
    inner = [np.arange(places[i] + longest, places[i + 1], longest) for i in long]
    inner = np.concatenate(inner) if inner else np.zeros(0, np.int64)
    places = np.sort(np.concatenate((places, inner)))
    costs = np.full(len(places), SENTENCE_COST)
    costs[np.isin(places, inner)] = INNER_COST
    costs[np.isin(places, doc_ends)] = 0
    return places.tolist(), costs.tolist()


def power_of_two_lengths(length: int) -> list[int]:
    """``length`` as descending powers of two, which need no padding."""
    return [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]


class Packer:
    """Turns a stream of encoded documents into windows and their pieces."""

    def __init__(self, sentence_ids: np.ndarray, window: int, first_sequence: int) -> None:
        self.sentence_ids, self.window, self.sequence = sentence_ids, window, first_sequence
        self.docs: list[tuple[int | None, int, np.ndarray]] = []  # doc_id, tokens already packed, all tokens
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.docs.append((doc_id, 0, ids))
        self.waiting += len(ids)
        if self.waiting >= BLOCK_TOKENS:
            yield from self.flush(last=False)

    def flush(self, last: bool) -> Iterator[tuple]:
        """Pieces of all windows that are full; with ``last``, the rest too,
        in windows of power-of-two lengths."""
        if not self.docs:
            return
        rest = [ids[done:] for _, done, ids in self.docs]
        doc_ends = np.cumsum([len(r) for r in rest])
        places, costs = cut_places(np.concatenate(rest), doc_ends, self.sentence_ids, max(1, self.window // INNER_PART))
        cuts = choose_cuts(places, costs, self.window)
        total = cuts.pop()
        begin = cuts[-1] if cuts else 0
        if last:
            for length in power_of_two_lengths(total - begin):
                begin += length
                cuts.append(begin)
        at, doc = 0, 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, done, ids = self.docs[doc]
                n = min(cut - at, len(ids) - done)
                yield doc_id, done, n, len(ids), self.sequence, offset, ids[done : done + n].tobytes()
                self.docs[doc] = (doc_id, done + n, ids)
                at, offset = at + n, offset + n
                doc += done + n == len(ids)
            self.sequence += 1
        self.docs = self.docs[doc:]
        self.waiting = sum(len(ids) - done for _, done, ids in self.docs)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a window of at most ``window`` tokens.

    ``start`` and ``offset`` place the piece in its document and in sequence
    ``sequence_id``; ``ids`` are little-endian unsigned 32-bit token ids.  Each
    document is its token ids and ``end_id`` (a null text: only that).  Each
    task packs the documents of its partition in their order, so nothing is
    shuffled; the last window of a partition is cut into power-of-two lengths.
    """
    vocabulary = share_vocabulary(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_tokens(vocabulary.value)
        vocab = memo.tokenizer.get_vocab()
        ends_sentence = np.zeros(max(*vocab.values(), end_id) + 1, bool)
        for token, i in vocab.items():
            ends_sentence[i] = token.removesuffix("</w>")[-1:] in (".", "!", "?")
        packer = Packer(ends_sentence, window, TaskContext.get().partitionId() << 33)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows += packer.add(doc_id, np.frombuffer(memo.encode(text.as_py()) + end, "<u4"))
            if rows:
                yield record_batch(PIECE, list(zip(*rows, strict=True)))
        if rows := list(packer.flush(last=True)):
            yield record_batch(PIECE, list(zip(*rows, strict=True)))

    return id_and_text(docs).mapInArrow(work, ddl(PIECE))
