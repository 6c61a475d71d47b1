"""Token ids, token files, packing and byte-level BPE against the public
tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from partcatalog.llm import byte_bpe, packing, token_files
from partcatalog.llm.texts import HELD_TEXTS, small_batches
from partcatalog.llm.word_tokens import tokenizer_file
from partcatalog.session import new_work_path

WORDS = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def expected(odd_docs):
    """doc_id and token ids of every odd document, by the library itself."""
    library = Tokenizer.from_file(tokenizer_file(WORDS))
    library.encode_special_tokens = True
    return [(r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in odd_docs.collect()]


def test_token_files_round_trip(spark, odd_docs, expected):
    folder = new_work_path(spark, "test-tokens")
    token_files.write_token_files(odd_docs, folder, tokenizer_file(WORDS))
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    ordered = sorted(expected, key=lambda d: (d[0] is not None, d[0] or 0))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == ordered
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in ordered)])[:-1].tolist()
    assert all(r.n_tokens * 4 == len(r.ids) for r in rows)


def test_token_files_without_documents(spark, no_docs):
    folder = new_work_path(spark, "test-tokens")
    token_files.write_token_files(no_docs, folder, tokenizer_file(WORDS))
    assert token_files.read_token_files(spark, folder).count() == 0


def test_token_files_need_a_mounted_folder():
    with pytest.raises(ValueError, match="mounted"):
        token_files.mounted_path("s3a://bucket/tokens")


def test_packing_keeps_every_token_once(odd_docs, expected):
    rows = packing.pack_documents(odd_docs.coalesce(2), tokenizer_file(WORDS), window=256).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert pieces[0].offset == 0
        assert all(a.offset + a.length == b.offset for a, b in pairwise(pieces))
        assert pieces[-1].offset + pieces[-1].length <= 256
    in_order = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    stream = b"".join(r.ids for r in in_order)
    assert stream == b"".join(np.array(ids, "<u4").tobytes() for _, ids in expected)
    assert all(r.length * 4 == len(r.ids) for r in rows)


def test_packing_without_documents(no_docs):
    assert packing.pack_documents(no_docs, tokenizer_file(WORDS)).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(60):
        places = [0, *sorted(rng.sample(range(1, 60), 12))]
        costs = [rng.choice((0, 2, 7)) for _ in places]
        window = max(b - a for a, b in pairwise(places)) + rng.randint(0, 9)
        best = [0.0] + [float("inf")] * 12
        for i in range(1, 13):
            for j in range(i):
                if places[i] - places[j] <= window:
                    best[i] = min(best[i], best[j] + window - places[i] + places[j] + costs[i])
        cuts = packing.choose_cuts(places, costs, window)
        cost_at = dict(zip(places, costs, strict=True))
        assert sum(window - b + a + cost_at[b] for a, b in pairwise([0, *cuts])) == best[-1]


def test_byte_tokens_match_the_library(odd_docs, no_docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.share_ranks(odd_docs.sparkSession, path)
    known = ranks.value.ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=known, special_tokens={})
    short = odd_docs.where("doc_id is null or doc_id != 8")  # the library is slow on one very long word
    rows = byte_bpe.encode_documents(short, ranks, decode=True).collect()
    for row, source in zip(rows, short.collect(), strict=True):
        assert row.ids == library.encode_ordinary(source.text or "")
        assert row.decoded.decode() == (source.text or "")
    long = byte_bpe.encode_documents(odd_docs.where("doc_id = 8"), ranks, decode=True).first()
    assert zlib.crc32(long.decoded) == zlib.crc32(b"x" * 200_000)
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0


def test_white_space_between_pieces():
    vocabulary = byte_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoder = byte_bpe.Encoder(vocabulary)
    rng = random.Random(2)
    for _ in range(400):
        text = "".join(rng.choices([" ", "  ", "\n", "\t", "a", "Word", "é,", "12", "'s", "!?"], k=12))
        assert encoder.encode(text).tolist() == library.encode_ordinary(text), repr(text)


def test_every_token_has_its_own_slot():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(3000))


def test_few_texts_are_held_at_once():
    whole = pa.RecordBatch.from_arrays([pa.array(range(2 * HELD_TEXTS + 5))], names=["doc_id"])
    parts = list(small_batches(iter([whole, whole.slice(0, 0), whole.slice(3, 1)])))
    assert [p.num_rows for p in parts] == [HELD_TEXTS, HELD_TEXTS, 5, 1]
    assert [i for p in parts for i in p.column(0).to_pylist()] == [*range(2 * HELD_TEXTS + 5), 3]
