"""The operators on whole tables: folds, column names and types."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from partcatalog.llm import queries
from partcatalog.llm.texts import hash_below

EXPECTED = {
    "repeated_passages": "doc_id bigint, begin bigint, end bigint, n_words bigint, similarity double, first_doc_id bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score bigint",
    "page_main_texts": "page_id bigint, url string, text string, n_chars bigint",
    "document_quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "packed_documents": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    "token_file_offsets": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "byte_token_digests": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "document_quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "near_duplicate_documents": "doc_id bigint, fingerprint string, component_id bigint",
    "overlapping_documents": "doc_id bigint, n_shingles bigint, component_id bigint",
    "lexical_matches": "item_id bigint, rank int, doc_id bigint, score bigint",
    "whitened_embeddings": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
}
ONE_PER_DOCUMENT = {
    "document_languages", "document_quality_scores", "token_file_offsets", "byte_token_digests", "document_quality_rules",
    "near_duplicate_documents", "overlapping_documents",
}


@pytest.mark.parametrize("name", EXPECTED)
def test_columns_and_rows(spark, small_dir, name):
    found = getattr(queries, name)(spark, small_dir)
    types = dict(found.dtypes)
    assert {c: types.get(c) for c, _ in (pair.split() for pair in EXPECTED[name].split(", "))} == dict(
        pair.split() for pair in EXPECTED[name].split(", ")
    )
    rows = found.collect()
    assert rows
    if name in ONE_PER_DOCUMENT:
        docs = spark.read.parquet(f"{small_dir}/documents.parquet")
        assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    if "held_out" in types:
        divisor, held = (5, 0) if name == "document_languages" else (3, 1)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == held) for r in rows)


def test_sample_below_a_hash_holds_the_smallest(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    near = docs.where(hash_below(300, 20_000))
    assert 300 <= near.count() < 700
    smallest = docs.orderBy(F.xxhash64("doc_id")).limit(300)
    assert smallest.join(near, "doc_id", "left_anti").isEmpty()
    assert docs.where(hash_below(300, 10)).count() == 20_000
