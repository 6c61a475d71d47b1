"""The stages from raw documents to packed windows."""

from __future__ import annotations

from conftest import prose
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_stages(spark, odd_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("doc_id", F.col("doc_id") + 1000)
    docs = odd_docs.unionByName(docs, allowMissingColumns=True)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).checkpoint()
        assert after.dtypes == docs.dtypes, name
        kept.append(after.count())
        docs = after
    assert docs.count() > 50
    assert kept == sorted(kept, reverse=True)
    ids = [r.doc_id for r in docs.collect()]
    assert 1 in ids
    assert not {2, 3, 4, 5, 7, 8} & set(ids)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.collect()} == set(ids)


def test_empty_table_passes_through(spark, no_docs, small_dir):
    docs = no_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
    assert docs.count() == 0


def test_documents_stay_when_no_language_is_labelled(spark, odd_docs, small_dir):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, small_dir)
    assert kept.dtypes == docs.dtypes
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 6, 7, 8, 10, 11, 11]


def test_near_duplicates_go_by_row(spark, small_dir):
    """Repeated rows, and two texts under one doc_id of which one is a copy."""
    rows = [(5, prose(1, 90)), (6, prose(1, 90)), (6, prose(2, 90)), (7, prose(3, 90)), (7, prose(3, 90)), (None, prose(2, 90)), (None, prose(4, 90))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, `a.b` string, key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert kept.dtypes == docs.dtypes
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[0], rows[2], rows[3], rows[6]}
    assert kept.count() == 4


def test_stages_accept_any_column_names(spark, small_dir):
    names = ["a.b", "cuts", "cut_id", "document", "lang_pred", "clean_text"]
    rows = [(i, prose(i, 120), "x", *["v"] * len(names)) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"`{n}` string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.dtypes == docs.dtypes, name
        assert after.count() == 4, name
